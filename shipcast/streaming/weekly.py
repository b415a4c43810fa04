"""Weekly panel maintained from a stream of raw shipment lines.

Lines are typed and cleaned as in batch, de-duplicated on the business key
across the whole stream (state keyed by the business key), and summed per week
and series. A late line updates the total of its own week; a repeated line,
whenever it arrives, is dropped by the de-duplication state.

The de-duplication state grows with the number of distinct lines; it is kept in
RocksDB, on the executors' disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipcast import SERIES_KEYS
from shipcast.operators.clean import BUSINESS_KEY, complete_line, non_negative_line, type_lines
from shipcast.streaming.updates import arriving_files, batch_writer, current_rows, use_rocksdb

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (
    "actual_ship_date", "category", "whseid", "brand", "total_qty", "total_cbm", "week_no", "day_name", "remark",
    "source_file")])


def weekly_rollup(lines: DataFrame) -> DataFrame:
    """Streaming weekly totals (update mode) from a stream of raw lines."""
    typed = type_lines(lines).where(complete_line() & non_negative_line()).select(*BUSINESS_KEY)
    unique = typed.dropDuplicates(list(BUSINESS_KEY))
    week = F.trunc(F.col("ship_date").cast("date"), "week")
    return unique.groupBy(week.alias("week_start"), *SERIES_KEYS).agg(
        F.sum("total_qty").alias("total_qty"), F.sum("total_cbm").alias("total_cbm"))


def run_weekly_rollup(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet",
                      files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over every file available now and return the current weekly panel.

    Progress and aggregation state live under ``out_dir/checkpoint``; restarting
    with the same ``out_dir`` resumes from the saved progress.
    """
    use_rocksdb(spark)
    lines = arriving_files(spark, source_dir, RAW_SCHEMA, file_glob, files_per_trigger)
    query = (weekly_rollup(lines).writeStream.outputMode("update")
             .foreachBatch(batch_writer(f"{out_dir}/updates"))
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_rows(spark, f"{out_dir}/updates", ["week_start", *SERIES_KEYS])
