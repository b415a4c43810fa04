"""Idempotent micro-batch sink for keyed aggregates.

A streaming aggregation in update mode emits, per micro-batch, the new value of
every key it changed. Each batch is written to its own folder named by the batch
id, so a batch replayed after a restart overwrites its own output and nothing is
counted twice; the current table is the value from the newest batch per key.

Every micro-batch loads and saves the state of all partitions, so files that wait
together are taken together, up to a size: the number of batches follows the data,
not the number of files it came in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Bytes of the files that one micro-batch takes, unless their number is set.
BATCH_SIZE = 1 << 30


def use_rocksdb(spark: SparkSession) -> None:
    """Keep streaming state on the executors' disks rather than in their heap.

    Counting the rows of the state would cost a look-up before every write.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def arriving_files(spark: SparkSession, source_dir: str, schema: StructType, file_glob: str,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Stream over the Parquet files of a folder, in micro-batches of ``BATCH_SIZE`` or of so many files."""
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_SIZE)
    return spark.readStream.schema(schema).option("pathGlobFilter", file_glob).option(*limit).parquet(source_dir)


def batch_writer(folder: str):
    """``foreachBatch`` function writing each micro-batch to ``folder/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("overwrite").parquet(
            f"{folder}/batch_id={int(batch_id)}")
    return write


def current_rows(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """For each key, the row written by the newest micro-batch."""
    updates = spark.read.parquet(folder)
    newest = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("batch_id")))
    return updates.withColumn("_n", newest).where(F.col("_n") == 1).drop("_n", "batch_id")
