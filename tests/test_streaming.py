"""Streaming jobs end in the same state as the batch queries, across restarts and any batching."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from shipcast.operators import clean as C
from shipcast.operators import rollup as R
from shipcast.streaming.runs import run_run_states
from shipcast.streaming.weekly import run_weekly_rollup


def split_into_files(df, folder, parts, order_col, first_only=False):
    """Append ``df`` to ``folder`` as ``parts`` files, each a slice of rows ordered by ``order_col``."""
    n = df.count()
    ranked = df.withColumn("_r", F.row_number().over(Window.orderBy(order_col)) - 1)
    slices = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        slices.append(ranked.where((F.col("_r") >= lo) & (F.col("_r") < hi)).drop("_r", order_col).coalesce(1))
    return slices


def test_weekly_stream_with_restart_matches_batch(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/shipment_lines.parquet")
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    # Shuffle the arrival order so late and repeated lines come in other batches.
    slices = split_into_files(lines.withColumn("_o", F.hash("remark", "actual_ship_date", "total_qty")),
                              src, 4, "_o")
    for part in slices[:2]:
        part.write.mode("append").parquet(src)
    first = run_weekly_rollup(spark, src, out, files_per_trigger=1)
    assert first.count() > 0
    # Restart from the saved progress after more files arrived in the watched folder.
    for part in slices[2:]:
        part.write.mode("append").parquet(src)
    got = run_weekly_rollup(spark, src, out, files_per_trigger=1)
    want = R.weekly_panel(C.clean_lines(lines))
    cols = want.columns
    diff = got.select(*cols).alias("g").join(want.alias("w"), ["week_start", "category", "brand", "whseid"], "full")
    bad = diff.where(F.col("g.total_qty").isNull() | F.col("w.total_qty").isNull()
                     | (F.abs(F.col("g.total_qty") - F.col("w.total_qty")) > 1e-6)
                     | (F.abs(F.col("g.total_cbm") - F.col("w.total_cbm")) > 1e-6))
    assert bad.count() == 0


def test_bounded_state_stream_with_time_ordered_files(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/shipment_lines.parquet")
    src = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    # Files arrive in export order (by file name); lines are at most a year late.
    for f in sorted(r.source_file for r in lines.select("source_file").distinct().collect()):
        lines.where(F.col("source_file") == f).coalesce(1).write.mode("append").parquet(src)
    got = run_weekly_rollup(spark, src, out, files_per_trigger=1)
    want = R.weekly_panel(C.clean_lines(lines))
    joined = got.alias("g").join(want.alias("w"), ["week_start", "category", "brand", "whseid"], "full")
    bad = joined.where(F.col("g.total_qty").isNull() | F.col("w.total_qty").isNull()
                       | (F.abs(F.col("g.total_qty") - F.col("w.total_qty")) > 1e-6))
    assert bad.count() == 0


def test_queries_read_tables_stored_as_file_or_folder_and_resume(spark, data_root, tmp_path):
    from shipcast.plans import shipments, streams

    source = f"{data_root}/sf0.001"
    for table in ("shipment_lines", "run_events"):
        spark.read.parquet(f"{source}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    want = shipments.weekly_panel(spark, source).count()
    runs = spark.read.parquet(f"{source}/run_events.parquet").select("run_id").distinct().count()
    for folder in (source, str(tmp_path), str(tmp_path)):
        assert streams.stream_weekly_rollup(spark, folder).count() == want
        assert streams.stream_run_state(spark, folder).count() == runs


def test_files_that_wait_together_make_one_batch_of_weekly_totals(spark, data_root, tmp_path):
    spark.read.parquet(f"{data_root}/sf0.001/shipment_lines.parquet").limit(300).repartition(3).write.parquet(f"{tmp_path}/in")
    run_weekly_rollup(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert [p.name for p in (tmp_path / "out" / "updates").iterdir()] == ["batch_id=0"]


def test_event_files_that_wait_together_make_one_batch_of_run_states(spark, data_root, tmp_path):
    events = spark.read.parquet(f"{data_root}/sf0.001/run_events.parquet")
    events.repartition(3).write.parquet(f"{tmp_path}/in")
    run_run_states(spark, f"{tmp_path}/in", f"{tmp_path}/out", events.schema)
    assert [p.name for p in (tmp_path / "out" / "updates").iterdir()] == ["batch_id=0"]
