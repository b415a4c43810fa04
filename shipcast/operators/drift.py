"""Distance between the distributions of many columns on two sides of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipcast.session import run_folder
from shipcast.sources.sinks import write_and_reload


def distribution_distance(rows: DataFrame, columns: list[str], later: F.Column, by: str, decimals: int = 6) -> DataFrame:
    """Per value of ``by`` and column: its means on both sides and the largest gap between its two distributions.

    The gap is the largest difference between the shares of earlier and of later rows
    at or below a value. All columns are counted in one pass; their distinct values are
    range-partitioned, so that no column's values meet in one task, and the counts
    before each task's values are added from a table of one row per task.
    """
    cells = rows.select(F.col(by), later.alias("_later"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])))
    # Adding 0.0 makes a negative zero a plain one.
    counts = cells.groupBy(by, "feature", (F.round("value", decimals) + F.lit(0.0)).alias("rounded")).agg(
        F.count_if(~F.col("_later")).alias("before"), F.count_if(F.col("_later")).alias("after"),
        F.sum(F.when(~F.col("_later"), F.col("value"))).alias("sum_before"), F.sum(F.when(F.col("_later"), F.col("value"))).alias("sum_after"))
    ordered = write_and_reload(
        rows.sparkSession, counts.repartitionByRange(by, "feature", "rounded").withColumn("part", F.spark_partition_id()),
        f"{run_folder(rows.sparkSession, 'distribution')}/values")
    group = [by, "feature"]
    parts = ordered.groupBy(*group, "part").agg(*[F.sum(c).alias(c) for c in ("before", "after", "sum_before", "sum_after")])
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(*group, "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_offset") for c in ("before", "after")],
                           *[F.sum(c).over(Window.partitionBy(*group)).alias(f"{c}_all") for c in ("before", "after")])
    running = Window.partitionBy(*group, "part").orderBy("rounded")
    shares = ordered.select(*group, "part", *[F.sum(c).over(running).alias(c) for c in ("before", "after")]).join(offsets, [*group, "part"])
    gap = F.abs((F.col("before") + F.col("before_offset")) / F.col("before_all") - (F.col("after") + F.col("after_offset")) / F.col("after_all"))
    means = parts.groupBy(*group).agg((F.sum("sum_before") / F.sum("before")).alias("mean_before"),
                                      (F.sum("sum_after") / F.sum("after")).alias("mean_after"))
    return shares.groupBy(*group).agg(F.max(gap).alias("distance")).join(means, group)
