"""Accuracy tables over scored rows: holdout metrics, segment breakdowns and season labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipcast.functions.metrics import regression_metrics, segment_metrics

# Months counted as peak season when no holiday flag is available.
PEAK_MONTHS = (1, 2, 9, 12)
# Dimensions of the standard breakdowns.
BREAKDOWN_DIMENSIONS = ("brand", "category", "whseid", "season_type")


def non_negative(p: F.Column) -> F.Column:
    """Clip predictions at zero (NULL stays NULL, unlike ``greatest``)."""
    return F.when(p < 0, F.lit(0.0)).otherwise(p)


def season_label(df: DataFrame, date_col: str = "week_start") -> F.Column:
    """``peak_season`` when the holiday-season flag is 1 (or, without it, in a peak month)."""
    if "is_holiday_season" in df.columns:
        peak = F.col("is_holiday_season") == 1
    else:
        peak = F.month(date_col).isin(*PEAK_MONTHS)
    return F.when(peak, "peak_season").otherwise("non_peak").alias("season_type")


def add_season_label(df: DataFrame, date_col: str = "week_start") -> DataFrame:
    return df.select("*", season_label(df, date_col))


def holdout_metrics(scored: DataFrame, y: str, p: str) -> DataFrame:
    """One row: the four metrics and the row count."""
    return scored.agg(*regression_metrics(y, p), F.count(F.lit(1)).alias("rows"))


def segment_table(scored: DataFrame, y: str, p: str, group_cols: list[str]) -> DataFrame:
    """Metrics, actual and predicted sums and row counts per group; NULL keys are kept."""
    return scored.groupBy(*group_cols).agg(*segment_metrics(y, p))


def standard_breakdowns(scored: DataFrame, y: str, p: str,
                        dimensions: tuple[str, ...] = BREAKDOWN_DIMENSIONS) -> DataFrame:
    """Segment metrics by each dimension in one pass, as ``(dimension, value, ...)`` rows.

    One ``GROUPING SETS`` aggregation replaces a scan per dimension; ``grouping_id``
    tells which dimension a row belongs to, so a NULL value of a dimension is
    not confused with a rolled-up one.
    """
    view = scored.select(*dimensions, F.col(y).alias("_y"), F.col(p).alias("_p"))
    grouped = view.groupingSets([[F.col(d)] for d in dimensions], *[F.col(d) for d in dimensions])
    out = grouped.agg(*segment_metrics("_y", "_p"), F.grouping_id(*[F.col(d) for d in dimensions]).alias("_gid"))
    n = len(dimensions)
    dim = F.lit(None).cast("string")
    val = F.lit(None).cast("string")
    for i, d in enumerate(dimensions):
        gid = (1 << n) - 1 - (1 << (n - 1 - i))
        dim = F.when(F.col("_gid") == gid, F.lit(d)).otherwise(dim)
        val = F.when(F.col("_gid") == gid, F.col(d).cast("string")).otherwise(val)
    metrics = [c for c in out.columns if c not in dimensions and c != "_gid"]
    return out.select(dim.alias("dimension"), val.alias("value"), *metrics)


def rank_desc(df: DataFrame, value: str, key: str, name: str = "rank") -> DataFrame:
    """Dense 1..n positions by ``value`` descending, ties by ``key`` ascending.

    The window has no partition key; callers use it on aggregated rows (one per
    brand or warehouse), never on fact rows.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(F.desc(value), F.asc(key))).cast("int"))
