"""Weekly roll-up of clean lines and the aggregate views over lines and weeks.

``weekly_panel`` sums both measures per Monday-start week and series. Partial
aggregation runs map-side, so the shuffle moves at most one row per week and
series per input split; a series that holds a large share of all lines is spread
over its weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipcast import SERIES_KEYS
from shipcast.functions.metrics import measure_sum
from shipcast.functions.text import monday_on_or_before, parse_plain_date

WEEKLY_COLUMNS = ("week_start",) + SERIES_KEYS + ("total_qty", "total_cbm")


def weekly_panel(clean: DataFrame, date_col: str = "ship_date", *others: F.Column) -> DataFrame:
    """One row per Monday-start week and series with at least one line, with the aggregates ``others``; no gap filling."""
    return (clean.groupBy(monday_on_or_before(F.col(date_col)).alias("week_start"), *SERIES_KEYS)
            .agg(measure_sum("total_qty").alias("total_qty"), measure_sum("total_cbm").alias("total_cbm"), *others))


def weekly_contract(panel: DataFrame, week_col: str = "week_start") -> DataFrame:
    """One row of weekly-contract counts: rows, bad and non-Monday weeks, negatives,
    duplicate week + series, null keys and the span in days."""
    week = F.col(week_col).cast("date") if dict(panel.dtypes)[week_col] != "string" else None
    if week is None:
        week = parse_plain_date(F.col(week_col))
    null_key = F.lit(False)
    for k in SERIES_KEYS:
        null_key = null_key | F.col(k).isNull()
    negative = F.coalesce((F.col("total_qty") < 0) | (F.col("total_cbm") < 0), F.lit(False)) \
        if "total_cbm" in panel.columns else F.coalesce(F.col("total_qty") < 0, F.lit(False))
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(week.isNull()).alias("bad_weeks"),
        F.count_if(week.isNotNull() & (F.weekday(week) != 0)).alias("non_mondays"),
        F.count_if(negative).alias("negatives"),
        F.count_if(null_key).alias("null_keys"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col(week_col), *[F.col(k) for k in SERIES_KEYS])))
        .alias("duplicates"),
        F.datediff(F.max(week), F.min(week)).alias("span_days"))


def validate_weekly(panel: DataFrame, min_date_span_days: int = 0) -> None:
    """Raise ``ValueError`` when the weekly panel breaks its contract."""
    r = weekly_contract(panel).first()
    if not r.rows:
        raise ValueError("weekly panel is empty")
    problems = [f"{n} {name}" for name, n in (
        ("unparsable weeks", r.bad_weeks), ("weeks not on a Monday", r.non_mondays),
        ("rows with negative measures", r.negatives), ("duplicate week and series rows", r.duplicates),
        ("rows with a null key", r.null_keys)) if n]
    if problems:
        raise ValueError("weekly contract broken: " + ", ".join(problems))
    if (r.span_days or 0) < min_date_span_days:
        raise ValueError(f"weekly panel spans {r.span_days} days, fewer than {min_date_span_days}")


def monthly_trend(df: DataFrame, date_col: str) -> DataFrame:
    """Quantity and volume per calendar month of ``date_col`` (month = its first day)."""
    return (df.groupBy(F.trunc(F.col(date_col).cast("date"), "month").alias("month"))
            .agg(measure_sum("total_qty").alias("total_qty"), measure_sum("total_cbm").alias("total_cbm")))


def weekly_total(panel: DataFrame) -> DataFrame:
    """Totals over all series per week, with the number of series that shipped."""
    return panel.groupBy("week_start").agg(
        measure_sum("total_qty").alias("total_qty"), measure_sum("total_cbm").alias("total_cbm"),
        F.count(F.lit(1)).alias("series"))


def ranked_totals(panel: DataFrame, key: str, order_by: str, other: str) -> DataFrame:
    """Sum both measures per ``key`` and rank by ``order_by`` (largest first, ties by key).

    The ranking window has no partition key; it runs over the aggregated rows,
    one per distinct key value, not over fact rows.
    """
    totals = panel.groupBy(key).agg(measure_sum(order_by).alias(order_by), measure_sum(other).alias(other))
    w = Window.orderBy(F.desc(order_by), F.asc(key))
    return totals.withColumn("rank", F.row_number().over(w).cast("int"))


def brand_mix(panel: DataFrame) -> DataFrame:
    """Quantity and volume per brand, ranked by quantity."""
    return ranked_totals(panel, "brand", "total_qty", "total_cbm").select(
        "brand", "total_qty", "total_cbm", "rank")


def warehouse_load(panel: DataFrame) -> DataFrame:
    """Volume and quantity per warehouse, ranked by volume."""
    return ranked_totals(panel, "whseid", "total_cbm", "total_qty").select(
        "whseid", "total_cbm", "total_qty", "rank")


def dataset_summary(df: DataFrame, target: str = "total_qty") -> DataFrame:
    """Rows, columns, date range and target sum; the date column is ``ship_date``
    if present, else ``week_start``; absent columns give NULL."""
    date_col = "ship_date" if "ship_date" in df.columns else ("week_start" if "week_start" in df.columns else None)
    if date_col:
        d = F.col(date_col)
        d = d.cast("date") if dict(df.dtypes)[date_col] != "string" else F.try_to_date(d)
        dmin, dmax = F.min(d), F.max(d)
    else:
        dmin = dmax = F.lit(None).cast("date")
    tsum = measure_sum(F.col(target).try_cast("double")) if target in df.columns else F.lit(None).cast("double")
    return df.agg(F.count(F.lit(1)).alias("rows"), F.lit(len(df.columns)).alias("columns"),
                  dmin.alias("date_min"), dmax.alias("date_max"), tsum.alias("target_sum"))


def coverage_profile(clean: DataFrame, approximate: bool = False, rsd: float = 0.02) -> DataFrame:
    """Lines, date range, distinct categories, brands and warehouses, and totals.

    ``approximate`` counts distinct keys with HyperLogLog++ (relative standard
    deviation ``rsd``) instead of an exact distinct count.
    """
    def distinct(c: str):
        return F.approx_count_distinct(c, rsd) if approximate else F.count_distinct(c)

    return clean.agg(
        F.count(F.lit(1)).alias("rows"), F.min("ship_date").alias("first_ship_date"),
        F.max("ship_date").alias("last_ship_date"), distinct("category").alias("categories"),
        distinct("brand").alias("brands"), distinct("whseid").alias("warehouses"),
        measure_sum("total_qty").alias("total_qty"), measure_sum("total_cbm").alias("total_cbm"))


def filter_domain(panel: DataFrame) -> DataFrame:
    """Selectable values per dimension (numbered in code-point order) and the week range."""
    values = (panel.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("dimension"), F.col(k).alias("value")) for k in SERIES_KEYS])))
        .where(F.col("value").isNotNull()).distinct())
    w = Window.partitionBy("dimension").orderBy("value")
    numbered = values.withColumn("position", F.row_number().over(w).cast("int"))
    weeks = panel.agg(F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week")) \
        .select(F.inline(F.array(
            F.struct(F.lit("first_week").alias("dimension"),
                     F.date_format("first_week", "yyyy-MM-dd").alias("value"), F.lit(1).alias("position")),
            F.struct(F.lit("last_week").alias("dimension"),
                     F.date_format("last_week", "yyyy-MM-dd").alias("value"), F.lit(1).alias("position")))))
    return numbered.unionByName(weeks.where(F.col("value").isNotNull()))


def peak_week(df: DataFrame, value_col: str, week_col: str = "week_start") -> DataFrame:
    """One row: the week with the largest summed ``value_col`` (earliest on a tie)
    and that sum; NULLs when there is no week."""
    totals = df.groupBy(week_col).agg(measure_sum(value_col).alias("total")).where(F.col("total").isNotNull())
    # The largest (total, -day) pair is the largest total, earliest week first on a tie.
    best = totals.agg(F.max(F.struct(F.col("total").alias("total"),
                                     (-F.unix_date(F.col(week_col))).alias("neg_day"))).alias("b"))
    return best.select(F.date_from_unix_date(-F.col("b.neg_day")).alias(week_col),
                       F.col("b.total").alias(value_col))
