"""Planning views over forecast rows: slices, weekly plans, capacity and top contributors.

Forecast rows hold one row per week and series. Views that return one row
aggregate first to weeks, brands or warehouses (at most one row per value) and
then pick the best row with ``max(struct(...))``, so nothing is sorted globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipcast import SERIES_KEYS
from shipcast.functions.bands import DEFAULT_WEEKLY_CAPACITY_CBM, capacity_status, capacity_status_of
from shipcast.functions.metrics import measure_sum
from shipcast.functions.text import canonical_key, nan_to_null

PLAN_COLUMNS = ("week_start",) + SERIES_KEYS + ("is_holiday_season", "is_tet_season", "total_qty",
                                                 "predicted_total_qty", "total_cbm", "predicted_total_cbm")


def join_targets(qty: DataFrame, cbm: DataFrame) -> DataFrame:
    """Quantity forecast rows left-joined to volume forecast rows on week and series."""
    keys = ["week_start", *SERIES_KEYS]
    right = cbm.select(*keys, "total_cbm", "predicted_total_cbm")
    left = qty.select(*keys, "is_holiday_season", "is_tet_season", "total_qty", "predicted_total_qty")
    return left.join(right, keys, "left").select(*PLAN_COLUMNS)


def plan_slice(plan: DataFrame, categories: Sequence[str] | None = None, brands: Sequence[str] | None = None,
               warehouses: Sequence[str] | None = None, date_range: tuple[str, str] | None = None) -> DataFrame:
    """Rows of the chosen categories, brands and warehouses within an inclusive week range.

    ``None`` means no restriction on that dimension; an empty list selects nothing.
    """
    cond = F.lit(True)
    for col, values in (("category", categories), ("brand", brands), ("whseid", warehouses)):
        if values is not None:
            cond = cond & (F.col(col).isin(*values) if values else F.lit(False))
    if date_range is not None:
        cond = cond & F.col("week_start").between(F.to_date(F.lit(date_range[0])), F.to_date(F.lit(date_range[1])))
    return plan.where(cond)


def _day(c: str) -> F.Column:
    return F.unix_date(F.col(c))


def _best(value: str, key: F.Column, key_name: str) -> F.Column:
    """Row with the largest ``value``, smallest key on a tie, as a struct."""
    return F.max(F.struct(F.col(value).alias("v"), key.alias(key_name)))


def headline_kpis(plan: DataFrame) -> DataFrame:
    """Forecast quantity and volume, peak forecast week and quantity bias of the rows.

    All four are NULL when there are no rows; the volume sum skips NULLs and is
    0.0 when every volume is NULL.
    """
    weekly = plan.groupBy("week_start").agg(
        measure_sum("predicted_total_qty").alias("wq"), measure_sum("predicted_total_cbm").alias("wc"),
        measure_sum("total_qty").alias("wa"), F.count(F.lit(1)).alias("n"))
    any_rows = F.sum("n") > 0
    best = _best("wq", -_day("week_start"), "neg_day")
    bias = F.coalesce(F.try_divide(measure_sum("wq") - measure_sum("wa"), measure_sum("wa")), F.lit(0.0))
    return weekly.agg(
        F.when(any_rows, measure_sum("wq")).alias("forecast_qty"),
        F.when(any_rows, F.coalesce(measure_sum("wc"), F.lit(0.0))).alias("forecast_cbm"),
        F.when(any_rows, F.date_from_unix_date(-best["neg_day"])).alias("peak_week"),
        F.when(any_rows, bias).alias("qty_bias"))


def peak_volume_alert(plan: DataFrame, capacity: float = DEFAULT_WEEKLY_CAPACITY_CBM) -> DataFrame:
    """Week of largest forecast volume, that volume and its capacity status."""
    weekly = plan.groupBy("week_start").agg(
        F.coalesce(measure_sum("predicted_total_cbm"), F.lit(0.0)).alias("wc"))
    best = weekly.agg(_best("wc", -_day("week_start"), "neg_day").alias("b"))
    peak_cbm = F.coalesce(F.col("b.v"), F.lit(0.0))
    return best.select(F.date_from_unix_date(-F.col("b.neg_day")).alias("peak_week"),
                       peak_cbm.alias("peak_cbm"), capacity_status(peak_cbm, capacity).alias("status"))


def weekly_plan(plan: DataFrame) -> DataFrame:
    """Actual and forecast quantity and volume per week; a sum over only NULLs is 0.0."""
    def total(c: str) -> F.Column:
        return F.coalesce(measure_sum(c), F.lit(0.0))

    return plan.groupBy("week_start").agg(
        total("total_qty").alias("actual_qty"), total("predicted_total_qty").alias("predicted_qty"),
        total("total_cbm").alias("actual_cbm"), total("predicted_total_cbm").alias("predicted_cbm"))


def actual_vs_forecast_long(weekly: DataFrame) -> DataFrame:
    """Weekly plan quantities in long form: one row per week and series."""
    return weekly.unpivot("week_start", ["actual_qty", "predicted_qty"], "series", "quantity")


def warehouse_load(plan: DataFrame, capacity: float = DEFAULT_WEEKLY_CAPACITY_CBM) -> DataFrame:
    """Forecast volume per warehouse over all weeks, ranked, with capacity status.

    The total over all weeks is compared with a weekly capacity on purpose.
    """
    totals = plan.groupBy("whseid").agg(F.coalesce(measure_sum("predicted_total_cbm"), F.lit(0.0)).alias("predicted_cbm"))
    ranked = totals.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("predicted_cbm"), F.asc("whseid"))).cast("int"))
    return ranked.select("whseid", "predicted_cbm", "rank",
                         capacity_status(F.col("predicted_cbm"), capacity).alias("status"))


def warehouse_weekly_capacity(plan: DataFrame, capacity: float = DEFAULT_WEEKLY_CAPACITY_CBM) -> DataFrame:
    """Forecast volume per warehouse and week against the weekly capacity."""
    per_week = plan.groupBy("whseid", "week_start").agg(
        F.coalesce(measure_sum("predicted_total_cbm"), F.lit(0.0)).alias("predicted_cbm"))
    return per_week.select("whseid", "week_start", "predicted_cbm",
                           (F.col("predicted_cbm") / F.lit(float(capacity))).alias("utilisation"),
                           capacity_status(F.col("predicted_cbm"), capacity).alias("status"))


def with_own_capacity(load: DataFrame, capacities: DataFrame, default: float = DEFAULT_WEEKLY_CAPACITY_CBM) -> DataFrame:
    """Add ``weekly_capacity_cbm``, the capacity of each row's warehouse.

    Of several capacities of one warehouse, however it is spelled, the smallest counts;
    missing ones are ignored, and a warehouse without any gets ``default``.
    """
    own = capacities.select(canonical_key("whseid").alias("whseid"), nan_to_null("weekly_capacity_cbm").alias("own")).where(
        F.col("own").isNotNull()).groupBy("whseid").agg(F.min("own").alias("own"))
    return load.join(own, "whseid", "left").select(*load.columns, F.coalesce("own", F.lit(float(default))).alias("weekly_capacity_cbm"))


def warehouse_own_capacity(plan: DataFrame, capacities: DataFrame, default: float = DEFAULT_WEEKLY_CAPACITY_CBM) -> DataFrame:
    """Forecast volume per warehouse and week against the warehouse's own capacity; 0 or less is no threshold."""
    load = plan.groupBy("whseid", "week_start").agg(F.coalesce(measure_sum("predicted_total_cbm"), F.lit(0.0)).alias("predicted_cbm"))
    capacity = F.col("weekly_capacity_cbm")
    return with_own_capacity(load, capacities, default).select(
        "*", F.when(capacity > 0, F.col("predicted_cbm") / capacity).alias("utilisation"),
        capacity_status_of(F.col("predicted_cbm"), capacity).alias("status"))


NO_ROOM = "no room"
#: Moves below so many cubic metres are rounding, not volume.
LEAST_MOVE_CBM = 0.001


def relief_moves(load: DataFrame) -> DataFrame:
    """Volume to move per week from warehouses over their capacity to those under it.

    The largest excess is served first and fills the largest room first. Excess and room are
    each laid end to end on one line per week; between two neighbouring ends, one warehouse
    gives and one receives. So a week costs one row per warehouse, not one per pair. Excess
    beyond all room goes to ``no room``. Warehouses without a capacity above 0 take no part.
    """
    gap = F.col("predicted_cbm") - F.col("weekly_capacity_cbm")
    sides = load.where(F.col("weekly_capacity_cbm") > 0).select("week_start", "whseid", (gap > 0).alias("gives"), F.abs(gap).alias("cbm"))
    in_turn = Window.partitionBy("week_start", "gives").orderBy(F.desc("cbm"), "whseid").rowsBetween(Window.unboundedPreceding, 0)
    ends = sides.where(F.col("cbm") > 0).withColumn("end", F.sum("cbm").over(in_turn))
    line = Window.partitionBy("week_start").orderBy("end", "gives", "whseid")
    ahead = line.rowsBetween(0, Window.unboundedFollowing)

    def owner(gives: bool) -> F.Column:
        return F.first(F.when(F.col("gives") == gives, F.col("whseid")), ignorenulls=True).over(ahead)

    moves = ends.select("week_start", owner(True).alias("from_whseid"), F.coalesce(owner(False), F.lit(NO_ROOM)).alias("to_whseid"),
                        (F.col("end") - F.lag("end", 1, 0.0).over(line)).alias("moved_cbm"))
    return moves.where(F.col("from_whseid").isNotNull() & (F.col("moved_cbm") >= LEAST_MOVE_CBM))


def warehouse_monthly_outlook(plan: DataFrame, weekly_capacity: float = DEFAULT_WEEKLY_CAPACITY_CBM) -> DataFrame:
    """Forecast volume per warehouse and month against that month's capacity.

    A month's capacity is the weekly capacity times the planning weeks whose
    Monday falls in it (weeks of the plan, over all warehouses), so months
    with four and five planning weeks compare fairly.
    """
    month = F.trunc("week_start", "month")
    weeks = plan.groupBy(month.alias("month")).agg(F.count_distinct("week_start").alias("weeks"))
    volume = plan.groupBy("whseid", month.alias("month")).agg(
        F.coalesce(measure_sum("predicted_total_cbm"), F.lit(0.0)).alias("predicted_cbm"))
    capacity = F.col("weeks") * F.lit(float(weekly_capacity))
    return volume.join(weeks, "month").select(
        "whseid", "month", "predicted_cbm", F.col("weeks").cast("long").alias("weeks"), capacity.alias("capacity"),
        (F.col("predicted_cbm") / capacity).alias("utilisation"),
        capacity_status_of(F.col("predicted_cbm"), capacity).alias("status"))


def top_contributors(plan: DataFrame) -> DataFrame:
    """Top brand by forecast quantity, top warehouse by forecast volume and the peak week.

    Ties go to the smallest brand, warehouse or week; everything is NULL without rows.
    """
    def leader(key: str, value: str, skip_nulls_to_zero: bool) -> DataFrame:
        total = measure_sum(value)
        if skip_nulls_to_zero:
            total = F.coalesce(total, F.lit(0.0))
        grouped = plan.groupBy(key).agg(total.alias("v"))
        # Largest total first, smallest key on a tie: a distributed top-1.
        best = grouped.orderBy(F.col("v").desc_nulls_last(), F.col(key).asc()).limit(1)
        return best.select(F.struct("v", F.col(key).alias("k")).alias("b"))

    brand = leader("brand", "predicted_total_qty", False)
    whse = leader("whseid", "predicted_total_cbm", True)
    week = plan.groupBy("week_start").agg(measure_sum("predicted_total_qty").alias("v")) \
        .agg(_best("v", -_day("week_start"), "neg_day").alias("b"))
    rows = (brand.select(F.col("b.k").alias("top_brand"), F.col("b.v").alias("top_brand_qty"))
            .unionByName(whse.select(F.col("b.k").alias("top_whseid"), F.col("b.v").alias("top_whseid_cbm")),
                         allowMissingColumns=True)
            .unionByName(week.select(F.date_from_unix_date(-F.col("b.neg_day")).alias("peak_week")),
                         allowMissingColumns=True))
    return rows.agg(*[F.max(c).alias(c) for c in ("top_brand", "top_brand_qty", "top_whseid",
                                                  "top_whseid_cbm", "peak_week")])


def reading_order_positions(plan: DataFrame, newest_first: bool = False) -> DataFrame:
    """Positions 1..n by week (the newest first on request), then category, brand and warehouse.

    Rows are numbered inside each week and offset by the rows of all earlier
    weeks, so the numbering is partitioned by week instead of funnelling every
    row through one task.
    """
    keys = ["week_start", *SERIES_KEYS]
    rows = plan.select(*keys)
    per_week = rows.groupBy("week_start").agg(F.count(F.lit(1)).alias("n"))
    offsets = per_week.select(
        "week_start",
        (F.sum("n").over(Window.orderBy(F.desc("week_start") if newest_first else "week_start")
                     .rowsBetween(Window.unboundedPreceding, -1)))
        .alias("offset"))
    within = F.row_number().over(Window.partitionBy("week_start").orderBy(*SERIES_KEYS))
    numbered = rows.select(*keys, within.alias("within"))
    return numbered.join(offsets, "week_start").select(
        *keys, (F.coalesce(F.col("offset"), F.lit(0)) + F.col("within")).cast("long").alias("position"))
