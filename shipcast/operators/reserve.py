"""How much volume to expect at each warehouse some weeks ahead, and how much space to keep for it.

All steps work on one row per warehouse and week, whatever the number of shipment lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipcast.operators.calendar import holiday_features

#: Weeks whose median is the usual volume, and weeks from which its spread is learned.
USUAL_WEEKS, SPREAD_WEEKS = 26, 104


def warehouse_volumes(panel: DataFrame, start: dt.date, ahead: int) -> DataFrame:
    """Weekly volume of every warehouse, from the first week or ``start`` to ``ahead`` weeks after the last one.

    ``actual_cbm`` is 0 for weeks without shipments and null after the last week; ``known_cbm`` is
    also null before the warehouse's first shipment.
    """
    span = panel.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).first()
    if span.first is None:
        return panel.select("whseid", "week_start", F.col("total_cbm").alias("actual_cbm"), F.col("total_cbm").alias("known_cbm"))
    mondays = F.sequence(F.lit(min(span.first, start)), F.lit(span.last + dt.timedelta(weeks=ahead)), F.expr("INTERVAL 7 DAYS"))
    shipped = panel.groupBy("whseid", "week_start").agg(F.sum("total_cbm").alias("cbm"))
    weeks = panel.groupBy("whseid").agg(F.min("week_start").alias("opened")).select("whseid", "opened", F.explode(mondays).alias("week_start"))
    actual = F.when(F.col("week_start") <= F.lit(span.last), F.coalesce("cbm", F.lit(0.0)))
    return weeks.join(shipped, ["whseid", "week_start"], "left").select(
        "whseid", "week_start", actual.alias("actual_cbm"), F.when(F.col("week_start") >= F.col("opened"), actual).alias("known_cbm"))


def reserve_forecast(panel: DataFrame, calendar: DataFrame, start: dt.date, ahead: int = 4, share: float = 0.9) -> DataFrame:
    """Typical volume and the volume to reserve per warehouse and week from ``start`` on, each known ``ahead`` weeks before.

    Typical is the median of half a year, times the usual rise of all warehouses together in earlier
    seasons before the lunar new year. What to reserve is typical times the ratio that ``share`` of the
    warehouse's earlier weeks stayed below. Medians keep single absurd volumes out of both. A warehouse
    that has not shipped by then gets 0.
    """
    def earlier(weeks: int) -> Window:
        return Window.partitionBy("whseid").orderBy("week_start").rowsBetween(-ahead - weeks + 1, -ahead)

    volumes = warehouse_volumes(panel, start, ahead)
    season = holiday_features(volumes, calendar).select("week_start", "is_tet_season")
    usual = volumes.join(season, "week_start").withColumn("usual", F.percentile("known_cbm", F.lit(0.5)).over(earlier(USUAL_WEEKS)))
    # One row per week of a season: a few dozen, however many warehouses there are.
    rises = usual.where("is_tet_season = 1").groupBy("week_start").agg(F.median(F.try_divide("known_cbm", "usual")).alias("rise"))
    before = Window.orderBy(F.unix_date("week_start")).rangeBetween(Window.unboundedPreceding, -7 * ahead)
    rises = rises.select("week_start", F.percentile("rise", F.lit(0.5)).over(before).alias("rise"))
    typical = usual.join(rises, "week_start", "left").withColumn(
        "typical_cbm", F.coalesce(F.col("usual") * F.coalesce("rise", F.lit(1.0)), F.lit(0.0)))
    spread = typical.select(
        "*", F.percentile(F.try_divide("known_cbm", "typical_cbm"), F.lit(share)).over(earlier(SPREAD_WEEKS)).alias("ratio"),
        F.percentile("known_cbm", F.lit(share)).over(earlier(SPREAD_WEEKS)).alias("high"))
    # A warehouse that mostly stands idle has a typical volume of 0, which no ratio can raise.
    high = F.when(F.col("typical_cbm") > 0, F.col("typical_cbm") * F.col("ratio")).otherwise(F.col("high"))
    return spread.where(F.col("week_start") >= F.lit(start)).select(
        "whseid", "week_start", "typical_cbm", F.greatest("typical_cbm", high).alias("reserve_cbm"), "actual_cbm")
