"""Planning views over the forecast plan rows (moving-average forecasts of the test weeks)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcast import SERIES_KEYS
from shipcast.functions.bands import capacity_status_of
from shipcast.operators import planning as P
from shipcast.operators.reserve import reserve_forecast
from shipcast.plans.accuracy import STANDIN_CBM_SQL, STANDIN_QTY_SQL, standin_predictions
from shipcast.plans.features import holidays
from shipcast.plans.shipments import WEEKLY_PANEL_SQL, key_sql, weekly_panel
from shipcast.sources.tables import read_table

# The slice planners look at by default: two categories, three warehouses, spring 2025.
SLICE_CATEGORIES = ("AMBIENT", "SNACKS")
SLICE_WAREHOUSES = ("W101", "W104", "W108")
SLICE_WEEKS = ("2025-03-03", "2025-06-30")


def plan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and volume forecasts side by side per week and series."""
    return P.join_targets(standin_predictions(spark, data_dir, "total_qty"),
                          standin_predictions(spark, data_dir, "total_cbm"))


def join_target_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rows: every quantity forecast row with its volume forecast where one exists."""
    return plan_rows(spark, data_dir)


def default_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.plan_slice(plan_rows(spark, data_dir), SLICE_CATEGORIES, None, SLICE_WAREHOUSES, SLICE_WEEKS)


def planning_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rows of the default categories, warehouses and week range."""
    return default_slice(spark, data_dir)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast quantity, volume, peak week and quantity bias of the default slice."""
    return P.headline_kpis(default_slice(spark, data_dir))


def peak_volume_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak weekly forecast volume against the default warehouse capacity."""
    return P.peak_volume_alert(plan_rows(spark, data_dir))


def weekly_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly actual against forecast quantity and volume."""
    return P.weekly_plan(plan_rows(spark, data_dir))


def actual_vs_forecast_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly actual and forecast quantity in long form."""
    return P.actual_vs_forecast_long(P.weekly_plan(plan_rows(spark, data_dir)))


def warehouse_forecast_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total forecast volume per warehouse, ranked, with capacity status."""
    return P.warehouse_load(plan_rows(spark, data_dir))


def warehouse_weekly_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volume per warehouse and week against weekly capacity."""
    return P.warehouse_weekly_capacity(plan_rows(spark, data_dir))


def monthly_capacity_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volume per warehouse and month against the month's capacity."""
    return P.warehouse_monthly_outlook(plan_rows(spark, data_dir))


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top brand by quantity, top warehouse by volume and peak demand week."""
    return P.top_contributors(plan_rows(spark, data_dir))


def forecast_detail_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan rows numbered in planner reading order."""
    return P.reading_order_positions(plan_rows(spark, data_dir))


def capacity_by_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volume per warehouse and week against that warehouse's own weekly capacity."""
    return P.warehouse_own_capacity(plan_rows(spark, data_dir), read_table(spark, data_dir, "warehouse_capacity"))


def relieve_overloaded_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume to move each week from warehouses over their own capacity to those with room."""
    return P.relief_moves(capacity_by_warehouse(spark, data_dir))


def reserve_warehouse_space(spark: SparkSession, data_dir: str, start: str = "2025-01-06") -> DataFrame:
    """Volume to expect and space to reserve at each warehouse, four weeks ahead, against its own capacity."""
    forecast = reserve_forecast(weekly_panel(spark, data_dir), holidays(spark, data_dir), dt.date.fromisoformat(start))
    return P.with_own_capacity(forecast, read_table(spark, data_dir, "warehouse_capacity")).withColumn(
        "status", capacity_status_of(F.col("reserve_cbm"), F.col("weekly_capacity_cbm")))


def history_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly history as planners look it up: totals per series, numbered with the newest week first."""
    panel = weekly_panel(spark, data_dir)
    positions = P.reading_order_positions(panel, newest_first=True)
    return positions.join(panel, ["week_start", *SERIES_KEYS]).select(
        "position", "week_start", *SERIES_KEYS, "total_qty", "total_cbm")


# ---------------------------------------------------------------------------
# The same results in SQL over the tables.

JOIN_TARGET_PREDICTIONS_SQL = f"""
SELECT q.week_start, q.category, q.brand, q.whseid, q.is_holiday_season, q.is_tet_season, q.total_qty,
       q.p AS predicted_total_qty, c.total_cbm, c.p AS predicted_total_cbm
FROM ({STANDIN_QTY_SQL}) q LEFT JOIN ({STANDIN_CBM_SQL}) c USING (week_start, category, brand, whseid)"""

PLANNING_SLICE_SQL = f"""
SELECT * FROM ({JOIN_TARGET_PREDICTIONS_SQL}) p
WHERE category IN ('AMBIENT', 'SNACKS') AND whseid IN ('W101', 'W104', 'W108')
  AND week_start BETWEEN DATE '2025-03-03' AND DATE '2025-06-30'"""

HEADLINE_KPIS_SQL = f"""
WITH s AS ({PLANNING_SLICE_SQL}),
w AS (SELECT week_start, sum(predicted_total_qty) AS wq FROM s GROUP BY 1)
SELECT CASE WHEN count(*) > 0 THEN sum(predicted_total_qty) END AS forecast_qty,
       CASE WHEN count(*) > 0 THEN coalesce(sum(predicted_total_cbm), 0.0) END AS forecast_cbm,
       (SELECT week_start FROM w ORDER BY wq DESC, week_start LIMIT 1) AS peak_week,
       CASE WHEN count(*) > 0 THEN coalesce((sum(predicted_total_qty) - sum(total_qty)) / nullif(sum(total_qty), 0), 0.0)
       END AS qty_bias
FROM s"""

PEAK_VOLUME_ALERT_SQL = f"""
WITH w AS (SELECT week_start, coalesce(sum(predicted_total_cbm), 0.0) AS wc
           FROM ({JOIN_TARGET_PREDICTIONS_SQL}) p GROUP BY 1),
b AS (SELECT week_start, wc FROM w ORDER BY wc DESC, week_start LIMIT 1),
one AS (SELECT 1 AS k)
SELECT b.week_start AS peak_week, coalesce(b.wc, 0.0) AS peak_cbm,
       CASE WHEN coalesce(b.wc, 0.0) / 25000.0 >= 1 THEN 'Over capacity'
            WHEN coalesce(b.wc, 0.0) / 25000.0 >= 0.85 THEN 'Near capacity' ELSE 'Within capacity' END AS status
FROM one LEFT JOIN b ON TRUE"""

WEEKLY_PLAN_SQL = f"""
SELECT week_start, coalesce(sum(total_qty), 0.0) AS actual_qty, coalesce(sum(predicted_total_qty), 0.0) AS predicted_qty,
       coalesce(sum(total_cbm), 0.0) AS actual_cbm, coalesce(sum(predicted_total_cbm), 0.0) AS predicted_cbm
FROM ({JOIN_TARGET_PREDICTIONS_SQL}) p GROUP BY 1"""

ACTUAL_VS_FORECAST_LONG_SQL = f"""
SELECT week_start, 'actual_qty' AS series, actual_qty AS quantity FROM ({WEEKLY_PLAN_SQL}) a
UNION ALL SELECT week_start, 'predicted_qty', predicted_qty FROM ({WEEKLY_PLAN_SQL}) b"""

_STATUS = """CASE WHEN predicted_cbm / 25000.0 >= 1 THEN 'Over capacity'
            WHEN predicted_cbm / 25000.0 >= 0.85 THEN 'Near capacity' ELSE 'Within capacity' END"""

WAREHOUSE_FORECAST_LOAD_SQL = f"""
SELECT whseid, predicted_cbm, CAST(row_number() OVER (ORDER BY predicted_cbm DESC, whseid) AS INTEGER) AS rank,
       {_STATUS} AS status
FROM (SELECT whseid, coalesce(sum(predicted_total_cbm), 0.0) AS predicted_cbm
      FROM ({JOIN_TARGET_PREDICTIONS_SQL}) p GROUP BY 1) w"""

WAREHOUSE_WEEKLY_CAPACITY_SQL = f"""
SELECT whseid, week_start, predicted_cbm, predicted_cbm / 25000.0 AS utilisation, {_STATUS} AS status
FROM (SELECT whseid, week_start, coalesce(sum(predicted_total_cbm), 0.0) AS predicted_cbm
      FROM ({JOIN_TARGET_PREDICTIONS_SQL}) p GROUP BY 1, 2) w"""

TOP_CONTRIBUTORS_SQL = f"""
WITH p AS ({JOIN_TARGET_PREDICTIONS_SQL}),
b AS (SELECT brand, sum(predicted_total_qty) AS v FROM p GROUP BY 1 ORDER BY v DESC NULLS LAST, brand LIMIT 1),
h AS (SELECT whseid, coalesce(sum(predicted_total_cbm), 0.0) AS v FROM p GROUP BY 1 ORDER BY v DESC, whseid LIMIT 1),
k AS (SELECT week_start, sum(predicted_total_qty) AS v FROM p GROUP BY 1 ORDER BY v DESC NULLS LAST, week_start LIMIT 1)
SELECT (SELECT brand FROM b) AS top_brand, (SELECT v FROM b) AS top_brand_qty,
       (SELECT whseid FROM h) AS top_whseid, (SELECT v FROM h) AS top_whseid_cbm,
       (SELECT week_start FROM k) AS peak_week"""

FORECAST_DETAIL_ORDERING_SQL = f"""
SELECT week_start, category, brand, whseid,
       row_number() OVER (ORDER BY week_start, category, brand, whseid) AS position
FROM ({JOIN_TARGET_PREDICTIONS_SQL}) p"""

HISTORY_DETAIL_SQL = f"""
SELECT row_number() OVER (ORDER BY week_start DESC, category, brand, whseid) AS position,
       week_start, category, brand, whseid, total_qty, total_cbm
FROM ({WEEKLY_PANEL_SQL}) p"""

MONTHLY_CAPACITY_OUTLOOK_SQL = f"""
WITH p AS ({JOIN_TARGET_PREDICTIONS_SQL}),
w AS (SELECT CAST(date_trunc('month', week_start) AS DATE) AS month, count(DISTINCT week_start) AS weeks FROM p GROUP BY 1),
v AS (SELECT whseid, CAST(date_trunc('month', week_start) AS DATE) AS month,
             coalesce(sum(predicted_total_cbm), 0.0) AS predicted_cbm FROM p GROUP BY 1, 2)
SELECT v.whseid, v.month, v.predicted_cbm, w.weeks, w.weeks * 25000.0 AS capacity,
       v.predicted_cbm / (w.weeks * 25000.0) AS utilisation,
       CASE WHEN v.predicted_cbm / (w.weeks * 25000.0) >= 1 THEN 'Over capacity'
            WHEN v.predicted_cbm / (w.weeks * 25000.0) >= 0.85 THEN 'Near capacity' ELSE 'Within capacity' END AS status
FROM v JOIN w USING (month)"""

CAPACITY_BY_WAREHOUSE_SQL = f"""
WITH own AS (SELECT {key_sql('whseid')} AS whseid, min(weekly_capacity_cbm) AS capacity FROM warehouse_capacity
             WHERE weekly_capacity_cbm IS NOT NULL AND NOT isnan(weekly_capacity_cbm) GROUP BY 1),
load AS (SELECT whseid, week_start, coalesce(sum(predicted_total_cbm), 0.0) AS predicted_cbm
         FROM ({JOIN_TARGET_PREDICTIONS_SQL}) p GROUP BY ALL),
rated AS (SELECT load.*, coalesce(capacity, 25000.0) AS weekly_capacity_cbm FROM load LEFT JOIN own USING (whseid)),
used AS (SELECT *, CASE WHEN weekly_capacity_cbm > 0 THEN predicted_cbm / weekly_capacity_cbm END AS utilisation FROM rated)
SELECT *, CASE WHEN utilisation IS NULL THEN 'No threshold' WHEN utilisation >= 1 THEN 'Over capacity'
               WHEN utilisation >= 0.85 THEN 'Near capacity' ELSE 'Within capacity' END AS status FROM used"""

RELIEVE_OVERLOADED_WAREHOUSES_SQL = f"""
WITH g AS (SELECT week_start, whseid, predicted_cbm - weekly_capacity_cbm AS gap FROM ({CAPACITY_BY_WAREHOUSE_SQL}) c
           WHERE weekly_capacity_cbm > 0),
e AS (SELECT *, sum(abs(gap)) OVER (PARTITION BY week_start, gap > 0 ORDER BY abs(gap) DESC, whseid ROWS UNBOUNDED PRECEDING) AS z
      FROM g WHERE gap <> 0),
o AS (SELECT week_start, whseid, z - gap AS a, z FROM e WHERE gap > 0),
r AS (SELECT week_start, whseid, z + gap AS a, z FROM e WHERE gap < 0
      UNION ALL SELECT week_start, 'no room', coalesce(max(z) FILTER (WHERE gap < 0), 0), 'infinity'::DOUBLE FROM e GROUP BY week_start)
SELECT o.week_start, o.whseid AS from_whseid, r.whseid AS to_whseid, least(o.z, r.z) - greatest(o.a, r.a) AS moved_cbm
FROM o JOIN r ON o.week_start = r.week_start AND o.a < r.z AND r.a < o.z
WHERE least(o.z, r.z) - greatest(o.a, r.a) >= 0.001"""
