"""Accuracy metrics, status bands, labels and planning views."""

import datetime as dt
import math

from pyspark.sql import functions as F

from shipcast.functions.bands import capacity_status, compact_number, wmape_status
from shipcast.functions.metrics import regression_metrics
from shipcast.operators import planning as P
from shipcast.operators import rollup as R

PLAN = ("week_start date, category string, brand string, whseid string, is_holiday_season int, "
        "is_tet_season int, total_qty double, predicted_total_qty double, total_cbm double, "
        "predicted_total_cbm double")


def test_metric_values(spark):
    df = spark.createDataFrame([(8.0, 5.0), (12.0, 16.0)], "y double, p double")
    r = df.agg(*regression_metrics("y", "p")).first()
    assert math.isclose(r.mae, 3.5) and math.isclose(r.rmse, math.sqrt(12.5))
    assert math.isclose(r.wmape, 0.35) and math.isclose(r.forecast_bias, 0.05)


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([(0.0, 1.0), (0.0, 2.0)], "y double, p double")
    r = df.agg(*regression_metrics("y", "p")).first()
    assert r.wmape == 0.0 and r.forecast_bias == 0.0


def test_bands_and_labels(spark):
    df = spark.createDataFrame([(v,) for v in (None, 0.2, 0.3, 0.5, 30000.0, 22000.0, 1000.0)], "v double")
    got = [r.s for r in df.select(wmape_status(F.col("v")).alias("s")).collect()]
    assert got[:4] == [None, "Stable", "Watch", "High uncertainty"]
    cap = [r.s for r in df.select(capacity_status(F.col("v")).alias("s")).collect()][4:]
    assert cap == ["Over capacity", "Near capacity", "Within capacity"]
    assert df.select(capacity_status(F.col("v"), 0).alias("s")).first().s == "No threshold"
    labels = spark.createDataFrame([(v,) for v in (1234567.0, 12345.0, 999.0, None, -2500.0)], "v double")
    assert [r.s for r in labels.select(compact_number(F.col("v")).alias("s")).collect()] == [
        "1.23M", "12.3K", "999", "N/A", "-2.5K"]


def test_peak_week_of_nothing_is_null(spark):
    empty = spark.createDataFrame([], "week_start date, total_qty double")
    r = R.peak_week(empty, "total_qty").first()
    assert r.week_start is None and r.total_qty is None


def test_peak_week_ties_go_to_earliest(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 8), 5.0), (dt.date(2024, 1, 1), 5.0), (dt.date(2024, 1, 15), 1.0)],
                               "week_start date, total_qty double")
    assert R.peak_week(df, "total_qty").first().week_start == dt.date(2024, 1, 1)


def plan(spark, rows):
    # Made-up plan rows for the test.
    return spark.createDataFrame(rows, PLAN)


def test_empty_slice_gives_nulls(spark):
    rows = [(dt.date(2025, 1, 6), "A", "B", "W1", 0, 0, 10.0, 12.0, 1.0, None)]
    p = plan(spark, rows)
    kpi = P.headline_kpis(P.plan_slice(p, categories=[])).first()
    assert (kpi.forecast_qty, kpi.forecast_cbm, kpi.peak_week, kpi.qty_bias) == (None, None, None, None)
    kpi = P.headline_kpis(p).first()
    assert (kpi.forecast_qty, kpi.forecast_cbm, kpi.qty_bias) == (12.0, 0.0, 0.2)
    alert = P.peak_volume_alert(P.plan_slice(p, warehouses=[])).first()
    assert (alert.peak_week, alert.peak_cbm, alert.status) == (None, 0.0, "Within capacity")


def test_reading_order_positions_match_a_global_sort(spark):
    rows = [(dt.date(2025, 1, 6) + dt.timedelta(days=7 * (i % 3)), f"C{i % 2}", f"B{i % 5}", f"W{i}", 0, 0,
             1.0, 1.0, 1.0, 1.0) for i in range(30)]
    p = plan(spark, rows)
    got = [(r.week_start, r.category, r.brand, r.whseid) for r in P.reading_order_positions(p).orderBy("position").collect()]
    assert got == sorted((r[0], r[1], r[2], r[3]) for r in rows)
    assert [r.position for r in P.reading_order_positions(p).orderBy("position").collect()] == list(range(1, 31))


def test_top_contributors_ties(spark):
    rows = [(dt.date(2025, 1, 6), "A", "ZED", "W2", 0, 0, 1.0, 5.0, 1.0, 3.0),
            (dt.date(2025, 1, 13), "A", "ABE", "W1", 0, 0, 1.0, 5.0, 1.0, 3.0)]
    r = P.top_contributors(plan(spark, rows)).first()
    assert (r.top_brand, r.top_whseid, r.peak_week) == ("ABE", "W1", dt.date(2025, 1, 6))


def test_compact_labels_match_python_formatting(spark, data_root):
    from shipcast.plans.shipments import compact_number_labels

    def label(v):
        if v is None:
            return "N/A"
        if abs(v) >= 1_000_000:
            return f"{v / 1_000_000:.2f}M"
        if abs(v) >= 1_000:
            return f"{v / 1_000:.1f}K"
        return f"{v:,.0f}"

    for r in compact_number_labels(spark, f"{data_root}/sf0.001").collect():
        want = label(r.total_qty)
        # An exact tie may round either way; compare the numbers when the texts differ.
        assert r.label == want or (r.label[-1] == want[-1] and abs(float(r.label[:-1]) - float(want[:-1])) <= 0.1)
