"""Boosted-tree models, request features and batch scoring."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shipcast.operators import clean as C
from shipcast.operators import features as FE
from shipcast.operators import rollup as R
from shipcast.operators import scoring as S

PANEL = "week_start date, category string, brand string, whseid string, total_qty double, total_cbm double"
CAL = "name string, date date, pre_window_days int"
REQ = "request_id long, batch_id long, week_start string, category string, brand string, whseid string"


def calendar(spark):
    # Made-up holiday rows for the test.
    return spark.createDataFrame([("tet", dt.date(2025, 1, 29), 28), ("christmas", dt.date(2024, 12, 25), 21)], CAL)


def synthetic_panel(spark, series=6, weeks=60):
    # Made-up weekly series for the test: a seasonal level per series plus a trend.
    rows = []
    for s in range(series):
        for w in range(weeks):
            d = dt.date(2023, 1, 2) + dt.timedelta(days=7 * w)
            q = 50.0 + 10 * s + 20 * ((w + s) % 4) + w
            rows.append((d, f"C{s % 2}", f"B{s}", f"W{s % 3}", q, q / 10))
    return spark.createDataFrame(rows, PANEL)


def test_request_features_equal_training_features(spark):
    # Made up for the test: three weeks of one shop, then requests with spelling faults, a repeat and a bad week.
    weeks = [("2022-08-01", 40.0), ("2022-08-08", 44.0), ("2022-08-15", 55.0)]
    hist = spark.createDataFrame([(dt.date.fromisoformat(w), "COLD", "MINT", "N4", q, q / 8) for w, q in weeks], PANEL)
    req = spark.createDataFrame([(11, 3, "2022-08-22", "cold ", "Mint", "n4"), (12, 3, "2022-08-26", "cold", "mint", "n4"),
                                 (13, 4, "2022-09-05", "COLD", "mint", "N4"), (14, 4, "2022-09-05", "cold", "MINT", "n4")], REQ)
    spec = FE.FeatureSpec(lags=(1, 2), windows=(2,))
    checked = S.validate_requests(req, hist)
    assert {r.request_id: r.reason for r in checked.collect()} == {
        11: None, 12: "not_monday", 13: "repeated_in_batch", 14: "repeated_in_batch"}
    feats = S.request_features(checked.where(F.col("reason").isNull()), hist, calendar(spark), spec).first()
    assert (feats.brand, feats.total_qty_lag_1, feats.total_qty_lag_2, feats.total_qty_rolling_mean_2) == ("MINT", 55, 44, 49.5)
    assert feats.total_qty_lag_diff_1 == 11 and abs(feats.total_qty_lag_pct_change_1 - 0.25) < 1e-12


def test_second_request_in_a_row_is_not_scorable(spark):
    history = [(dt.date(2025, 1, 6) + dt.timedelta(days=7 * i), "A", "B", "C", 100.0 + i, 1.0) for i in range(14)]
    hist = spark.createDataFrame(history, PANEL)
    last = history[-1][0]
    req = spark.createDataFrame([(1, 1, str(last + dt.timedelta(days=7)), "A", "B", "C"),
                                 (2, 1, str(last + dt.timedelta(days=14)), "A", "B", "C")], REQ)
    spec = FE.FeatureSpec()
    checked = S.validate_requests(req, hist)
    feats = S.request_features(checked.where(F.col("reason").isNull()), hist, calendar(spark), spec)
    ok = {r.request_id: r.ok for r in feats.select("request_id", S.complete_features(feats, spec).alias("ok")).collect()}
    assert ok == {1: True, 2: False}


def test_batches_join_only_the_history_in_reach(spark):
    # Made up for the test: a long series with a gap, asked for in the gap and after its end by many batches.
    start = dt.date(2015, 1, 5)
    week = [start + dt.timedelta(days=7 * i) for i in range(320)]
    hist = spark.createDataFrame([(d, "A", "B", "C", 100.0 + i % 7, 1.0) for i, d in enumerate(week[:300]) if i != 200], PANEL)
    asked = [(10 * b + i, b, str(week[w]), "A", "B", "C") for b in range(20) for i, w in enumerate((200, 300) if b % 2 else (300,))]
    checked = S.validate_requests(spark.createDataFrame(asked, REQ), hist)
    spec = FE.FeatureSpec()
    feats = S.request_features(checked, hist, calendar(spark), spec).collect()
    assert len(feats) == len(asked)
    # The same weeks as rows of the history itself, their own targets unread.
    unknown = spark.createDataFrame([(week[200], "A", "B", "C", None, None), (week[300], "A", "B", "C", None, None)], PANEL)
    alone = {w: FE.add_history_features(hist.unionByName(unknown.where(F.col("week_start") == w)), spec)
             .where(F.col("week_start") == w).first() for w in (week[200], week[300])}
    for r in feats:
        assert [r[c] for c in spec.history_columns] == [alone[r.week_start][c] for c in spec.history_columns]


def test_history_and_batch_guards(spark):
    from shipcast.operators import contracts as V
    up = "week_start string, category string, brand string, whseid string, total_qty double, total_cbm double"
    # Made-up scoring history rows for the test.
    good = spark.createDataFrame([("2022-08-01", "cold ", "mint", "n4", 40.0, 5.0),
                                  ("2022-08-08", "Cold", "MINT", "N4", 44.0, 5.5)], up)
    hist = V.validate_history(good)
    assert {r.category for r in hist.collect()} == {"COLD"}
    for bad, rule in ((("2022-08-01", "cold", "mint", "n4", 2.0, -3.0), "negative_measure"),
                      (("1 Aug 2022", "cold", "mint", "n4", 2.0, 3.0), "bad_week"),
                      (("2022-08-05", "cold", "mint", "n4", 2.0, 3.0), "non_monday")):
        try:
            V.validate_history(spark.createDataFrame([bad], up))
        except ValueError as err:
            assert rule in str(err)
        else:
            raise AssertionError(f"{rule} accepted")
    req = spark.createDataFrame([(5, 2, "2022-08-08", "cold", "mint", "n4")], REQ)
    try:
        V.validate_request_batch(req, hist)
    except ValueError as err:
        assert "overlaps" in str(err)
    else:
        raise AssertionError("overlapping request accepted")
    V.validate_request_batch(spark.createDataFrame([(5, 2, "2022-08-15", "cold", "mint", "n4")], REQ), hist)
