"""Calendar, holiday and history features and the model frame."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shipcast.operators import calendar as K
from shipcast.operators import features as FE

PANEL = "week_start date, category string, brand string, whseid string, total_qty double, total_cbm double"
CAL = "name string, date date, pre_window_days int"


def mondays(start, n):
    return [start + dt.timedelta(days=7 * i) for i in range(n)]


def panel(spark, values, start=dt.date(2024, 1, 1), key=("DRY", "ALPHA", "WH01")):
    # A made-up weekly series for the test.
    rows = [(d, *key, float(v), float(v) / 10) for d, v in zip(mondays(start, len(values)), values)]
    return spark.createDataFrame(rows, PANEL)


def calendar(spark):
    # Made-up holiday rows for the test: name, date and days of season before it.
    rows = [("new_year", dt.date(2025, 1, 1), 14), ("tet", dt.date(2025, 1, 29), 28),
            ("national_day", dt.date(2025, 9, 2), 14), ("mid_autumn", dt.date(2025, 10, 6), 21),
            ("christmas", dt.date(2025, 12, 25), 21)]
    return spark.createDataFrame(rows, CAL)


@pytest.mark.parametrize("h,expected", [(1, (1, 2, 4, 8, 12)), (2, (2, 4, 8, 12)), (4, (4, 8, 12)),
                                        (0, (1, 2, 4, 8, 12)), (13, (13, 14))])
def test_safe_lags(h, expected):
    assert FE.safe_lag_weeks((1, 2, 4, 8, 12), h) == expected
    assert all(n >= max(1, h) for n in FE.safe_lag_weeks((1, 2, 4, 8, 12), h))


def test_empty_lag_list_means_defaults():
    assert FE.safe_lag_weeks((), 1) == FE.DEFAULT_LAGS


def test_shifted_rolling_mean(spark):
    df = panel(spark, range(10, 18))
    spec = FE.FeatureSpec(horizon=2, windows=(2,))
    got = [r.m for r in df.select(FE.rolling_mean_columns(spec)[0].alias("m"), "week_start")
           .orderBy("week_start").collect()]
    assert got == [None, None, None, 10.5, 11.5, 12.5, 13.5, 14.5]


def test_model_frame_shape_and_no_identity(spark):
    values = [100 + (i * i) % 7 + i for i in range(20)]
    frame = FE.model_frame(panel(spark, values), calendar(spark))
    assert frame.count() == 8
    assert len(frame.columns) == 28
    row = frame.orderBy("week_start").first()
    assert row.total_qty_lag_1 + row.total_qty_lag_diff_1 != row.total_qty


def test_changing_a_week_changes_no_earlier_feature(spark):
    values = [100 + (i * 13) % 17 for i in range(30)]
    changed = list(values)
    changed[20] = 5000
    spec = FE.FeatureSpec()
    a = FE.add_history_features(panel(spark, values), spec)
    b = FE.add_history_features(panel(spark, changed), spec)
    cutoff = mondays(dt.date(2024, 1, 1), 30)[20]
    cols = spec.history_columns
    left = a.where(F.col("week_start") <= F.lit(cutoff)).select("week_start", *cols)
    right = b.where(F.col("week_start") <= F.lit(cutoff)).select("week_start", *cols)
    assert left.exceptAll(right).count() == 0


def test_lags_count_rows_not_weeks(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), "A", "B", "C", 1.0, 0.1),
                                (dt.date(2024, 6, 3), "A", "B", "C", 2.0, 0.2)], PANEL)
    spec = FE.FeatureSpec(lags=(1,))
    row = df.select("week_start", *FE.lag_columns(spec)).orderBy("week_start").collect()[1]
    assert row.total_qty_lag_1 == 1.0


def test_zero_second_lag_leaves_the_frame(spark):
    values = [5.0] * 14 + [0.0, 3.0, 4.0]
    frame = FE.model_frame(panel(spark, values), calendar(spark))
    weeks = {r.week_start for r in frame.collect()}
    assert mondays(dt.date(2024, 1, 1), 17)[16] not in weeks


def test_tet_season_edges(spark):
    weeks = spark.createDataFrame([(d,) for d in mondays(dt.date(2024, 12, 30), 7)], "week_start date")
    flags = {r.week_start: r.is_tet_season for r in K.holiday_features(weeks, calendar(spark)).collect()}
    assert flags[dt.date(2024, 12, 30)] == 0
    assert all(flags[d] == 1 for d in mondays(dt.date(2025, 1, 6), 5))
    assert flags[dt.date(2025, 2, 10)] == 0


def test_nearest_holiday_both_directions_and_repeats(spark):
    cal = calendar(spark)
    doubled = cal.unionByName(cal)
    weeks = spark.createDataFrame([(dt.date(2024, 12, 30),), (dt.date(2025, 1, 27),), (dt.date(2030, 1, 7),)],
                                  "week_start date")
    a = {r.week_start: r.days_to_nearest_holiday for r in K.holiday_features(weeks, cal).collect()}
    b = {r.week_start: r.days_to_nearest_holiday for r in K.holiday_features(weeks, doubled).collect()}
    assert a == b
    assert a[dt.date(2024, 12, 30)] == 2 and a[dt.date(2025, 1, 27)] == 2
    assert a[dt.date(2030, 1, 7)] == (dt.date(2030, 1, 7) - dt.date(2025, 12, 25)).days


def test_calendar_year_next_to_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 30),)], "week_start date")
    r = K.calendar_features(df).first()
    assert (r.year, r.weekofyear, r.month, r.is_year_end, r.is_month_end) == (2024, 1, 12, 1, 0)


def test_zero_filled_panel_keeps_totals(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), "A", "B", "C", 1.0, 0.1),
                                (dt.date(2024, 1, 29), "A", "B", "C", 2.0, 0.2)], PANEL)
    out = FE.zero_filled_panel(df).orderBy("week_start").collect()
    assert [r.filled for r in out] == [0, 1, 1, 1, 0]
    assert sum(r.total_qty for r in out) == 3.0


def test_gap_filling_counts_weeks(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1) + dt.timedelta(days=7 * w), "A", "B", "C", float(w + 1), 0.1)
                                for w in (0, 1, 2, 5)], PANEL)
    spec = FE.FeatureSpec(lags=(1, 2), windows=(2,), pct_change_fill=0.0)
    rows = FE.model_frame(df, calendar(spark), spec, complete_only=False, fill_gaps=True) \
        .orderBy("week_start").collect()
    assert len(rows) == 6
    last = rows[-1]
    # Week 5 follows two filled (zero) weeks: lag 1 and lag 2 are 0, so the change uses the fill value.
    assert (last.total_qty_lag_1, last.total_qty_lag_2, last.total_qty_lag_pct_change_1) == (0.0, 0.0, 0.0)
