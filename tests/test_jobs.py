"""Jobs that train models: the coming month, the planning cycle and the published plan."""

import datetime as dt
import json

import pytest

from shipcast.operators import clean as C
from shipcast.operators import rollup as R

RAW = ("actual_ship_date string, category string, whseid string, brand string, total_qty string, total_cbm string, "
       "week_no string, day_name string, remark string, source_file string")
PANEL = "week_start date, category string, brand string, whseid string, total_qty double, total_cbm double"


def calendar(spark):
    # Made-up holidays for the test.
    return spark.createDataFrame([("tet", dt.date(2025, 1, 29), 28), ("christmas", dt.date(2024, 12, 25), 21)], "name string, date date, pre_window_days int")


def week(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=7 * n)


@pytest.fixture(scope="module")
def raw(spark):
    # Made-up shipments for the test: two years of two shops.
    return spark.createDataFrame([(str(week(w)), "dry", f"k{s}", "oak", str(30 * s + w % 7), str(s + w % 3 + 1), None, None, None, "b.csv")
                                  for s in (1, 2) for w in range(100)], RAW)


def panel(spark):
    # Made up for the test: one steady series, one with a gap and a week of zeros, one that stopped, one too short.
    rows = [("A", w, 10.0 + w % 5) for w in range(80)]
    rows += [("B", w, 0.0 if w == 79 else 5.0) for w in range(80) if w not in (60, 61, 62)]
    rows += [("STOPPED", w, 7.0) for w in range(60)] + [("SHORT", w, 7.0) for w in range(72, 80)]
    return spark.createDataFrame([(week(w), "C", b, "W", q, q / 2) for b, w, q in rows], PANEL)


def test_a_number_too_large_for_a_double_makes_every_total_infinite(spark):
    # Made-up lines for the test.
    lines = [("2024-03-04", "dry", "k", "oak", q, "1", None, None, None, "a.csv") for q in ("1e400", "3")]
    total = R.weekly_panel(C.clean_lines(spark.createDataFrame(lines, RAW)))
    assert [(r.total_qty, r.total_cbm) for r in total.collect()] == [(float("inf"), 2.0)]
    assert R.weekly_total(total).first().total_qty == float("inf")
