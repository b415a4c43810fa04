"""Quality checks and the quality suite."""

import pytest
from pyspark.sql import functions as F

from shipcast.operators import quality as Q

UPLOAD = "week_start string, category string, brand string, whseid string, total_qty double"


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_every_missing_cell_counts_and_so_does_every_further_copy(spark):
    # Made-up cells for the test: one row lacks two keys, one a measure; three rows are alike, and so are two with gaps.
    rows = [("2020-02-03", None, None, "R1", 4.0), ("2020-02-03", "JUICE", "LIME", "R1", None)] + [
        ("2020-02-10", "JUICE", "LIME", "R2", 6.0)] * 3 + [(None, "JUICE", None, "R2", 6.0)] * 2
    df = spark.createDataFrame(rows, UPLOAD)
    assert one(Q.missing_values(df))["count"] == 2 + 1 + 2 * 2
    assert one(Q.duplicated_rows(df))["count"] == 2 + 1


def test_negatives_are_counted_per_measure(spark):
    df = spark.createDataFrame([(-1.0, 2.0), (-2.0, -0.5), (0.0, None)], "total_qty double, total_cbm double")
    r = one(Q.negative_values(df))
    assert r["count"] == 3 and r.details == {"total_qty": 2, "total_cbm": 1}


def test_a_value_below_the_lower_fence_is_an_outlier(spark):
    # Quartiles 100.25 and 102.75, so the fences lie 3.75 beyond them.
    df = spark.createDataFrame([(v,) for v in (104.0, 100.0, -50.0, 102.0, 101.0, 103.0)], "total_qty double")
    r = one(Q.outliers(df, "total_qty"))
    assert (r.lower, r.upper, r["count"]) == (96.5, 106.5, 1)


def test_gaps_belong_to_their_series(spark):
    # Two shops take turns; only the first misses weeks of its own.
    weeks = {"R1": ("2020-02-03", "2020-02-24", "2020-03-02"), "R2": ("2020-02-10", "2020-02-17")}
    df = spark.createDataFrame([(w, "JUICE", "LIME", shop, 1.0) for shop, ws in weeks.items() for w in ws], UPLOAD)
    gaps = Q.date_gaps(df, "week_start", ("category", "brand", "whseid")).collect()
    assert [(g.whseid, g.missing_periods, str(g.first_missing_date)) for g in gaps] == [("R1", 2, "2020-02-10")]


def test_a_sound_table_passes_the_whole_suite(spark):
    weeks = ("2020-02-03", "2020-02-10", "2020-02-17", "2020-02-24")
    df = spark.createDataFrame([(w, "JUICE", "LIME", "R1", 5.0 + i) for i, w in enumerate(weeks)], UPLOAD)
    suite = Q.quality_suite(df, split_date="2020-02-17", week_col="week_start").collect()
    assert [(r.check, r.severity) for r in sorted(suite, key=lambda r: r.position)] == [(c, "info") for c in Q.SUITE_ORDER]


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(v,) for v in (10.0, 10.0, -5.0, 1000.0)], "total_qty double")
    f = one(Q.quartile_fences(df, "total_qty"))
    iqr = 257.5 - 6.25
    assert (f.lower, f.upper) == (6.25 - 1.5 * iqr, 257.5 + 1.5 * iqr)


def test_outlier_edges(spark):
    none = spark.createDataFrame([(None,), (float("nan"),)], "total_qty double")
    r = one(Q.outliers(none, "total_qty"))
    assert (r.severity, r["count"], r.lower) == ("warning", 0, None)
    flat = spark.createDataFrame([(5.0,), (5.0,), (100.0,)] + [(5.0,)] * 5, "total_qty double")
    r = one(Q.outliers(flat, "total_qty"))
    assert (r.severity, r["count"]) == ("info", 0)
    absent = spark.createDataFrame([(1,), (2,)], "x int")
    r = one(Q.outliers(absent, "total_qty"))
    assert (r.severity, r["count"]) == ("error", 2)


def test_approximate_quartiles_within_rank_error(spark):
    df = spark.range(10_000).select(((F.col("id") * 7919) % 10_000).cast("double").alias("total_qty"))
    r = one(Q.quartile_fences(df, "total_qty", approximate=True))
    iqr = (r.upper - r.lower) / 4
    q1, q3 = r.lower + 1.5 * iqr, r.upper - 1.5 * iqr
    # The values are 0..9999, so a value is its own rank.
    assert abs(q1 - 0.25 * 9_999) <= 100 and abs(q3 - 0.75 * 9_999) <= 100


def test_monday_check(spark):
    df = spark.createDataFrame([("2023-01-02",), ("2023-01-03",), ("week 3",), (None,)], "week_start string")
    r = one(Q.monday_check(df, "week_start"))
    assert (r.severity, r["count"]) == ("error", 1)
    r = one(Q.monday_check(df, "absent"))
    assert (r.severity, r["count"]) == ("warning", 0)


def test_leakage_risks_add_up(spark):
    df = spark.createDataFrame([("2020-02-03",), ("not a date",), ("2020-02-10",)], "week_start string")
    # Both parsable weeks lie before the split, and one feature is this week's quantity in disguise.
    names = ["brand", "QTY_share", "history_of_qty", "qty_rolling_4", "Total_Qty"]
    r = one(Q.leakage_risk(df, "week_start", "2021-01-04", names, "total_qty"))
    assert (r.severity, r["count"], r.empty_side, r.flagged) == ("warning", 2, True, ["QTY_share", "Total_Qty"])
    # The split week itself belongs to the later side.
    assert one(Q.leakage_risk(df, "week_start", "2020-02-10"))["count"] == 0


def test_invalid_date_sample(spark):
    df = spark.createDataFrame([(v,) for v in ("z", "b", "a", "a", "", "c", "d", "2023-01-02", None, "e")],
                               "week_start string")
    r = one(Q.invalid_dates(df, "week_start"))
    assert (r.severity, r["count"], r.sample) == ("error", 8, ["", "a", "b", "c", "d"])


@pytest.mark.parametrize("check", ["missing", "dups", "neg", "monday"])
def test_grouped_checks_equal_per_group_checks(spark, data_root, check):
    up = spark.read.parquet(f"{data_root}/sf0.001/weekly_uploads.parquet")
    fns = {"missing": lambda d, by: Q.missing_values(d, by), "dups": lambda d, by: Q.duplicated_rows(d, by),
           "neg": lambda d, by: Q.negative_values(d, by=by), "monday": lambda d, by: Q.monday_check(d, "week_start", by)}
    grouped = {r.upload_id: r["count"] for r in fns[check](up, ("upload_id",)).collect()}
    first = sorted(grouped)[0]
    alone = fns[check](up.where(F.col("upload_id") == first).drop("upload_id"), ()).first()["count"]
    assert grouped[first] == alone


def test_outlier_check_equals_fences_from_spark_percentile(spark, data_root):
    up = spark.read.parquet(f"{data_root}/odd/weekly_uploads.parquet")
    for by in ((), ("upload_id",)):
        v = F.when(~F.isnan("total_qty"), F.col("total_qty"))
        want = {}
        values = {}
        for r in up.select(*by, v.alias("v")).collect():
            values.setdefault(tuple(r[k] for k in by), []).append(r.v)
        for r in up.groupBy(*by).agg(F.percentile(v, [0.25, 0.75]).alias("q")).collect():
            group = tuple(r[k] for k in by)
            low, high = r.q or (None, None)
            if low == high:
                want[group] = (0, None, None)
                continue
            fences = (low - 1.5 * (high - low), high + 1.5 * (high - low))
            want[group] = (sum(x is not None and not fences[0] <= x <= fences[1] for x in values[group]), *fences)
        got = {tuple(r[k] for k in by): (r["count"], r.lower, r.upper) for r in Q.outliers(up, "total_qty", by).collect()}
        assert got == want


def test_outliers_of_an_unnamed_group_and_of_an_empty_table(spark):
    # Made up for the test: one upload without an id.
    df = spark.createDataFrame([(None, float(x)) for x in (1, 2, 3, 4, 90)] + [(1, 5.0)], "upload long, total_qty double")
    assert {r.upload: r["count"] for r in Q.outliers(df, by=("upload",)).collect()} == {None: 1, 1: 0}
    empty = one(Q.outliers(df.where("false")))
    assert (empty.severity, empty["count"]) == ("warning", 0)


def test_approximate_outliers_count_outside_their_own_fences(spark, data_root):
    up = spark.read.parquet(f"{data_root}/odd/weekly_uploads.parquet")
    r = one(Q.outliers(up, "total_qty", approximate=True))
    vals = [x.total_qty for x in up.select("total_qty").collect()
            if x.total_qty is not None and x.total_qty == x.total_qty]
    assert r["count"] == sum(1 for v in vals if v < r.lower or v > r.upper)
    iqr = (r.upper - r.lower) / 4
    q1 = r.lower + 1.5 * iqr
    ranks = sorted(vals)
    lo = sum(1 for v in ranks if v < q1)
    hi = sum(1 for v in ranks if v <= q1)
    target = 0.25 * (len(ranks) - 1)
    assert lo - 0.01 * len(ranks) <= target <= hi + 0.01 * len(ranks)
