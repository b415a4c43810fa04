"""Cleaning and roll-up of raw shipment lines."""

import datetime as dt

from pyspark.sql import functions as F

from shipcast.functions.text import canonical_key, parse_measure, parse_ship_date
from shipcast.operators import clean as C
from shipcast.operators import rollup as R

RAW = "actual_ship_date string, category string, whseid string, brand string, total_qty string, " \
      "total_cbm string, source_file string"


def raw(spark, rows):
    # Made-up shipment lines for the test.
    return spark.createDataFrame(rows, RAW)


def test_weeks_start_on_monday_and_sum(spark):
    df = raw(spark, [("2022-08-03", "cold", "n4", "mint", "7", "0.5", "a.csv"),
                     ("2022-08-07", "cold", "n4", "mint", "5", "0.25", "a.csv"),
                     ("2022-08-06", "cold", "n4", "mint", "1", "1e30", "a.csv")])
    rows = R.weekly_panel(C.clean_lines(df)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.week_start, r.category, r.brand, r.whseid, r.total_qty, r.total_cbm) == (
        dt.date(2022, 8, 1), "COLD", "MINT", "N4", 13.0, 1e30)


def test_line_with_null_key_is_dropped(spark):
    df = raw(spark, [("2022-08-03", "frozen", "n4", None, "3", "2", "a.csv"),
                     ("2022-08-04", "frozen", "n4", "mint", "6", "4", "a.csv")])
    rows = C.clean_lines(df).collect()
    assert len(rows) == 1 and rows[0].total_qty == 6


def test_a_shipment_in_three_files_names_the_smallest(spark):
    # Written differently in each file, twice in one of them; another time of day is another shipment.
    df = raw(spark, [("2019-11-05", "toys", "r7", "kite", "12", "0.50", "south.csv"), ("2019-11-05", "Toys ", "R7", "kite", "12.0", "0.5", "north.csv"),
                     ("2019-11-05", "toys", "r7", "KITE", "1.2e1", ".5", "west.csv"), ("2019-11-05", "toys", "r7", "kite", "12", "0.5", "west.csv"),
                     ("2019-11-05 08:00:00", "toys", "r7", "kite", "12", "0.5", "west.csv")])
    found = {str(r.ship_date): r.source_file for r in C.clean_lines(df).collect()}
    assert found == {"2019-11-05 00:00:00": "north.csv", "2019-11-05 08:00:00": "west.csv"}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_grouped_without_sorting_them(spark):
    df = raw(spark, [("2019-11-05", "toys", "r7", "kite", "12", "0.5", "south.csv"), ("2019-11-05", "toys", "r7", "kite", "12", "0.5", None)])
    clean = C.clean_lines(df)
    assert "SortAggregate" not in plan_of(clean)
    assert [r.source_file for r in clean.collect()] == ["south.csv"]
    assert [r.source_file for r in C.clean_lines(df.drop("source_file")).collect()] == [None]


def repeated(spark):
    # A zero with a sign is the same measure; broken lines repeat too.
    return raw(spark, [("2019-11-05", "toys", "r7", "kite", "12", "-0.0", "a.csv"), ("2019-11-05", "toys", "r7", "kite", "12", "0", "b.csv"),
                       (None, "toys", "r7", None, "-1", None, "a.csv"), (None, "toys", "r7", None, "-1", None, "a.csv")])


def grouped_before_the_shuffle(df):
    return "HashAggregate" in plan_of(df).rsplit("Exchange hashpartitioning(ship_date", 1)[1]


def test_funnel_groups_lines_after_their_shuffle_only(spark):
    funnel = C.cleaning_funnel(repeated(spark))
    assert not grouped_before_the_shuffle(funnel)
    assert {r.step: r.rows for r in funnel.collect()} == {
        "missing_date_or_measure": 2, "missing_key": 0, "negative_measure": 0, "duplicate": 1, "kept": 1}


def test_contract_groups_lines_after_their_shuffle_only(spark):
    contract = C.clean_contract(C.type_lines(repeated(spark)))
    assert not grouped_before_the_shuffle(contract)
    assert {r.rule: r.violations for r in contract.collect()} == {"null_values": 2, "nan_keys": 0, "negative_values": 2, "duplicate_keys": 2}


def test_padded_and_cased_keys_are_one_series(spark):
    df = raw(spark, [("2025-01-01", " dry ", "WH01\t", "  Alpha", "1", "1", "a.csv"),
                     ("2025-01-02", "DRY", "wh01", "alpha", "1", "1", "a.csv")])
    assert R.weekly_panel(C.clean_lines(df)).count() == 1


def test_parsing_edge_cases(spark):
    df = spark.createDataFrame([(v,) for v in (
        "2021-02-30", "2024-02-20 09:20:00", "22/07/2024", "TBD", "", None, "2024-02-20", "2024-02-20 25:00:00")],
        "s string")
    got = [r.d for r in df.select(parse_ship_date("s").alias("d")).collect()]
    assert got == [None, dt.datetime(2024, 2, 20, 9, 20), None, None, None, None, dt.datetime(2024, 2, 20), None]
    m = spark.createDataFrame([(v,) for v in ("1,250", "12d", " 5 ", "NaN", "0,5", "-3.5", "1e2", "NA", "7.0")],
                              "s string")
    assert [r.v for r in m.select(parse_measure("s").alias("v")).collect()] == [
        None, None, 5.0, None, None, -3.5, 100.0, None, 7.0]
    k = spark.createDataFrame([(v,) for v in ("n/a", "nan", " None ", "　x ", "", "sương")], "s string")
    assert [r.k for r in k.select(canonical_key("s").alias("k")).collect()] == [
        None, None, None, "X", None, "SƯƠNG"]


def test_negative_lines_dropped_zero_kept(spark):
    df = raw(spark, [("2025-01-01", "a", "w", "b", "-1", "-0.1", "f"), ("2025-01-01", "a", "w", "b", "0", "0", "f")])
    rows = C.clean_lines(df).collect()
    assert [(r.total_qty, r.total_cbm) for r in rows] == [(0.0, 0.0)]


def test_funnel_counts_every_line_once(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/shipment_lines.parquet")
    funnel = {r.step: r.rows for r in C.cleaning_funnel(lines).collect()}
    assert sum(funnel.values()) == lines.count()
    assert funnel["kept"] == C.clean_lines(lines).count()


def test_cleaning_is_idempotent(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/shipment_lines.parquet")
    once = C.clean_lines(lines)
    as_text = once.select(F.date_format("ship_date", "yyyy-MM-dd HH:mm:ss").alias("actual_ship_date"),
                          "category", "whseid", "brand", F.col("total_qty").cast("string").alias("total_qty"),
                          F.col("total_cbm").cast("string").alias("total_cbm"), "source_file")
    twice = C.clean_lines(as_text)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_clean_contract_is_clean_on_clean_lines(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/shipment_lines.parquet")
    assert all(r.violations == 0 for r in C.clean_contract(C.clean_lines(lines)).collect())


def test_roll_up_conserves_totals(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/shipment_lines.parquet")
    clean = C.clean_lines(lines)
    panel = R.weekly_panel(clean)
    a = clean.groupBy("category", "brand", "whseid").agg(F.sum("total_qty").alias("q"))
    b = panel.groupBy("category", "brand", "whseid").agg(F.sum("total_qty").alias("q"))
    joined = a.join(b, ["category", "brand", "whseid"], "full")
    assert joined.where(F.abs(a.q - b.q) > 1e-6).count() == 0


def test_missing_raw_column_is_named(spark):
    df = spark.createDataFrame([("2025-01-01", "a")], "actual_ship_date string, category string")
    try:
        C.validate_raw(df)
    except ValueError as err:
        assert "whseid" in str(err) and "total_cbm" in str(err)
    else:
        raise AssertionError("missing columns were not reported")


def test_partition_count_does_not_change_result(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/shipment_lines.parquet")
    keys = ["week_start", "category", "brand", "whseid"]
    a = R.weekly_panel(C.clean_lines(lines)).toPandas().set_index(keys).sort_index()
    b = R.weekly_panel(C.clean_lines(lines.repartition(7))).toPandas().set_index(keys).sort_index()
    assert a.index.equals(b.index) and ((a - b).abs() <= 1e-9 * a.abs()).all(axis=None)


def test_approximate_coverage_is_within_five_percent(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.01/shipment_lines.parquet")
    clean = C.clean_lines(lines)
    exact = R.coverage_profile(clean).first()
    approx = R.coverage_profile(clean, approximate=True).first()
    for c in ("categories", "brands", "warehouses"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    for c in ("rows", "first_ship_date", "last_ship_date", "total_qty", "total_cbm"):
        assert approx[c] == exact[c]


def test_weekly_contract_failures(spark):
    schema = "week_start date, category string, brand string, whseid string, total_qty double, total_cbm double"
    monday = dt.date(2024, 1, 1)
    ok = [(monday, "A", "B", "W", 1.0, 1.0), (monday + dt.timedelta(days=371), "A", "B", "W", 1.0, 1.0)]
    R.validate_weekly(spark.createDataFrame(ok, schema), min_date_span_days=365)
    cases = {"Monday": ok + [(monday + dt.timedelta(days=1), "A", "B", "W", 1.0, 1.0)],
             "duplicate": ok + [ok[0]],
             "negative": ok + [(monday + dt.timedelta(days=7), "A", "B", "W", -1.0, 1.0)],
             "null key": ok + [(monday + dt.timedelta(days=7), None, "B", "W", 1.0, 1.0)],
             "spans": ok[:1]}
    for word, rows in cases.items():
        try:
            R.validate_weekly(spark.createDataFrame(rows, schema), min_date_span_days=365)
        except ValueError as err:
            assert word in str(err), (word, str(err))
        else:
            raise AssertionError(f"{word} accepted")


def test_clean_rows_per_file_add_up_to_the_clean_table(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/shipment_lines.parquet")
    clean = C.clean_lines(lines)
    per_file = C.lines_by_source_file(lines, clean).collect()
    assert sum(r.clean_rows for r in per_file) == clean.count()
    assert sum(r.raw_lines for r in per_file) == lines.count()


def test_monthly_trends_agree_on_grand_totals(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/shipment_lines.parquet")
    clean = C.clean_lines(lines)
    by_ship = R.monthly_trend(clean, "ship_date").agg(F.sum("total_qty").alias("q")).first().q
    by_week = R.monthly_trend(R.weekly_panel(clean), "week_start").agg(F.sum("total_qty").alias("q")).first().q
    total = clean.agg(F.sum("total_qty").alias("q")).first().q
    assert abs(by_ship - total) < 1e-6 and abs(by_week - total) < 1e-6


def test_filter_domain_numbers_values_in_code_point_order(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/shipment_lines.parquet")
    panel = R.weekly_panel(C.clean_lines(lines))
    rows = R.filter_domain(panel).collect()
    for dim in ("category", "brand", "whseid"):
        got = [r.value for r in sorted((r for r in rows if r.dimension == dim), key=lambda r: r.position)]
        assert got == sorted({x[dim] for x in panel.select(dim).collect()})
    weeks = {r.dimension: r.value for r in rows if r.dimension in ("first_week", "last_week")}
    bounds = panel.agg(F.min("week_start").alias("a"), F.max("week_start").alias("b")).first()
    assert weeks == {"first_week": str(bounds.a), "last_week": str(bounds.b)}


def test_text_after_a_date_is_not_ignored(spark):
    from shipcast.functions.text import parse_ship_date
    df = spark.createDataFrame([("2022-08-03\n",), ("2022-08-03",)], "d string")
    assert [r[0] is None for r in df.select(parse_ship_date(F.col("d"))).collect()] == [True, False]


def test_ship_dates_are_cast_without_a_date_format(spark):
    """Every raw line has a ship date, and parsing by a format takes several times as long as a cast."""
    days = ["2024-02-29", "2023-02-29", "2021-04-31", "2021-13-01", "2021-12-31 23:59:59", "0001-01-01"]
    dates = spark.createDataFrame([(d,) for d in days], "s string").select(parse_ship_date("s").alias("d"))
    assert "yyyy-MM-dd" not in dates._jdf.queryExecution().analyzed().toString()
    assert [r.d for r in dates.collect()] == [dt.datetime(2024, 2, 29), None, None, None, dt.datetime(2021, 12, 31, 23, 59, 59), dt.datetime(1, 1, 1)]
