"""Plan checks: built-in expressions only, series windows partitioned, filters and columns reach the scan."""

import re

from shipcast.operators import calendar as K
from shipcast.operators import clean as C
from shipcast.operators import evaluation as E
from shipcast.operators import features as FE
from shipcast.operators import planning as P
from shipcast.operators import quality as Q
from shipcast.operators import rollup as R

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def chain(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/shipment_lines.parquet")
    cal = spark.read.parquet(f"{data_root}/sf0.001/holiday_calendar.parquet")
    panel = R.weekly_panel(C.clean_lines(lines))
    qty = FE.model_frame(panel, cal, FE.FeatureSpec(target="total_qty"))
    cbm = FE.model_frame(panel, cal, FE.FeatureSpec(target="total_cbm"))
    pq = qty.withColumn("predicted_total_qty", E.non_negative(qty["total_qty_rolling_mean_4"]))
    pc = cbm.withColumn("predicted_total_cbm", E.non_negative(cbm["total_cbm_rolling_mean_4"]))
    plan = P.join_targets(pq, pc)
    return {"panel": panel, "frame": qty, "plan": plan, "kpis": P.headline_kpis(plan),
            "positions": P.reading_order_positions(plan),
            "breakdowns": E.standard_breakdowns(E.add_season_label(pq), "total_qty", "predicted_total_qty"),
            "suite": Q.quality_suite(C.type_lines(lines), date_col="ship_date", split_date="2025-01-01"),
            "holidays": K.holiday_features(panel, cal)}


def test_no_python_in_any_plan(spark, data_root):
    for name, df in chain(spark, data_root).items():
        assert not PYTHON_NODES.search(physical(df)), name


def test_history_windows_are_partitioned_by_series(spark, data_root):
    text = physical(chain(spark, data_root)["frame"])
    windows = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", text)
    assert windows, "no window in the model frame plan"
    assert any("category" in w and "brand" in w and "whseid" in w for w in windows)


def test_scan_reads_only_needed_columns(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/shipment_lines.parquet")
    text = physical(C.raw_contract(lines))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert schema == "actual_ship_date:string"


def test_week_filter_reaches_the_scan(spark, data_root, tmp_path):
    lines = spark.read.parquet(f"{data_root}/sf0.001/shipment_lines.parquet")
    path = str(tmp_path / "panel")
    R.weekly_panel(C.clean_lines(lines)).write.parquet(path)
    panel = spark.read.parquet(path)
    text = physical(panel.where(panel.week_start >= "2025-01-01").select("week_start", "total_qty"))
    assert "PushedFilters: [IsNotNull(week_start), GreaterThanOrEqual(week_start" in text
    assert re.search(r"ReadSchema: struct<week_start:date,total_qty:double>", text)
