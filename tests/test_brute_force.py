"""Queries without a SQL statement, checked against brute-force versions of themselves."""

import math

from pyspark.sql import functions as F
from shipcast.operators import quality as Q
from shipcast.operators import scoring as S
from shipcast.plans import quality
from shipcast.plans.shipments import weekly_panel


def single_checks(one):
    return {"missing_values": Q.missing_values(one), "duplicated_rows": Q.duplicated_rows(one),
            "invalid_dates": Q.invalid_dates(one, "week_start"), "negative_values": Q.negative_values(one),
            "outliers": Q.outliers(one, "total_qty"), "date_gaps": Q.date_gaps_summary(one, "week_start"),
            "train_test_leakage_risk": Q.leakage_risk(one, "week_start", "2025-01-01"),
            "week_start_monday": Q.monday_check(one, "week_start")}


def test_per_upload_suite_equals_each_upload_alone(spark, data_root):
    data = f"{data_root}/odd"
    suite = {(r.upload_id, r.check): (r.severity, r["count"])
             for r in quality.weekly_upload_quality(spark, data).collect()}
    uploads = quality.uploads(spark, data)
    for uid in sorted({k[0] for k in suite})[:3]:
        one = uploads.where(F.col("upload_id") == uid).drop("upload_id")
        for check, df in single_checks(one).items():
            r = df.first()
            assert suite[(uid, check)] == (r.severity, r["count"]), (uid, check)


def test_rejected_requests_are_quarantined_with_a_reason(spark, data_root):
    data = f"{data_root}/odd"
    from shipcast.sources.tables import read_table
    req = read_table(spark, data, "forecast_requests")
    checked = S.validate_requests(req, weekly_panel(spark, data))
    assert checked.count() == req.count()
    reasons = {r.reason for r in checked.select("reason").distinct().collect()}
    assert {"bad_week", "null_key", "in_history"} <= reasons
