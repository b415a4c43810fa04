"""Contract checks of uploaded weekly files and forecast-request batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcast.functions.metrics import measure_sum

from shipcast.operators import contracts as V
from shipcast.plans.quality import uploads
from shipcast.plans.shipments import WEEKLY_PANEL_SQL, key_sql, weekly_panel
from shipcast.sources.tables import read_table


def weekly_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly-contract violations of every uploaded file."""
    return V.weekly_file_contract(uploads(spark, data_dir))


def history_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which uploaded files are acceptable as scoring history, and why not."""
    return V.history_file_contract(uploads(spark, data_dir))


def request_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract violations of every forecast-request batch against the shipment history."""
    return V.request_batch_contract(read_table(spark, data_dir, "forecast_requests"), weekly_panel(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in SQL over the tables.

_PLAIN = ("CASE WHEN regexp_matches(week_start, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') "
          "THEN CAST(try_strptime(week_start, '%Y-%m-%d') AS DATE) END")

WEEKLY_CONTRACT_CHECK_SQL = f"""
SELECT upload_id, rows, bad_weeks, non_mondays, negatives, null_keys, duplicates, span_days,
       bad_weeks + non_mondays + negatives + null_keys + duplicates = 0 AS valid
FROM (SELECT upload_id, count(*) AS rows, count(*) FILTER (WHERE w IS NULL) AS bad_weeks,
             count(*) FILTER (WHERE w IS NOT NULL AND isodow(w) <> 1) AS non_mondays,
             count(*) FILTER (WHERE total_qty < 0 OR total_cbm < 0) AS negatives,
             count(*) FILTER (WHERE category IS NULL OR brand IS NULL OR whseid IS NULL) AS null_keys,
             count(*) - count(DISTINCT (week_start, category, brand, whseid)) AS duplicates,
             CAST(datediff('day', min(w), max(w)) AS INTEGER) AS span_days
      FROM (SELECT *, {_PLAIN} AS w FROM weekly_uploads) u GROUP BY upload_id) x"""

HISTORY_CONTRACT_CHECK_SQL = f"""
WITH r AS (SELECT upload_id, {_PLAIN} AS w, {key_sql('category')} AS c, {key_sql('brand')} AS b,
                  {key_sql('whseid')} AS h,
                  CASE WHEN isnan(total_qty) THEN NULL ELSE total_qty END AS q,
                  CASE WHEN isnan(total_cbm) THEN NULL ELSE total_cbm END AS v
           FROM weekly_uploads),
c AS (SELECT upload_id, count(*) FILTER (WHERE w IS NULL) AS bad_week,
             count(*) FILTER (WHERE c IS NULL OR b IS NULL OR h IS NULL) AS null_key,
             count(*) FILTER (WHERE q IS NULL OR v IS NULL) AS null_measure,
             count(*) FILTER (WHERE q < 0 OR v < 0) AS negative_measure,
             count(*) FILTER (WHERE w IS NOT NULL AND isodow(w) <> 1) AS non_monday,
             count(*) - count(DISTINCT (w, c, b, h)) AS duplicate_key
      FROM r GROUP BY upload_id)
SELECT upload_id, f IS NULL AS accepted, f AS first_failure
FROM (SELECT upload_id, CASE WHEN bad_week > 0 THEN 'bad_week' WHEN null_key > 0 THEN 'null_key'
                             WHEN null_measure > 0 THEN 'null_measure'
                             WHEN negative_measure > 0 THEN 'negative_measure'
                             WHEN non_monday > 0 THEN 'non_monday' WHEN duplicate_key > 0 THEN 'duplicate_key' END AS f
      FROM c) x"""

REQUEST_CONTRACT_CHECK_SQL = f"""
WITH r AS (SELECT batch_id, {_PLAIN} AS w, {key_sql('category')} AS c, {key_sql('brand')} AS b,
                  {key_sql('whseid')} AS h FROM forecast_requests),
hist AS ({WEEKLY_PANEL_SQL}),
t AS (SELECT r.*, EXISTS (SELECT 1 FROM hist WHERE hist.week_start = r.w AND hist.category = r.c
                          AND hist.brand = r.b AND hist.whseid = r.h) AS o FROM r)
SELECT batch_id, requests, bad_weeks, non_mondays, null_keys, repeats, "overlaps",
       bad_weeks + non_mondays + null_keys + repeats + "overlaps" = 0 AS valid
FROM (SELECT batch_id, count(*) AS requests, count(*) FILTER (WHERE w IS NULL) AS bad_weeks,
             count(*) FILTER (WHERE w IS NOT NULL AND isodow(w) <> 1) AS non_mondays,
             count(*) FILTER (WHERE c IS NULL OR b IS NULL OR h IS NULL) AS null_keys,
             count(*) FILTER (WHERE w IS NOT NULL AND c IS NOT NULL AND b IS NOT NULL AND h IS NOT NULL)
               - count(DISTINCT CASE WHEN w IS NOT NULL AND c IS NOT NULL AND b IS NOT NULL AND h IS NOT NULL
                                     THEN row(w, c, b, h) END) AS repeats,
             count(*) FILTER (WHERE o) AS "overlaps"
      FROM t GROUP BY batch_id) x"""


# A matched upload row whose quantity exceeds the shipped quantity by this factor is inflated.
INFLATION_FACTOR = 10.0


def upload_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: how its weekly quantities compare with the shipment history.

    Upload rows are matched to the weekly panel on canonical keys and the parsed
    week. ``qty_ratio`` is the file's matched quantity over the panel's for the
    same weeks and series (NULL when the panel sums to 0); ``inflated_rows``
    counts matched rows more than ten times the shipped quantity, the signature
    of a file exported in the wrong unit.
    """
    rows = V.canonical_rows(uploads(spark, data_dir))
    keys = [f"key_{k}" for k in ("category", "brand", "whseid")]
    wanted = rows.select("week", *keys).distinct()
    panel = weekly_panel(spark, data_dir).select(
        F.col("week_start").alias("week"), *[F.col(k).alias(f"key_{k}") for k in ("category", "brand", "whseid")],
        F.col("total_qty").alias("panel_qty")).join(wanted, ["week", *keys], "left_semi")
    qty = F.when(~F.isnan("total_qty"), F.col("total_qty"))
    joined = rows.select("upload_id", "week", *keys, qty.alias("upload_qty")).join(panel, ["week", *keys], "left")
    matched = F.col("panel_qty").isNotNull() & F.col("upload_qty").isNotNull()
    out = joined.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(matched).alias("matched_rows"),
        measure_sum(F.when(matched, F.col("upload_qty"))).alias("upload_qty"),
        measure_sum(F.when(matched, F.col("panel_qty"))).alias("panel_qty"),
        F.count_if(matched & (F.col("upload_qty") > INFLATION_FACTOR * F.col("panel_qty"))).alias("inflated_rows"))
    return out.select("upload_id", F.col("rows").cast("long").alias("rows"),
                      F.col("matched_rows").cast("long").alias("matched_rows"), "upload_qty", "panel_qty",
                      F.try_divide(F.col("upload_qty"), F.when(F.col("panel_qty") != 0, F.col("panel_qty")))
                      .alias("qty_ratio"),
                      F.col("inflated_rows").cast("long").alias("inflated_rows"))


UPLOAD_DRIFT_SQL = f"""
WITH r AS (SELECT upload_id, {_PLAIN} AS w, {key_sql('category')} AS c, {key_sql('brand')} AS b,
                  {key_sql('whseid')} AS h, CASE WHEN isnan(total_qty) THEN NULL ELSE total_qty END AS q
           FROM weekly_uploads),
p AS (SELECT week_start, category, brand, whseid, total_qty AS pq FROM ({WEEKLY_PANEL_SQL}) x),
j AS (SELECT r.*, p.pq FROM r LEFT JOIN p ON p.week_start = r.w AND p.category = r.c AND p.brand = r.b
                                          AND p.whseid = r.h)
SELECT upload_id, count(*) AS rows, count(*) FILTER (WHERE pq IS NOT NULL AND q IS NOT NULL) AS matched_rows,
       sum(q) FILTER (WHERE pq IS NOT NULL AND q IS NOT NULL) AS upload_qty,
       sum(pq) FILTER (WHERE pq IS NOT NULL AND q IS NOT NULL) AS panel_qty,
       sum(q) FILTER (WHERE pq IS NOT NULL AND q IS NOT NULL)
         / nullif(sum(pq) FILTER (WHERE pq IS NOT NULL AND q IS NOT NULL), 0) AS qty_ratio,
       count(*) FILTER (WHERE pq IS NOT NULL AND q IS NOT NULL AND q > 10.0 * pq) AS inflated_rows
FROM j GROUP BY upload_id"""
