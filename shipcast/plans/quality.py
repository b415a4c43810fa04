"""Quality checks over uploaded weekly files, the weekly panel and typed raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcast import SERIES_KEYS
from shipcast.operators import clean as C
from shipcast.operators import quality as Q
from shipcast.plans.features import SPLIT_DATE
from shipcast.session import run_folder
from shipcast.sources.sinks import write_and_reload
from shipcast.sources.tables import read_table

# Columns of an uploaded file treated as features by the leakage check.
UPLOAD_FEATURES = ("upload_id", "category", "brand", "whseid", "total_qty", "total_cbm")


def uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weekly_uploads")


def missing_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells of the uploaded weekly rows, in total and per column."""
    return Q.missing_values(uploads(spark, data_dir))


def duplicate_rows_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded rows repeating an earlier row in every column."""
    return Q.duplicated_rows(uploads(spark, data_dir))


def invalid_dates_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present but unparsable week dates of the uploads, with a sample."""
    return Q.invalid_dates(uploads(spark, data_dir), "week_start")


def negative_values_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative quantities and volumes in the uploads."""
    return Q.negative_values(uploads(spark, data_dir))


def outlier_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded quantities outside the exact interquartile fences."""
    return Q.outliers(uploads(spark, data_dir), "total_qty")


def outlier_check_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded quantities outside interquartile fences from approximate quartiles."""
    return Q.outliers(uploads(spark, data_dir), "total_qty", approximate=True)


def date_gaps_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing Monday weeks per series of the uploads."""
    return Q.date_gaps(uploads(spark, data_dir), "week_start", SERIES_KEYS)


def monday_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded week dates that parse but are not Mondays."""
    return Q.monday_check(uploads(spark, data_dir), "week_start")


def leakage_risk_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and feature-name leakage risks of the uploads."""
    return Q.leakage_risk(uploads(spark, data_dir), "week_start", SPLIT_DATE, UPLOAD_FEATURES, "total_qty")


def raw_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality suite on typed raw shipment lines, before cleaning drops anything.

    The typed lines are stored once for all checks. A remark, which can be long, only
    counts as missing or equal to another, so its hash stands for it.
    """
    typed = C.type_lines(read_table(spark, data_dir, "shipment_lines")).withColumn("remark", F.sha2("remark", 256))
    typed = write_and_reload(spark, typed, f"{run_folder(spark, 'raw_line_quality')}/typed_lines")
    return Q.quality_suite(typed, date_col="ship_date", target="total_qty", group_cols=SERIES_KEYS,
                           split_date=SPLIT_DATE)


def weekly_upload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality suite on each uploaded weekly file, all files in the same jobs."""
    return Q.quality_suite(uploads(spark, data_dir), date_col="week_start", target="total_qty",
                           group_cols=SERIES_KEYS, split_date=SPLIT_DATE, week_col="week_start",
                           by=("upload_id",))


# ---------------------------------------------------------------------------
# The same results in SQL over the tables.

_PARSES = ("(regexp_matches(CAST({c} AS VARCHAR), '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
           "([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]+)?)?)?$') "
           "AND try_strptime(substr(CAST({c} AS VARCHAR), 1, 10), '%Y-%m-%d') IS NOT NULL)")
_DATE = "CASE WHEN " + _PARSES + " THEN CAST(try_strptime(substr(CAST({c} AS VARCHAR), 1, 10), '%Y-%m-%d') AS DATE) END"

MISSING_VALUES_CHECK_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE upload_id IS NULL) AS upload_id,
                  count(*) FILTER (WHERE week_start IS NULL) AS week_start,
                  count(*) FILTER (WHERE category IS NULL) AS category,
                  count(*) FILTER (WHERE brand IS NULL) AS brand,
                  count(*) FILTER (WHERE whseid IS NULL) AS whseid,
                  count(*) FILTER (WHERE total_qty IS NULL OR isnan(total_qty)) AS total_qty,
                  count(*) FILTER (WHERE total_cbm IS NULL OR isnan(total_cbm)) AS total_cbm
           FROM weekly_uploads)
SELECT CASE WHEN t > 0 THEN 'warning' ELSE 'info' END AS severity, t AS count,
       map_from_entries(list_filter([('upload_id', upload_id), ('week_start', week_start), ('category', category),
                                     ('brand', brand), ('whseid', whseid), ('total_qty', total_qty),
                                     ('total_cbm', total_cbm)], lambda x: x[2] > 0)) AS details
FROM (SELECT *, upload_id + week_start + category + brand + whseid + total_qty + total_cbm AS t FROM c) x"""

DUPLICATE_ROWS_CHECK_SQL = """
SELECT CASE WHEN d > 0 THEN 'warning' ELSE 'info' END AS severity, d AS count
FROM (SELECT coalesce(sum(n - 1), 0) AS d
      FROM (SELECT count(*) AS n FROM weekly_uploads GROUP BY ALL_COLUMNS) g) x""".replace(
    "GROUP BY ALL_COLUMNS", "GROUP BY upload_id, week_start, category, brand, whseid, total_qty, total_cbm")

INVALID_DATES_CHECK_SQL = f"""
WITH bad AS (SELECT week_start FROM weekly_uploads
             WHERE week_start IS NOT NULL AND NOT {_PARSES.format(c='week_start')})
SELECT CASE WHEN (SELECT count(*) FROM bad) > 0 THEN 'error' ELSE 'info' END AS severity,
       (SELECT count(*) FROM bad) AS count,
       coalesce((SELECT list(week_start ORDER BY week_start)
                 FROM (SELECT DISTINCT week_start FROM bad ORDER BY week_start LIMIT 5) s), []) AS sample"""

NEGATIVE_VALUES_CHECK_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE total_qty < 0) AS q, count(*) FILTER (WHERE total_cbm < 0) AS v
           FROM weekly_uploads)
SELECT CASE WHEN q + v > 0 THEN 'error' ELSE 'info' END AS severity, q + v AS count,
       map_from_entries(list_filter([('total_qty', q), ('total_cbm', v)], lambda x: x[2] > 0)) AS details
FROM c"""


def _outlier_sql(kind: str) -> str:
    q = ("quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3" if kind == "exact" else
         "approx_quantile(v, 0.25) AS q1, approx_quantile(v, 0.75) AS q3")
    return f"""
WITH v AS (SELECT total_qty AS v FROM weekly_uploads WHERE total_qty IS NOT NULL AND NOT isnan(total_qty)),
q AS (SELECT count(*) AS n, {q} FROM v),
f AS (SELECT n, CASE WHEN n > 0 AND q3 <> q1 THEN q1 - 1.5 * (q3 - q1) END AS lower,
             CASE WHEN n > 0 AND q3 <> q1 THEN q3 + 1.5 * (q3 - q1) END AS upper FROM q)
SELECT CASE WHEN n = 0 THEN 'warning' WHEN c > 0 THEN 'warning' ELSE 'info' END AS severity, c AS count, lower, upper
FROM (SELECT f.*, (SELECT count(*) FROM v WHERE v < f.lower OR v > f.upper) AS c FROM f) x"""


OUTLIER_CHECK_SQL = _outlier_sql("exact")


def date_gaps_sql(table: str, date_expr: str, groups: str = "category, brand, whseid") -> str:
    """SQL of the per-group missing Monday weeks."""
    return f"""
WITH d AS (SELECT DISTINCT {groups}, {date_expr} AS d FROM {table}),
g AS (SELECT {groups}, min(d) AS lo, max(d) AS hi, count(*) AS n FROM d WHERE d IS NOT NULL GROUP BY ALL),
e AS (SELECT {groups}, CAST(unnest(generate_series(lo + ((7 - (isodow(lo) - 1)) % 7) * INTERVAL 1 DAY, hi,
                                                 INTERVAL 7 DAY)) AS DATE) AS d
      FROM g WHERE n >= 2)
SELECT {groups}, count(*) AS missing_periods, min(e.d) AS first_missing_date
FROM e WHERE NOT EXISTS (SELECT 1 FROM d WHERE {' AND '.join(f'd.{k} IS NOT DISTINCT FROM e.{k}' for k in groups.split(', '))}
                         AND d.d = e.d)
GROUP BY ALL"""


DATE_GAPS_CHECK_SQL = date_gaps_sql("weekly_uploads", _DATE.format(c="week_start"))

MONDAY_CHECK_SQL = f"""
SELECT CASE WHEN n > 0 THEN 'error' ELSE 'info' END AS severity, n AS count
FROM (SELECT count(*) FILTER (WHERE d IS NOT NULL AND isodow(d) <> 1) AS n
      FROM (SELECT {_DATE.format(c='week_start')} AS d FROM weekly_uploads) x) y"""

LEAKAGE_RISK_CHECK_SQL = f"""
SELECT CASE WHEN e + 1 > 0 THEN 'warning' ELSE 'info' END AS severity, e + 1 AS count, e = 1 AS empty_side,
       ['total_qty'] AS flagged
FROM (SELECT CASE WHEN count(*) FILTER (WHERE d < DATE '{SPLIT_DATE}') = 0
                    OR count(*) FILTER (WHERE d >= DATE '{SPLIT_DATE}') = 0 THEN 1 ELSE 0 END AS e
      FROM (SELECT {_DATE.format(c='week_start')} AS d FROM weekly_uploads) x) y"""
