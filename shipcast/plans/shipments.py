"""Clean shipment lines, the weekly panel and the descriptive views over them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shipcast.functions.bands import compact_number
from shipcast.functions.text import WHITE_SPACE
from shipcast.operators import clean as C
from shipcast.operators import rollup as R
from shipcast.operators.features import zero_filled_panel
from shipcast.session import run_folder
from shipcast.sources.sinks import input_version, register_stage, staged, write_and_reload
from shipcast.sources.tables import read_table

log = logging.getLogger(__name__)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_lines")


def _lines_version(spark: SparkSession, data_dir: str) -> tuple:
    return input_version(spark, f"{data_dir.rstrip('/')}/shipment_lines.parquet")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, canonical, de-duplicated shipment lines, stored once per input version and reused."""
    return staged(spark, "clean_lines", _lines_version(spark, data_dir),
                  lambda: C.clean_lines(raw_lines(spark, data_dir)))


def weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday-start weekly totals per series, stored once per input version and reused."""
    # Built from the raw lines directly: storing a full clean-line copy only to
    # roll it up would write as much as it reads.
    return staged(spark, "weekly_panel", _lines_version(spark, data_dir),
                  lambda: R.weekly_panel(C.clean_lines(raw_lines(spark, data_dir))))


def run_clean_job(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Clean job: check the raw contract, clean, store the clean lines and check them.

    Fails naming every absent raw column, writes ``<out_dir>/clean_lines``, logs
    the number of missing or unparsable ship dates and fails if the stored table
    breaks the clean contract. The ship-date count and the per-row clean rules
    are observed while the table is written, so the raw lines are read once and
    the stored table is not read again; the business key is unique by
    construction (each stored row is one group of the de-duplication).
    """
    C.require_columns(C.normalize_headers(raw), C.RAW_COLUMNS, "raw shipment lines")
    raw_seen, clean_seen = Observation("raw shipment lines"), Observation("clean shipment lines")
    lines = C.with_source_file(C.type_lines(raw))
    typed = lines.observe(raw_seen, F.count_if(F.col("ship_date").isNull()).alias("bad_ship_dates"))
    checked = C.clean_typed_lines(typed, C.numbered_files(lines)).observe(clean_seen, *C.row_rule_columns())
    clean = write_and_reload(spark, checked, f"{out_dir}/clean_lines")
    bad = raw_seen.get["bad_ship_dates"]
    if bad:
        log.warning("%d raw lines have a missing or unparsable ship date", bad)
    broken = {rule: n for rule, n in clean_seen.get.items() if n}
    if broken:
        raise ValueError(f"clean contract broken: {broken}")
    return clean


def run_weekly_job(spark: SparkSession, raw: DataFrame, out_dir: str, min_date_span_days: int = 365) -> DataFrame:
    """Clean job, then roll up to weeks, store the panel and check the weekly contract."""
    clean = run_clean_job(spark, raw, out_dir)
    panel = write_and_reload(spark, R.weekly_panel(clean), f"{out_dir}/weekly_panel")
    R.validate_weekly(panel, min_date_span_days)
    return panel


def panel_of(spark: SparkSession, lines: DataFrame, out_dir: str) -> DataFrame:
    """The weekly panel of raw shipment lines, built and stored; any other table is taken as the panel it is."""
    is_raw = set(C.RAW_COLUMNS) <= set(C.normalize_headers(lines).columns)
    return run_weekly_job(spark, lines, out_dir) if is_raw else lines


def clean_shipment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw yearly shipment files to the stored clean line table.

    The stored table then also serves later queries over the same input.
    """
    out = run_folder(spark, "clean_shipment_files")
    clean = run_clean_job(spark, raw_lines(spark, data_dir), out)
    register_stage(spark, "clean_lines", _lines_version(spark, data_dir), f"{out}/clean_lines")
    return clean


def build_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines rolled up to the stored, validated weekly panel.

    The stored clean lines and panel then also serve later queries over the
    same input, as a stored weekly table is reused instead of rebuilt.
    """
    out = run_folder(spark, "build_weekly_panel")
    panel = run_weekly_job(spark, raw_lines(spark, data_dir), out)
    version = _lines_version(spark, data_dir)
    register_stage(spark, "clean_lines", version, f"{out}/clean_lines")
    register_stage(spark, "weekly_panel", version, f"{out}/weekly_panel")
    return panel


def lines_by_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: raw lines read and clean rows it supplied first."""
    return C.lines_by_source_file(raw_lines(spark, data_dir), clean_lines(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines removed by each cleaning step, and kept."""
    return C.cleaning_funnel(raw_lines(spark, data_dir))


def raw_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw contract: absent required headers and missing or unparsable ship dates."""
    lines = raw_lines(spark, data_dir)
    C.require_columns(lines, C.RAW_COLUMNS, "raw shipment lines")
    return C.raw_contract(lines)


def clean_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-table rule violations over typed lines before any drop."""
    return C.clean_contract(C.type_lines(raw_lines(spark, data_dir)))


def monthly_trend_by_ship_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals bucketed by each clean line's ship date."""
    return R.monthly_trend(clean_lines(spark, data_dir), "ship_date")


def monthly_trend_by_week_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of the weekly panel, each week in its Monday's month."""
    return R.monthly_trend(weekly_panel(spark, data_dir), "week_start")


def weekly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per week over all series, with the number of series."""
    return R.weekly_total(weekly_panel(spark, data_dir))


def brand_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity and volume per brand, ranked by quantity."""
    return R.brand_mix(weekly_panel(spark, data_dir))


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and quantity per warehouse, ranked by volume."""
    return R.warehouse_load(weekly_panel(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, week range and quantity sum of the weekly panel."""
    return R.dataset_summary(weekly_panel(spark, data_dir))


def coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the clean lines with exact distinct key counts."""
    return R.coverage_profile(clean_lines(spark, data_dir))


def coverage_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of the clean lines with HyperLogLog distinct key counts."""
    return R.coverage_profile(clean_lines(spark, data_dir), approximate=True)


def filter_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable category, brand and warehouse values and the week range."""
    return R.filter_domain(weekly_panel(spark, data_dir))


def peak_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical week with the largest total quantity."""
    return R.peak_week(weekly_panel(spark, data_dir), "total_qty")


def compact_number_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand quantity totals with compact K / M display labels."""
    mix = R.brand_mix(weekly_panel(spark, data_dir))
    return mix.select("brand", "total_qty", compact_number(F.col("total_qty")).alias("label"))


def zero_filled_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly panel on a complete Monday spine per series, gaps filled with zero."""
    return zero_filled_panel(weekly_panel(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in SQL over the tables.

_TOKENS = "('NA', 'N/A', 'NAN', 'NULL', 'NONE', '')"


def strip_sql(c: str) -> str:
    """SQL text removing leading and trailing Unicode white space from ``c``."""
    return "regexp_replace(" + c + ", '^" + WHITE_SPACE + "+|" + WHITE_SPACE + "+$', '', 'g')"


def key_sql(c: str) -> str:
    """SQL text of the canonical key of ``c``."""
    s = f"upper({strip_sql(c)})"
    return f"CASE WHEN {s} IN {_TOKENS} THEN NULL ELSE {s} END"


def _measure_sql(c: str) -> str:
    s = strip_sql(c)
    return (f"CASE WHEN regexp_matches({s}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


SHIP_DATE_SQL = ("CASE WHEN regexp_matches(actual_ship_date, "
                 "'^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$') "
                 "THEN coalesce(try_strptime(actual_ship_date, '%Y-%m-%d %H:%M:%S'), "
                 "try_strptime(actual_ship_date, '%Y-%m-%d')) END")

TYPED_LINES_SQL = f"""
SELECT {SHIP_DATE_SQL} AS ship_date, {key_sql('category')} AS category, {key_sql('whseid')} AS whseid,
       {key_sql('brand')} AS brand, {_measure_sql('total_qty')} AS total_qty,
       {_measure_sql('total_cbm')} AS total_cbm, week_no, day_name, remark, source_file
FROM shipment_lines"""

CLEAN_LINES_SQL = f"""
SELECT ship_date, category, whseid, brand, total_qty, total_cbm, min(source_file) AS source_file
FROM ({TYPED_LINES_SQL}) t
WHERE ship_date IS NOT NULL AND category IS NOT NULL AND whseid IS NOT NULL AND brand IS NOT NULL
  AND total_qty IS NOT NULL AND total_cbm IS NOT NULL AND total_qty >= 0 AND total_cbm >= 0
GROUP BY ship_date, category, whseid, brand, total_qty, total_cbm"""

WEEKLY_PANEL_SQL = f"""
SELECT CAST(date_trunc('week', ship_date) AS DATE) AS week_start, category, brand, whseid,
       sum(total_qty) AS total_qty, sum(total_cbm) AS total_cbm
FROM ({CLEAN_LINES_SQL}) c
GROUP BY 1, 2, 3, 4"""

LINES_BY_SOURCE_FILE_SQL = f"""
SELECT r.source_file, r.raw_lines, coalesce(c.clean_rows, 0) AS clean_rows
FROM (SELECT source_file, count(*) AS raw_lines FROM shipment_lines GROUP BY 1) r
LEFT JOIN (SELECT source_file, count(*) AS clean_rows FROM ({CLEAN_LINES_SQL}) x GROUP BY 1) c
  USING (source_file)"""

CLEANING_FUNNEL_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
tagged AS (
  SELECT CASE WHEN ship_date IS NULL OR total_qty IS NULL OR total_cbm IS NULL THEN 'missing_date_or_measure'
              WHEN category IS NULL OR whseid IS NULL OR brand IS NULL THEN 'missing_key'
              WHEN NOT (total_qty >= 0 AND total_cbm >= 0) THEN 'negative_measure'
              ELSE 'survivor' END AS step, *
  FROM t),
survivors AS (SELECT count(*) AS n, count(DISTINCT (ship_date, category, whseid, brand, total_qty, total_cbm)) AS k
              FROM tagged WHERE step = 'survivor'),
steps(position, step) AS (VALUES (1, 'missing_date_or_measure'), (2, 'missing_key'), (3, 'negative_measure'),
                                 (4, 'duplicate'), (5, 'kept'))
SELECT s.position, s.step,
       CASE s.step WHEN 'kept' THEN (SELECT k FROM survivors)
                   WHEN 'duplicate' THEN (SELECT n - k FROM survivors)
                   ELSE (SELECT count(*) FROM tagged WHERE tagged.step = s.step) END AS rows
FROM steps s"""

RAW_CONTRACT_CHECK_SQL = f"""
WITH c AS (SELECT count(*) FILTER (WHERE ({SHIP_DATE_SQL}) IS NULL) AS bad FROM shipment_lines)
SELECT 'absent_headers' AS rule, 0 AS violations, 'info' AS severity
UNION ALL
SELECT 'bad_ship_dates', bad, CASE WHEN bad > 0 THEN 'warning' ELSE 'info' END FROM c"""

CLEAN_CONTRACT_CHECK_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
c AS (
  SELECT count(*) FILTER (WHERE ship_date IS NULL OR category IS NULL OR whseid IS NULL OR brand IS NULL) AS null_values,
         count(*) FILTER (WHERE upper(category) = 'NAN' OR upper(whseid) = 'NAN' OR upper(brand) = 'NAN'
                                OR category = '' OR whseid = '' OR brand = '') AS nan_keys,
         count(*) FILTER (WHERE total_qty < 0 OR total_cbm < 0) AS negative_values,
         count(*) - count(DISTINCT (ship_date, category, whseid, brand, total_qty, total_cbm)) AS duplicate_keys
  FROM t)
SELECT 1 AS position, 'null_values' AS rule, null_values AS violations FROM c
UNION ALL SELECT 2, 'nan_keys', nan_keys FROM c
UNION ALL SELECT 3, 'negative_values', negative_values FROM c
UNION ALL SELECT 4, 'duplicate_keys', duplicate_keys FROM c"""

MONTHLY_TREND_BY_SHIP_DATE_SQL = f"""
SELECT CAST(date_trunc('month', ship_date) AS DATE) AS month, sum(total_qty) AS total_qty,
       sum(total_cbm) AS total_cbm
FROM ({CLEAN_LINES_SQL}) c GROUP BY 1"""

MONTHLY_TREND_BY_WEEK_START_SQL = f"""
SELECT CAST(date_trunc('month', week_start) AS DATE) AS month, sum(total_qty) AS total_qty,
       sum(total_cbm) AS total_cbm
FROM ({WEEKLY_PANEL_SQL}) w GROUP BY 1"""

WEEKLY_TOTAL_SQL = f"""
SELECT week_start, sum(total_qty) AS total_qty, sum(total_cbm) AS total_cbm, count(*) AS series
FROM ({WEEKLY_PANEL_SQL}) w GROUP BY 1"""

BRAND_MIX_SQL = f"""
SELECT brand, total_qty, total_cbm, CAST(row_number() OVER (ORDER BY total_qty DESC, brand) AS INTEGER) AS rank
FROM (SELECT brand, sum(total_qty) AS total_qty, sum(total_cbm) AS total_cbm
      FROM ({WEEKLY_PANEL_SQL}) w GROUP BY 1) b"""

WAREHOUSE_LOAD_SQL = f"""
SELECT whseid, total_cbm, total_qty, CAST(row_number() OVER (ORDER BY total_cbm DESC, whseid) AS INTEGER) AS rank
FROM (SELECT whseid, sum(total_cbm) AS total_cbm, sum(total_qty) AS total_qty
      FROM ({WEEKLY_PANEL_SQL}) w GROUP BY 1) b"""

DATASET_SUMMARY_SQL = f"""
SELECT count(*) AS rows, 6 AS columns, min(week_start) AS date_min, max(week_start) AS date_max,
       sum(total_qty) AS target_sum
FROM ({WEEKLY_PANEL_SQL}) w"""

COVERAGE_PROFILE_SQL = f"""
SELECT count(*) AS rows, min(ship_date) AS first_ship_date, max(ship_date) AS last_ship_date,
       count(DISTINCT category) AS categories, count(DISTINCT brand) AS brands,
       count(DISTINCT whseid) AS warehouses, sum(total_qty) AS total_qty, sum(total_cbm) AS total_cbm
FROM ({CLEAN_LINES_SQL}) c"""

FILTER_DOMAIN_SQL = f"""
WITH w AS ({WEEKLY_PANEL_SQL}),
v AS (SELECT DISTINCT 'category' AS dimension, category AS value FROM w
      UNION SELECT DISTINCT 'brand', brand FROM w
      UNION SELECT DISTINCT 'whseid', whseid FROM w)
SELECT dimension, value, CAST(row_number() OVER (PARTITION BY dimension ORDER BY value) AS INTEGER) AS position
FROM v
UNION ALL SELECT 'first_week', strftime(min(week_start), '%Y-%m-%d'), 1 FROM w
UNION ALL SELECT 'last_week', strftime(max(week_start), '%Y-%m-%d'), 1 FROM w"""

PEAK_WEEK_SQL = f"""
SELECT week_start, total_qty
FROM (SELECT week_start, sum(total_qty) AS total_qty FROM ({WEEKLY_PANEL_SQL}) w GROUP BY 1)
ORDER BY total_qty DESC, week_start LIMIT 1"""

ZERO_FILLED_WEEKLY_PANEL_SQL = f"""
WITH w AS ({WEEKLY_PANEL_SQL}),
b AS (SELECT category, brand, whseid, min(week_start) AS f, max(week_start) AS l FROM w GROUP BY ALL),
s AS (SELECT category, brand, whseid, CAST(unnest(generate_series(f, l, INTERVAL 7 DAY)) AS DATE) AS week_start
      FROM b)
SELECT s.week_start, s.category, s.brand, s.whseid, coalesce(w.total_qty, 0.0) AS total_qty,
       coalesce(w.total_cbm, 0.0) AS total_cbm, CASE WHEN w.week_start IS NULL THEN 1 ELSE 0 END AS filled
FROM s LEFT JOIN w USING (week_start, category, brand, whseid)"""


def analysis_frame(df: DataFrame) -> DataFrame:
    """The table to analyse: raw shipment lines are cleaned and rolled up to weeks,
    any other table (an uploaded weekly file, say) is analysed as it is."""
    normalized = C.normalize_headers(df)
    if set(C.RAW_COLUMNS) <= set(normalized.columns):
        return R.weekly_panel(C.clean_lines(df))
    return df


# Export files are named ``export_<site>_<year>.csv``; the year is the export year.
FILE_YEAR_PATTERN = r"_([0-9]{4})\.csv$"


def late_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines shipped in an earlier year than the file's, and the weeks they touch.

    Late lines are exported after the year they shipped in, so the totals of
    already-reported weeks change when the file arrives. ``late_lines`` counts
    typed lines with a ship date before the file's year, ``late_clean_rows``
    the clean rows the file supplied first for such dates, ``weeks_touched``
    the distinct Monday weeks of those rows.
    """
    raw = raw_lines(spark, data_dir)
    file_year = F.regexp_extract("source_file", FILE_YEAR_PATTERN, 1).try_cast("int")
    typed = C.type_lines(raw).select("source_file", F.year("ship_date").alias("ship_year"),
                                     file_year.alias("file_year"))
    per_file = typed.groupBy("source_file").agg(
        F.max("file_year").alias("file_year"), F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(F.col("ship_year") < F.col("file_year")).alias("late_lines"))
    clean = clean_lines(spark, data_dir).select("source_file", "ship_date", file_year.alias("file_year"))
    late = clean.where(F.year("ship_date") < F.col("file_year"))
    touched = late.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("late_clean_rows"),
        F.count_distinct(F.trunc(F.col("ship_date").cast("date"), "week")).alias("weeks_touched"))
    out = per_file.join(touched, "source_file", "left")
    return out.select("source_file", F.col("file_year").cast("int").alias("file_year"),
                      F.col("raw_lines").cast("long").alias("raw_lines"),
                      F.col("late_lines").cast("long").alias("late_lines"),
                      F.coalesce("late_clean_rows", F.lit(0)).cast("long").alias("late_clean_rows"),
                      F.coalesce("weeks_touched", F.lit(0)).cast("long").alias("weeks_touched"))


LATE_LINE_AUDIT_SQL = f"""
WITH t AS ({TYPED_LINES_SQL}),
f AS (SELECT source_file, max(TRY_CAST(regexp_extract(source_file, '_([0-9]{{4}})\\.csv$', 1) AS INTEGER)) AS file_year,
             count(*) AS raw_lines,
             count(*) FILTER (WHERE year(ship_date) < TRY_CAST(regexp_extract(source_file, '_([0-9]{{4}})\\.csv$', 1)
                                                               AS INTEGER)) AS late_lines
      FROM t GROUP BY 1),
c AS (SELECT source_file, count(*) AS late_clean_rows,
             count(DISTINCT CAST(date_trunc('week', ship_date) AS DATE)) AS weeks_touched
      FROM ({CLEAN_LINES_SQL}) x
      WHERE year(ship_date) < TRY_CAST(regexp_extract(source_file, '_([0-9]{{4}})\\.csv$', 1) AS INTEGER)
      GROUP BY 1)
SELECT f.source_file, f.file_year, f.raw_lines, f.late_lines, coalesce(c.late_clean_rows, 0) AS late_clean_rows,
       coalesce(c.weeks_touched, 0) AS weeks_touched
FROM f LEFT JOIN c USING (source_file)"""


def clean_export_folder(spark: SparkSession, folder: str, out_dir: str,
                        null_tokens: tuple[str, ...] = ("", "NA", "N/A", "NaN", "nan", "null", "None")) -> DataFrame:
    """Clean job over a folder of yearly CSV exports instead of a Parquet table.

    Every ``*.csv`` in ``folder`` is read as text with its file name as
    ``source_file``; files are stacked by column name, so exports that order
    their columns differently line up. An empty folder is an error.
    """
    from shipcast.sources.tables import list_csv_files, read_raw_csv
    raw = read_raw_csv(spark, list_csv_files(spark, folder), null_tokens)
    return run_clean_job(spark, raw, out_dir)
