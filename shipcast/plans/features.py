"""Calendar, holiday and history features, the model frame and its split and folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcast import TARGETS
from shipcast.operators import backtest as B
from shipcast.operators import calendar as K
from shipcast.operators import features as FE
from shipcast.operators.drift import distribution_distance
from shipcast.operators.rollup import validate_weekly
from shipcast.plans.shipments import WEEKLY_PANEL_SQL, weekly_panel
from shipcast.sources.sinks import input_version, staged
from shipcast.sources.tables import read_table

SPLIT_DATE = "2025-01-01"


def holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holiday_calendar")


def frame_for(spark: SparkSession, data_dir: str, target: str = "total_qty",
              spec: FE.FeatureSpec | None = None) -> DataFrame:
    """Model frame for ``target`` from the weekly panel, stored once per input version and reused."""
    spec = spec or FE.FeatureSpec(target=target)
    inputs = (input_version(spark, f"{data_dir.rstrip('/')}/shipment_lines.parquet"),
              input_version(spark, f"{data_dir.rstrip('/')}/holiday_calendar.parquet"), spec)
    return staged(spark, f"model_frame_{target}", inputs,
                  lambda: FE.model_frame(weekly_panel(spark, data_dir), holidays(spark, data_dir), spec))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar attributes of every week start in the weekly panel."""
    return K.calendar_features(weekly_panel(spark, data_dir))


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday-season flags and nearest-holiday distance of every week start."""
    return K.holiday_features(weekly_panel(spark, data_dir), holidays(spark, data_dir))


def holiday_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of history, whether the holiday calendar has rows for it."""
    return K.holiday_calendar_coverage(weekly_panel(spark, data_dir), holidays(spark, data_dir))


def horizon_safe_lags(spark: SparkSession, data_dir: str, horizon: int = 2) -> DataFrame:
    """Quantity lags a forecast ``horizon`` weeks ahead may read."""
    spec = FE.FeatureSpec(horizon=horizon)
    panel = weekly_panel(spark, data_dir)
    return panel.select(spec.date_col, *spec.keys, *FE.lag_columns(spec))


def shifted_rolling_means(spark: SparkSession, data_dir: str, horizon: int = 1) -> DataFrame:
    """Quantity rolling means over windows ending ``horizon`` rows back."""
    spec = FE.FeatureSpec(horizon=horizon)
    panel = weekly_panel(spark, data_dir)
    return panel.select(spec.date_col, *spec.keys, *FE.rolling_mean_columns(spec))


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leakage-safe model frame for weekly quantity; the weekly contract is checked first."""
    validate_weekly(weekly_panel(spark, data_dir))
    return frame_for(spark, data_dir, "total_qty")


def split_counts(frame: DataFrame, split_date: str = SPLIT_DATE, date_col: str = "week_start") -> DataFrame:
    """One row of train and test row and week counts around the split."""
    test = F.col(date_col) >= F.to_date(F.lit(split_date))
    return frame.agg(F.count_if(~test).alias("train_rows"), F.count_if(test).alias("test_rows"),
                     F.count_distinct(F.when(~test, F.col(date_col))).alias("train_weeks"),
                     F.count_distinct(F.when(test, F.col(date_col))).alias("test_weeks"))


def time_split_counts(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """Train and test sizes of each target's model frame; fails if a side is empty."""
    counts = [split_counts(frame_for(spark, data_dir, t), split_date).select(F.lit(t).alias("target"), "*")
              for t in TARGETS]
    out = counts[0].unionByName(counts[1])
    rows = out.collect()
    for r in rows:
        if not r.train_rows or not r.test_rows:
            raise ValueError(f"time split at {split_date} leaves a side empty for {r.target}")
    return spark.createDataFrame(rows, out.schema)


def backtest_fold_plan(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE,
                       horizon: int = 1, folds: int = 4) -> DataFrame:
    """Walk-forward cutoffs before the split and each fold's training and validation sizes."""
    plans = [B.fold_plan(frame_for(spark, data_dir, t, FE.FeatureSpec(target=t, horizon=horizon)), split_date, horizon, folds)
             .select(F.lit(t).alias("target"), "*") for t in TARGETS]
    return plans[0].unionByName(plans[1])


# ---------------------------------------------------------------------------
# The same results in SQL over the tables.

HOLIDAY_FEATURES_SQL = f"""
WITH weeks AS (SELECT DISTINCT week_start FROM ({WEEKLY_PANEL_SQL}) w),
flags AS (
  SELECT k.week_start,
         CAST(coalesce(max(CASE WHEN h.name = 'tet' THEN 1 ELSE 0 END), 0) AS INTEGER) AS is_tet_season,
         CAST(coalesce(max(CASE WHEN h.name = 'mid_autumn' THEN 1 ELSE 0 END), 0) AS INTEGER) AS is_mid_autumn_season,
         CAST(coalesce(max(CASE WHEN h.name = 'national_day' THEN 1 ELSE 0 END), 0) AS INTEGER) AS is_national_day,
         CAST(coalesce(max(CASE WHEN h.name IS NOT NULL THEN 1 ELSE 0 END), 0) AS INTEGER) AS is_holiday_season
  FROM weeks k LEFT JOIN holiday_calendar h
    ON datediff('day', k.week_start, h.date) BETWEEN -6 AND h.pre_window_days
  GROUP BY 1),
near AS (
  SELECT k.week_start, CAST(min(abs(datediff('day', k.week_start, h.date))) AS INTEGER) AS days_to_nearest_holiday
  FROM weeks k CROSS JOIN holiday_calendar h GROUP BY 1)
SELECT * FROM flags JOIN near USING (week_start)"""

CALENDAR_FEATURES_SQL = f"""
SELECT week_start, CAST(year(week_start) AS INTEGER) AS year, CAST(month(week_start) AS INTEGER) AS month,
       CAST(quarter(week_start) AS INTEGER) AS quarter, CAST(weekofyear(week_start) AS INTEGER) AS weekofyear,
       CAST(day(week_start) = 1 AS INTEGER) AS is_month_start,
       CAST(week_start = last_day(week_start) AS INTEGER) AS is_month_end,
       CAST(month(week_start) IN (11, 12) AS INTEGER) AS is_year_end
FROM (SELECT DISTINCT week_start FROM ({WEEKLY_PANEL_SQL}) w) d"""

HOLIDAY_CALENDAR_COVERAGE_SQL = f"""
WITH y AS (SELECT CAST(year(week_start) AS INTEGER) AS year, count(DISTINCT week_start) AS weeks
           FROM ({WEEKLY_PANEL_SQL}) w GROUP BY 1),
h AS (SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS holidays FROM holiday_calendar GROUP BY 1)
SELECT y.year, y.weeks, coalesce(h.holidays, 0) AS holidays, coalesce(h.holidays, 0) > 0 AS covered
FROM y LEFT JOIN h USING (year)"""


def lag_items_sql(target: str, horizon: int = 1, lags=FE.DEFAULT_LAGS) -> list[str]:
    """SQL select-list items of the horizon-safe lags over window ``s``."""
    return [f"lag({target}, {n}) OVER s AS {target}_lag_{n}" for n in FE.safe_lag_weeks(tuple(lags), horizon)]


def rolling_items_sql(target: str, horizon: int = 1, windows=FE.DEFAULT_WINDOWS) -> list[str]:
    """SQL select-list items of the shifted rolling means over window ``s``."""
    h = max(1, int(horizon))
    items = []
    for n in windows:
        frame = f"(s ROWS BETWEEN {h + n - 1} PRECEDING AND {h} PRECEDING)"
        items.append(f"CASE WHEN count({target}) OVER {frame} = {n} THEN avg({target}) OVER {frame} END "
                     f"AS {target}_rolling_mean_{n}")
    return items


def model_frame_sql(target: str = "total_qty") -> str:
    """SQL of the complete-row model frame for ``target`` with default features."""
    items = ", ".join(lag_items_sql(target) + rolling_items_sql(target))
    safe = FE.safe_lag_weeks(FE.DEFAULT_LAGS, 1)
    a, b = f"{target}_lag_{safe[0]}", f"{target}_lag_{safe[1]}"
    spec = FE.FeatureSpec(target=target)
    cols = FE.model_frame_columns(spec)
    return f"""
WITH w AS ({WEEKLY_PANEL_SQL}),
hist AS (
  SELECT *, {items}
  FROM w WINDOW s AS (PARTITION BY category, brand, whseid ORDER BY week_start)),
feat AS (
  SELECT hist.*, {a} - {b} AS {target}_lag_diff_{safe[0]},
         CASE WHEN {b} <> 0 THEN ({a} - {b}) / {b} END AS {target}_lag_pct_change_{safe[0]}
  FROM hist),
cal AS ({CALENDAR_FEATURES_SQL}),
hol AS ({HOLIDAY_FEATURES_SQL}),
joined AS (SELECT {', '.join(cols)} FROM feat JOIN cal USING (week_start) JOIN hol USING (week_start))
SELECT * FROM joined WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)}"""


MODEL_FRAME_SQL = model_frame_sql("total_qty")
MODEL_FRAME_CBM_SQL = model_frame_sql("total_cbm")

HORIZON_SAFE_LAGS_SQL = f"""
SELECT week_start, category, brand, whseid, {', '.join(lag_items_sql('total_qty', 2))}
FROM ({WEEKLY_PANEL_SQL}) w WINDOW s AS (PARTITION BY category, brand, whseid ORDER BY week_start)"""

SHIFTED_ROLLING_MEANS_SQL = f"""
SELECT week_start, category, brand, whseid,
       {', '.join(rolling_items_sql('total_qty', 1))}
FROM ({WEEKLY_PANEL_SQL}) w WINDOW s AS (PARTITION BY category, brand, whseid ORDER BY week_start)"""

TIME_SPLIT_COUNTS_SQL = f"""
SELECT 'total_qty' AS target, count(*) FILTER (WHERE week_start < DATE '{SPLIT_DATE}') AS train_rows,
       count(*) FILTER (WHERE week_start >= DATE '{SPLIT_DATE}') AS test_rows,
       count(DISTINCT week_start) FILTER (WHERE week_start < DATE '{SPLIT_DATE}') AS train_weeks,
       count(DISTINCT week_start) FILTER (WHERE week_start >= DATE '{SPLIT_DATE}') AS test_weeks
FROM ({MODEL_FRAME_SQL}) q
UNION ALL
SELECT 'total_cbm', count(*) FILTER (WHERE week_start < DATE '{SPLIT_DATE}'),
       count(*) FILTER (WHERE week_start >= DATE '{SPLIT_DATE}'),
       count(DISTINCT week_start) FILTER (WHERE week_start < DATE '{SPLIT_DATE}'),
       count(DISTINCT week_start) FILTER (WHERE week_start >= DATE '{SPLIT_DATE}')
FROM ({MODEL_FRAME_CBM_SQL}) c"""


def fold_plan_sql(frame_sql: str, target: str, horizon: int = 1, folds: int = 4) -> str:
    """SQL of the walk-forward fold plan over one model frame."""
    return f"""
SELECT '{target}' AS target, cutoff_week, validation_end, train_rows, validation_rows FROM (
  SELECT c.week AS cutoff_week, CAST(c.week + INTERVAL {7 * horizon} DAY AS DATE) AS validation_end,
         (SELECT count(*) FROM ({frame_sql}) f WHERE f.week_start <= c.week) AS train_rows,
         (SELECT count(*) FROM ({frame_sql}) f WHERE f.week_start > c.week
             AND f.week_start <= c.week + INTERVAL {7 * horizon} DAY) AS validation_rows
  FROM (SELECT week, row_number() OVER (ORDER BY week DESC) AS rnk, count(*) OVER () AS n
        FROM (SELECT DISTINCT week_start AS week FROM ({frame_sql}) f WHERE week_start < DATE '{SPLIT_DATE}') d) c
  WHERE c.n > {horizon + B.MIN_EXTRA_WEEKS} AND c.rnk BETWEEN {horizon + 1} AND {horizon + folds}) x
WHERE train_rows > 0 AND validation_rows > 0"""


BACKTEST_FOLD_PLAN_SQL = (fold_plan_sql(MODEL_FRAME_SQL, "total_qty") + "\nUNION ALL\n"
                          + fold_plan_sql(MODEL_FRAME_CBM_SQL, "total_cbm"))


def feature_drift(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """How far each numeric model feature has moved between the training years and the test weeks."""
    time_split_counts(spark, data_dir, split_date)
    out = []
    for t in TARGETS:
        spec = FE.FeatureSpec(target=t)
        numeric = [c for c in spec.feature_columns if c not in spec.keys]
        moved = distribution_distance(frame_for(spark, data_dir, t).withColumn("target", F.lit(t)), numeric,
                                      F.col("week_start") >= F.to_date(F.lit(split_date)), "target")
        out.append(moved.select("target", "feature", F.col("mean_before").alias("train_mean"), F.col("mean_after").alias("test_mean"),
                                F.col("distance").alias("drift")))
    return out[0].unionByName(out[1])


def feature_drift_sql(target: str, frame_sql: str) -> str:
    """SQL of the drift of one target's features."""
    features = [c for c in FE.FeatureSpec(target=target).feature_columns if c not in FE.FeatureSpec().keys]
    return f"""
SELECT '{target}' AS target, feature, max(train_mean) AS train_mean, max(test_mean) AS test_mean, max(abs(a / n - b / m)) AS drift
FROM (SELECT feature, avg(value) FILTER (WHERE NOT later) OVER f AS train_mean, avg(value) FILTER (WHERE later) OVER f AS test_mean,
             count(*) FILTER (WHERE NOT later) OVER s AS a, count(*) FILTER (WHERE later) OVER s AS b,
             count(*) FILTER (WHERE NOT later) OVER f AS n, count(*) FILTER (WHERE later) OVER f AS m
      FROM (UNPIVOT (SELECT week_start >= DATE '{SPLIT_DATE}' AS later, {', '.join(f'CAST({c} AS DOUBLE) AS {c}' for c in features)}
                     FROM ({frame_sql}) q) ON {', '.join(features)} INTO NAME feature VALUE value) u
      WINDOW f AS (PARTITION BY feature), s AS (PARTITION BY feature ORDER BY round(value, 6))) w
GROUP BY feature"""


FEATURE_DRIFT_SQL = feature_drift_sql("total_qty", MODEL_FRAME_SQL) + "\nUNION ALL\n" + feature_drift_sql("total_cbm", MODEL_FRAME_CBM_SQL)


def holiday_peak_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more volume each warehouse ships around each holiday than in normal weeks."""
    return K.holiday_uplift(weekly_panel(spark, data_dir), holidays(spark, data_dir))


HOLIDAY_PEAK_UPLIFT_SQL = f"""
WITH p AS ({WEEKLY_PANEL_SQL}),
b AS (SELECT min(week_start) AS a, max(week_start) AS z FROM p),
h AS (SELECT name, date, CAST(date - pre_window_days AS DATE) AS lo, CAST(date + 6 AS DATE) AS hi FROM holiday_calendar),
mondays AS (SELECT CAST(unnest(generate_series(a, z, INTERVAL 7 DAY)) AS DATE) AS w FROM b),
volume AS (SELECT s.whseid, w, coalesce(v, 0.0) AS v FROM (SELECT DISTINCT whseid FROM p) s CROSS JOIN mondays
           LEFT JOIN (SELECT whseid, week_start AS w, sum(total_cbm) AS v FROM p GROUP BY ALL) t USING (whseid, w)),
normal AS (SELECT whseid, year(w) AS y, avg(v) AS normal_cbm FROM volume
           WHERE NOT EXISTS (SELECT 1 FROM h WHERE w BETWEEN lo AND hi) GROUP BY ALL),
season AS (SELECT whseid, name, date, CAST(count(*) AS INTEGER) AS season_weeks, avg(v) AS season_cbm
           FROM h, b, volume WHERE lo >= a AND hi <= z AND w BETWEEN lo AND hi GROUP BY ALL)
SELECT s.*, normal_cbm, CASE WHEN normal_cbm <> 0 THEN season_cbm / normal_cbm - 1 END AS uplift
FROM season s LEFT JOIN normal n ON n.whseid = s.whseid AND n.y = year(s.date)"""


def series_lifecycle(spark: SparkSession, data_dir: str, split_date: str = SPLIT_DATE) -> DataFrame:
    """Per series: first and last week, active and gap weeks, and its status at the split.

    Status: ``stopped`` when the series has no week on or after the split,
    ``new`` when it has none before it, ``short_history`` when fewer rows
    precede the split than the model frame's warm-up needs (so it gets no
    training row), else ``active``. It tells which series the models can learn
    from and which test errors are cold starts.
    """
    panel = weekly_panel(spark, data_dir)
    split = F.to_date(F.lit(split_date))
    warm_up = FE.FeatureSpec().warm_up_rows
    per = panel.groupBy("category", "brand", "whseid").agg(
        F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"),
        F.count(F.lit(1)).alias("active_weeks"), F.count_if(F.col("week_start") < split).alias("weeks_before"))
    span = (F.datediff("last_week", "first_week") / 7 + 1).cast("long")
    status = (F.when(F.col("last_week") < split, "stopped")
              .when(F.col("first_week") >= split, "new")
              .when(F.col("weeks_before") <= warm_up, "short_history")
              .otherwise("active"))
    return per.select("category", "brand", "whseid", "first_week", "last_week",
                      F.col("active_weeks").cast("long").alias("active_weeks"),
                      (span - F.col("active_weeks")).alias("gap_weeks"), status.alias("status"))


SERIES_LIFECYCLE_SQL = f"""
SELECT category, brand, whseid, first_week, last_week, active_weeks,
       CAST(datediff('day', first_week, last_week) / 7 + 1 AS BIGINT) - active_weeks AS gap_weeks,
       CASE WHEN last_week < DATE '{SPLIT_DATE}' THEN 'stopped' WHEN first_week >= DATE '{SPLIT_DATE}' THEN 'new'
            WHEN weeks_before <= 12 THEN 'short_history' ELSE 'active' END AS status
FROM (SELECT category, brand, whseid, min(week_start) AS first_week, max(week_start) AS last_week,
             count(*) AS active_weeks, count(*) FILTER (WHERE week_start < DATE '{SPLIT_DATE}') AS weeks_before
      FROM ({WEEKLY_PANEL_SQL}) w GROUP BY ALL) s"""
