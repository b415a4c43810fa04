"""Accuracy of the four-week moving-average forecast and of simple baselines.

The moving average of the four rows before each week is the stand-in forecast:
it needs no model fit, so the accuracy tables, breakdowns and planning views
built on it are exact and reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcast import SERIES_KEYS, TARGETS
from shipcast.functions.bands import HIGH_UNCERTAINTY_WMAPE, wmape_status
from shipcast.functions.metrics import regression_metrics
from shipcast.operators import backtest as B
from shipcast.operators import evaluation as E
from shipcast.operators.features import FeatureSpec
from shipcast.plans.features import SPLIT_DATE, frame_for, model_frame_sql

# The stand-in forecast: mean of the four rows before the week.
STANDIN_FEATURE = "rolling_mean_4"
# Baselines compared on the test weeks: name and the feature used as forecast.
BASELINES = (("last_value", "lag_1"), ("mean_4", "rolling_mean_4"), ("mean_12", "rolling_mean_12"))


def standin_predictions(spark: SparkSession, data_dir: str, target: str = "total_qty",
                        split_date: str = SPLIT_DATE) -> DataFrame:
    """Test rows of the model frame for ``target`` with ``predicted_{target}``."""
    frame = frame_for(spark, data_dir, target)
    test = frame.where(F.col("week_start") >= F.to_date(F.lit(split_date)))
    return test.select("*", E.non_negative(F.col(f"{target}_{STANDIN_FEATURE}")).alias(f"predicted_{target}"))


def holdout_metrics_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout metrics of the moving-average forecast per target over the test weeks."""
    parts = [E.holdout_metrics(standin_predictions(spark, data_dir, t), t, f"predicted_{t}")
             .select(F.lit(t).alias("target"), "*") for t in TARGETS]
    return parts[0].unionByName(parts[1])


def series_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity forecast accuracy per series."""
    pred = standin_predictions(spark, data_dir, "total_qty")
    return E.segment_table(pred, "total_qty", "predicted_total_qty", list(SERIES_KEYS))


def season_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak or non-peak label of every quantity test-week prediction."""
    pred = standin_predictions(spark, data_dir, "total_qty")
    return pred.select("week_start", *SERIES_KEYS, E.season_label(pred))


def standard_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy by brand, category, warehouse and season for both targets."""
    parts = []
    for t in TARGETS:
        pred = E.add_season_label(standin_predictions(spark, data_dir, t))
        table = E.standard_breakdowns(pred, t, f"predicted_{t}")
        parts.append(table.select(F.lit(t).alias("target"), "*")
                     .withColumn("dimension", F.when(F.col("dimension") == "season_type", "season")
                                 .otherwise(F.col("dimension"))))
    return parts[0].unionByName(parts[1])


def baseline_forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last value, 4-week and 12-week means compared on the test weeks per target."""
    parts = []
    for t in TARGETS:
        frame = frame_for(spark, data_dir, t).where(F.col("week_start") >= F.to_date(F.lit(SPLIT_DATE)))
        # One pass per target: every baseline's metrics in the same aggregation.
        aggs = []
        for name, feature in BASELINES:
            aggs += regression_metrics(t, f"{t}_{feature}", prefix=f"{name}__")
        wide = frame.agg(*aggs, F.count(F.lit(1)).alias("rows"))
        rows = F.array(*[F.struct(F.lit(name).alias("baseline"),
                                  *[F.col(f"{name}__{m}").alias(m) for m in ("mae", "rmse", "wmape", "forecast_bias")])
                         for name, _ in BASELINES])
        parts.append(wide.select(F.lit(t).alias("target"), F.inline(rows), "rows"))
    return parts[0].unionByName(parts[1])


def moving_average_backtest(spark: SparkSession, data_dir: str, horizon: int = 1, folds: int = 4) -> DataFrame:
    """Moving-average forecast scored on each walk-forward fold before the split."""
    parts = []
    for t in TARGETS:
        frame = frame_for(spark, data_dir, t, FeatureSpec(target=t, horizon=horizon))
        plan = B.fold_plan(frame, SPLIT_DATE, horizon, folds)
        tagged = B.tag_validation_rows(frame, plan)
        p = E.non_negative(F.col(f"{t}_{STANDIN_FEATURE}"))
        scored = tagged.groupBy("cutoff_week", "validation_end").agg(
            *regression_metrics(F.col(t), p), F.count(F.lit(1)).alias("validation_rows"))
        parts.append(scored.select(F.lit(t).alias("target"), "*",
                                   F.lit(int(horizon)).alias("forecast_horizon_weeks")))
    return parts[0].unionByName(parts[1])


def uncertain_brands(predictions: DataFrame) -> DataFrame:
    """Brands whose quantity WMAPE is at least 50%, worst first."""
    brands = E.segment_table(predictions, "total_qty", "predicted_total_qty", ["brand"]).where(F.col("wmape") >= HIGH_UNCERTAINTY_WMAPE)
    ranked = E.rank_desc(brands, "wmape", "brand")
    return ranked.select("brand", (F.col("wmape") * 100).alias("wmape_pct"),
                         (F.col("forecast_bias") * 100).alias("bias_pct"), "rank",
                         F.lit("High uncertainty").alias("status"))


def scorecard(metrics: DataFrame) -> DataFrame:
    """Holdout metrics with error and bias in percent, and an accuracy status."""
    return metrics.select("target", "mae", "rmse", (F.col("wmape") * 100).alias("wmape_pct"),
                          (F.col("forecast_bias") * 100).alias("bias_pct"), wmape_status(F.col("wmape")).alias("status"))


def high_uncertainty_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands whose quantity WMAPE is at least 50%, worst first."""
    return uncertain_brands(standin_predictions(spark, data_dir, "total_qty"))


def accuracy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target: MAE, RMSE, WMAPE and bias in percent, and an accuracy status."""
    return scorecard(holdout_metrics_moving_average(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in SQL over the tables.

_METRICS = """avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       coalesce(sum(abs(y - p)) / nullif(sum(abs(y)), 0), 0.0) AS wmape,
       coalesce((sum(p) - sum(y)) / nullif(sum(y), 0), 0.0) AS forecast_bias"""


def standin_sql(target: str) -> str:
    """SQL of the stand-in predictions for ``target``: model-frame test rows with y and p."""
    return (f"SELECT *, {target} AS y, greatest({target}_rolling_mean_4, 0) AS p "
            f"FROM ({model_frame_sql(target)}) f WHERE week_start >= DATE '{SPLIT_DATE}'")


STANDIN_QTY_SQL = standin_sql("total_qty")
STANDIN_CBM_SQL = standin_sql("total_cbm")

HOLDOUT_METRICS_MOVING_AVERAGE_SQL = f"""
SELECT 'total_qty' AS target, {_METRICS}, count(*) AS rows FROM ({STANDIN_QTY_SQL}) q
UNION ALL
SELECT 'total_cbm', {_METRICS}, count(*) FROM ({STANDIN_CBM_SQL}) c"""

SERIES_METRICS_SQL = f"""
SELECT category, brand, whseid, {_METRICS}, sum(y) AS actual_sum, sum(p) AS predicted_sum, count(*) AS rows
FROM ({STANDIN_QTY_SQL}) q GROUP BY category, brand, whseid"""

SEASON_LABELS_SQL = f"""
SELECT week_start, category, brand, whseid,
       CASE WHEN is_holiday_season = 1 THEN 'peak_season' ELSE 'non_peak' END AS season_type
FROM ({STANDIN_QTY_SQL}) q"""


def _breakdown_sql(target: str, standin: str) -> str:
    parts = []
    for dim, expr in (("brand", "brand"), ("category", "category"), ("whseid", "whseid"),
                      ("season", "CASE WHEN is_holiday_season = 1 THEN 'peak_season' ELSE 'non_peak' END")):
        parts.append(f"SELECT '{target}' AS target, '{dim}' AS dimension, {expr} AS value, {_METRICS}, "
                     f"sum(y) AS actual_sum, sum(p) AS predicted_sum, count(*) AS rows "
                     f"FROM ({standin}) s GROUP BY 3")
    return "\nUNION ALL\n".join(parts)


STANDARD_BREAKDOWNS_SQL = _breakdown_sql("total_qty", STANDIN_QTY_SQL) + "\nUNION ALL\n" + \
    _breakdown_sql("total_cbm", STANDIN_CBM_SQL)


def _baseline_sql(target: str) -> str:
    parts = []
    for name, feature in BASELINES:
        parts.append(f"SELECT '{target}' AS target, '{name}' AS baseline, {_METRICS}, count(*) AS rows "
                     f"FROM (SELECT {target} AS y, {target}_{feature} AS p FROM ({model_frame_sql(target)}) f "
                     f"WHERE week_start >= DATE '{SPLIT_DATE}') b")
    return "\nUNION ALL\n".join(parts)


BASELINE_FORECAST_COMPARISON_SQL = _baseline_sql("total_qty") + "\nUNION ALL\n" + _baseline_sql("total_cbm")


def _ma_backtest_sql(target: str) -> str:
    from shipcast.plans.features import fold_plan_sql
    frame = model_frame_sql(target)
    return f"""
SELECT '{target}' AS target, fp.cutoff_week, fp.validation_end, {_METRICS}, count(*) AS validation_rows,
       1 AS forecast_horizon_weeks
FROM ({fold_plan_sql(frame, target)}) fp
JOIN (SELECT week_start, {target} AS y, greatest({target}_rolling_mean_4, 0) AS p FROM ({frame}) f) r
  ON r.week_start > fp.cutoff_week AND r.week_start <= fp.validation_end
GROUP BY fp.cutoff_week, fp.validation_end"""


MOVING_AVERAGE_BACKTEST_SQL = _ma_backtest_sql("total_qty") + "\nUNION ALL\n" + _ma_backtest_sql("total_cbm")

HIGH_UNCERTAINTY_BRANDS_SQL = f"""
SELECT brand, 100 * wmape AS wmape_pct, 100 * forecast_bias AS bias_pct,
       CAST(row_number() OVER (ORDER BY wmape DESC, brand) AS INTEGER) AS rank, 'High uncertainty' AS status
FROM (SELECT brand, {_METRICS} FROM ({STANDIN_QTY_SQL}) q GROUP BY brand) b
WHERE wmape >= 0.5"""

ACCURACY_SCORECARD_SQL = f"""
SELECT target, mae, rmse, 100 * wmape AS wmape_pct, 100 * forecast_bias AS bias_pct,
       CASE WHEN wmape >= 0.5 THEN 'High uncertainty' WHEN wmape >= 0.3 THEN 'Watch' ELSE 'Stable' END AS status
FROM ({HOLDOUT_METRICS_MOVING_AVERAGE_SQL}) m"""
