"""Forecast accuracy aggregates: MAE, RMSE, WMAPE and forecast bias.

The functions return aggregate ``Column``s so that one ``agg`` computes any
combination of them per group, in a single pass with map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRIC_NAMES = ("mae", "rmse", "wmape", "forecast_bias")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mae(y: Column | str, p: Column | str) -> Column:
    """Mean absolute error."""
    return F.avg(F.abs(_c(y) - _c(p)))


def rmse(y: Column | str, p: Column | str) -> Column:
    """Root mean squared error."""
    err = _c(y) - _c(p)
    return F.sqrt(F.avg(err * err))


def wmape(y: Column | str, p: Column | str) -> Column:
    """Sum of absolute errors over the sum of absolute actuals; 0.0 when that sum is 0."""
    return F.coalesce(F.try_divide(F.sum(F.abs(_c(y) - _c(p))), F.sum(F.abs(_c(y)))), F.lit(0.0))


def forecast_bias(y: Column | str, p: Column | str) -> Column:
    """(sum p - sum y) / sum y, signed (positive over-forecasts); 0.0 when sum y is 0."""
    return F.coalesce(F.try_divide(F.sum(_c(p)) - F.sum(_c(y)), F.sum(_c(y))), F.lit(0.0))


def regression_metrics(y: Column | str, p: Column | str, prefix: str = "") -> list[Column]:
    """The four accuracy metrics as aliased aggregate columns."""
    return [mae(y, p).alias(f"{prefix}mae"), rmse(y, p).alias(f"{prefix}rmse"),
            wmape(y, p).alias(f"{prefix}wmape"), forecast_bias(y, p).alias(f"{prefix}forecast_bias")]


def segment_metrics(y: Column | str, p: Column | str) -> list[Column]:
    """Metrics plus ``actual_sum``, ``predicted_sum`` and ``rows`` for breakdown tables."""
    return regression_metrics(y, p) + [
        F.sum(_c(y)).alias("actual_sum"), F.sum(_c(p)).alias("predicted_sum"),
        F.count(F.lit(1)).alias("rows")]


def measure_sum(c: Column | str) -> Column:
    """Sum of a measure. NaN is a missing value and does not count.

    A number too large for a double is infinite from its typing on, and so is every total it is in.
    """
    value = _c(c).cast("double")
    return F.sum(F.when(~F.isnan(value), value))
