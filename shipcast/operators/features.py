"""Leakage-safe history features and the model frame.

History counts *rows*, not weeks: rows of a series are ordered by week start and
``lag n`` is the value ``n`` rows earlier, so across a gap the previous row may
be months old. ``zero_filled_panel`` offers the week-counting alternative by
putting every series on a complete Monday spine first.

All lags and rolling means of one target share one window specification
(partitioned by series, ordered by week), so Spark plans them as one shuffle on
the series keys, one sort and one ``Window`` operator. The weekly panel holds at
most one row per series and week, so a partition never holds more than a
series' weeks, however many lines that series shipped.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipcast import SERIES_KEYS, TARGETS
from shipcast.operators.calendar import CALENDAR_COLUMNS, HOLIDAY_COLUMNS, add_calendar_features, \
    add_holiday_features

DEFAULT_LAGS = (1, 2, 4, 8, 12)
DEFAULT_WINDOWS = (4, 8, 12)


@dataclass(frozen=True)
class FeatureSpec:
    """Parameters of the history features for one target."""
    target: str = "total_qty"
    horizon: int = 1
    lags: tuple[int, ...] = DEFAULT_LAGS
    windows: tuple[int, ...] = DEFAULT_WINDOWS
    keys: tuple[str, ...] = field(default=SERIES_KEYS)
    date_col: str = "week_start"
    # Value of the lag percent change when the second lag is 0 (NULL drops the row).
    pct_change_fill: float | None = None

    @property
    def h(self) -> int:
        return max(1, int(self.horizon))

    @property
    def safe_lags(self) -> tuple[int, ...]:
        return safe_lag_weeks(self.lags, self.horizon)

    def lag_name(self, n: int) -> str:
        return f"{self.target}_lag_{n}"

    def rolling_name(self, n: int) -> str:
        return f"{self.target}_rolling_mean_{n}"

    @property
    def history_columns(self) -> list[str]:
        lags = self.safe_lags
        cols = [self.lag_name(n) for n in lags] + [self.rolling_name(n) for n in self.windows]
        if len(lags) >= 2:
            cols += [f"{self.target}_lag_diff_{lags[0]}", f"{self.target}_lag_pct_change_{lags[0]}"]
        return cols

    @property
    def feature_columns(self) -> list[str]:
        """Every model-frame column except the date and both targets."""
        return list(self.keys) + list(CALENDAR_COLUMNS) + list(HOLIDAY_COLUMNS) + self.history_columns

    @property
    def warm_up_rows(self) -> int:
        return max(max(self.safe_lags), self.h + max(self.windows, default=0) - 1)


def safe_lag_weeks(lags: tuple[int, ...] | None, horizon: int = 1) -> tuple[int, ...]:
    """Lags a forecast ``horizon`` weeks ahead may read.

    Lags below the horizon are dropped, the horizon itself is always included and
    ``h + 1`` is added when only one lag remains; a horizon below 1 counts as 1
    and an empty list means the defaults.
    """
    h = max(1, int(horizon))
    chosen = sorted({int(n) for n in (lags or DEFAULT_LAGS) if int(n) >= h} | {h})
    if len(chosen) == 1:
        chosen.append(h + 1)
    return tuple(chosen)


def series_window(spec: FeatureSpec) -> Window:
    return Window.partitionBy(*spec.keys).orderBy(spec.date_col)


def lag_columns(spec: FeatureSpec) -> list[Column]:
    """``{t}_lag_n``: the target ``n`` rows earlier in the same series."""
    w = series_window(spec)
    return [F.lag(spec.target, n).over(w).alias(spec.lag_name(n)) for n in spec.safe_lags]


def rolling_mean_columns(spec: FeatureSpec) -> list[Column]:
    """``{t}_rolling_mean_n``: mean of the ``n`` rows ending ``h`` rows back, NULL unless all exist."""
    out = []
    for n in spec.windows:
        frame = series_window(spec).rowsBetween(-(spec.h + n - 1), -spec.h)
        t = F.col(spec.target)
        out.append(F.when(F.count(t).over(frame) == n, F.avg(t).over(frame)).alias(spec.rolling_name(n)))
    return out


def add_history_features(panel: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Append lags, shifted rolling means, the lag difference and the lag percent change."""
    df = panel.select("*", *lag_columns(spec), *rolling_mean_columns(spec))
    lags = spec.safe_lags
    if len(lags) >= 2:
        a, b = F.col(spec.lag_name(lags[0])), F.col(spec.lag_name(lags[1]))
        change = F.try_divide(a - b, b)
        change = F.when(~F.isnan(change) & (F.abs(change) != float("inf")), change)
        if spec.pct_change_fill is not None:
            change = F.when(b == 0, F.lit(float(spec.pct_change_fill))).otherwise(change)
        df = df.select("*", (a - b).alias(f"{spec.target}_lag_diff_{lags[0]}"),
                       change.alias(f"{spec.target}_lag_pct_change_{lags[0]}"))
    return df


def model_frame_columns(spec: FeatureSpec, targets: tuple[str, ...] = TARGETS) -> list[str]:
    return [spec.date_col, *spec.keys, *targets, *CALENDAR_COLUMNS, *HOLIDAY_COLUMNS, *spec.history_columns]


def model_frame(panel: DataFrame, calendar: DataFrame, spec: FeatureSpec = FeatureSpec(),
                complete_only: bool = True, fill_gaps: bool = False) -> DataFrame:
    """Weekly panel plus calendar, holiday and history features for one target.

    With ``complete_only`` (the default) only rows whose columns are all non-NULL
    remain: each series loses its warm-up rows and every row whose percent change
    is undefined (a zero second lag, unless ``spec.pct_change_fill`` is set).
    ``fill_gaps`` first puts every series on its complete Monday spine with
    absent weeks at zero, so lags count weeks instead of rows; the filled weeks
    become model rows too.
    """
    if fill_gaps:
        panel = zero_filled_panel(panel, spec.keys, spec.date_col).drop("filled")
    df = add_history_features(panel, spec)
    df = add_calendar_features(df, spec.date_col)
    df = add_holiday_features(df, calendar, spec.date_col)
    cols = [c for c in model_frame_columns(spec) if c in df.columns]
    df = df.select(*cols)
    return df.dropna() if complete_only else df


def zero_filled_panel(panel: DataFrame, keys: tuple[str, ...] = SERIES_KEYS,
                      date_col: str = "week_start") -> DataFrame:
    """Every series on a complete Monday spine from its first to its last week.

    The spine is generated per series from its first and last week, so no series
    is crossed with all weeks; absent weeks get 0.0 totals and ``filled`` 1.
    """
    bounds = panel.groupBy(*keys).agg(F.min(date_col).alias("first"), F.max(date_col).alias("last"))
    spine = bounds.select(*keys, F.explode(F.sequence("first", "last", F.expr("INTERVAL 7 DAYS")))
                          .alias(date_col))
    observed = panel.withColumn("filled", F.lit(0))
    joined = spine.join(observed, [date_col, *keys], "left")
    return joined.select(
        date_col, *keys,
        F.coalesce(F.col("total_qty"), F.lit(0.0)).alias("total_qty"),
        F.coalesce(F.col("total_cbm"), F.lit(0.0)).alias("total_cbm"),
        F.coalesce(F.col("filled"), F.lit(1)).cast("int").alias("filled"))
