"""Data-quality checks and the quality suite.

Every check is an aggregation that can run per group (``by``), so one job checks
one dataset or thousands of uploaded files at once. A check yields rows of
``(*by, severity, count, ...)``; severity is ``info`` when nothing is found.

The cheap cell-level checks (missing values, unparsable dates, negatives,
non-Monday weeks, split sides) share one fused aggregation. Duplicates, outliers
and date gaps need their own shuffles: duplicates group by every column,
outliers need exact quartiles first, and gaps look at the distinct dates of each
series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipcast.functions.text import parse_loose_date
from shipcast.operators.quantiles import exact_quantiles
from shipcast.session import run_folder
from shipcast.sources.sinks import write_and_reload

SUITE_ORDER = ("missing_values", "duplicated_rows", "invalid_dates", "negative_values", "outliers",
               "date_gaps", "train_test_leakage_risk", "week_start_monday")
# Feature names containing one of these are history features, never the current target.
HISTORY_MARKERS = ("lag", "rolling", "history")
# Distinct offending texts kept as a sample, and hash buckets used to pick them.
SAMPLE_SIZE = 5
SAMPLE_BUCKETS = 64


def _severity(count: Column, level: str) -> Column:
    return F.when(count > 0, F.lit(level)).otherwise(F.lit("info"))


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType))


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    return (col.isNull() | F.isnan(col)) if _is_float(df, c) else col.isNull()


def parsed_date(df: DataFrame, c: str) -> Column:
    """Date of a column: typed dates pass through, text parses as ``YYYY-MM-DD[ time]``."""
    if isinstance(df.schema[c].dataType, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.col(c).cast("date")
    return parse_loose_date(F.col(c))


def _group(df: DataFrame, by: Sequence[str]):
    return df.groupBy(*by) if by else df.groupBy()


def _join_per_group(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join two per-group summaries (one row per group each) on the group keys.

    Without group keys both sides hold a single row; a constant key makes the
    join an ordinary equi-join of two one-row tables.
    """
    if not by:
        return left.withColumn("_all", F.lit(0)).join(right.withColumn("_all", F.lit(0)), "_all", "left").drop("_all")
    # Group keys may be NULL (a group of its own), so they are matched null-safely.
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in by else F.col(c) for c in right.columns])
    cond = None
    for k in by:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "left").drop(*[f"_r_{k}" for k in by])


def _map_of_positive(counts: dict[str, Column]) -> Column:
    """Map of name to count, keeping only counts above zero."""
    if not counts:
        return F.create_map().cast("map<string,bigint>")
    m = F.create_map(*[x for name, col in counts.items() for x in (F.lit(name), col.cast("long"))])
    return F.map_filter(m, lambda k, v: v > 0)


def missing_values(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Missing cells (NULL, or NaN in a floating column) in total and per column."""
    cols = [c for c in df.columns if c not in by]
    per_col = {c: F.count_if(_missing(df, c)) for c in cols}
    out = _group(df, by).agg(_map_of_positive(per_col).alias("details"),
                             sum((v for v in per_col.values()), F.lit(0)).cast("long").alias("count"))
    return out.select(*by, _severity(F.col("count"), "warning").alias("severity"), "count", "details")


def duplicated_rows(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows repeating an earlier row in every column; NULLs and NaNs compare equal.

    Map-side partial aggregation collapses repeats before the shuffle, so a row
    repeated millions of times costs one row per input split.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    out = _group(groups, by).agg(F.sum(F.col("n") - 1).cast("long").alias("count"))
    out = out.select(*by, F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    return out.select(*by, _severity(F.col("count"), "warning").alias("severity"), "count")


def invalid_dates(df: DataFrame, date_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Present date values that do not parse, with up to 5 distinct offending texts.

    The sample is the smallest offending texts in code-point order, found in two
    bounded rounds (per hash bucket, then per group) instead of collecting every
    offending value of a group.
    """
    if date_col not in df.columns:
        out = _group(df, by).agg(F.count(F.lit(1)).alias("count"))
        return out.select(*by, F.lit("error").alias("severity"), "count",
                          F.array().cast("array<string>").alias("sample"))
    raw = F.col(date_col)
    bad = raw.isNotNull() & parsed_date(df, date_col).isNull()
    counts = _group(df, by).agg(F.count_if(bad).cast("long").alias("count"))
    offenders = df.where(bad).select(*by, raw.cast("string").alias("text")).distinct()
    bucket = F.pmod(F.hash("text"), F.lit(SAMPLE_BUCKETS))
    first = offenders.withColumn("b", bucket).withColumn(
        "r", F.row_number().over(Window.partitionBy(*by, "b").orderBy("text"))).where(F.col("r") <= SAMPLE_SIZE)
    second = first.withColumn(
        "r", F.row_number().over(Window.partitionBy(*by).orderBy("text") if by else Window.orderBy("text"))) \
        .where(F.col("r") <= SAMPLE_SIZE)
    samples = _group(second, by).agg(F.array_sort(F.collect_list("text")).alias("sample"))
    out = _join_per_group(counts, samples, by)
    return out.select(*by, _severity(F.col("count"), "error").alias("severity"), "count",
                      F.coalesce(F.col("sample"), F.array().cast("array<string>")).alias("sample"))


def negative_values(df: DataFrame, measures: Sequence[str] = ("total_qty", "total_cbm"),
                    by: Sequence[str] = ()) -> DataFrame:
    """Values below zero per measure column; absent columns, non-numbers, NULL and NaN never count."""
    present = [c for c in measures if c in df.columns]
    per_col = {c: F.count_if(F.coalesce(F.col(c).try_cast("double") < 0, F.lit(False))) for c in present}
    out = _group(df, by).agg(_map_of_positive(per_col).alias("details"),
                             sum((v for v in per_col.values()), F.lit(0)).cast("long").alias("count"))
    return out.select(*by, _severity(F.col("count"), "error").alias("severity"), "count", "details")


def _stored(df: DataFrame, step: str) -> DataFrame:
    return write_and_reload(df.sparkSession, df, run_folder(df.sparkSession, step))


def _target_values(df: DataFrame, target: str, by: Sequence[str]) -> DataFrame:
    """The numbers of ``target`` as ``v`` and their group's keys as one struct, so that NULL keys match too."""
    v = F.col(target).try_cast("double")
    return df.select(F.struct(*(by or [F.lit(0).alias("all")])).alias("keys"), F.when(~F.isnan(v), v).alias("v"))


def _fences(values: DataFrame, grouped: bool, approximate: bool, accuracy: int) -> DataFrame:
    aggs = [F.count("v").alias("n")]
    if approximate:
        aggs.append(F.percentile_approx("v", [0.25, 0.75], accuracy).alias("q"))
    stats = _group(values, ["keys"] if grouped else []).agg(*aggs)
    if not grouped:  # one row even for an empty table
        stats = stats.withColumn("keys", F.struct(F.lit(0).alias("all")))
    if not approximate:
        found = exact_quantiles(values, "v", [0.25, 0.75], ["keys"])
        stats = stats.join(found.select("keys", F.array("q0", "q1").alias("q")), "keys", "left")
    q1, q3 = F.col("q")[0], F.col("q")[1]
    usable = (F.col("n") > 0) & (q3 != q1)
    return stats.select("keys", "n", F.when(usable, q1 - 1.5 * (q3 - q1)).alias("lower"),
                        F.when(usable, q3 + 1.5 * (q3 - q1)).alias("upper"))


def quartile_fences(df: DataFrame, target: str, by: Sequence[str] = (), approximate: bool = False,
                    accuracy: int = 10_000) -> DataFrame:
    """Per group: value count and the interquartile fences (NULL when there are none).

    Exact quartiles interpolate linearly between ranks and never merge a group's
    distinct values in one task (see ``operators.quantiles``). ``approximate`` uses
    Greenwald-Khanna sketches, with a rank error of at most ``n / accuracy``.
    """
    fences = _fences(_target_values(df, target, by), bool(by), approximate, accuracy)
    return fences.select(*[F.col("keys")[k].alias(k) for k in by], "n", "lower", "upper")


def outliers(df: DataFrame, target: str = "total_qty", by: Sequence[str] = (),
             approximate: bool = False) -> DataFrame:
    """Target values strictly outside the interquartile fences of the whole dataset (or group).

    No values: warning with count 0. Equal quartiles: info with count 0. Absent
    target column: error with every row counted.

    The target's values are stored once, so that the passes for the quartiles and
    the count read one number a row instead of the whole input again.
    """
    if target not in df.columns:
        out = _group(df, by).agg(F.count(F.lit(1)).cast("long").alias("count"))
        return out.select(*by, F.lit("error").alias("severity"), "count",
                          F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
    values = _stored(_target_values(df, target, by), "outlier-values")
    fences = _stored(_fences(values, bool(by), approximate, 10_000), "outlier-fences")
    outside = (F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper"))
    counts = values.join(fences, "keys").where(outside).groupBy("keys").agg(F.count(F.lit(1)).alias("count"))
    out = fences.join(counts, "keys", "left").withColumn("count", F.coalesce("count", F.lit(0)).cast("long"))
    sev = F.when(F.col("n") == 0, "warning").otherwise(_severity(F.col("count"), "warning"))
    return out.select(*[F.col("keys")[k].alias(k) for k in by], sev.alias("severity"), "count", "lower", "upper")


def date_gaps(df: DataFrame, date_col: str, group_cols: Sequence[str] = ("category", "brand", "whseid"),
              by: Sequence[str] = ()) -> DataFrame:
    """Per group: expected Monday weeks missing between its first and last date.

    Expected dates are the Mondays from the first Monday on or after the group's
    earliest date up to its latest date. Only distinct dates of each group are
    looked at, so the work is bounded by the groups' date spans; no calendar of
    expected weeks is generated. Groups with fewer than 2 dates are skipped; a
    NULL key is a group of its own.
    """
    groups = [c for c in group_cols if c in df.columns]
    keys = [*by, *groups]
    dates = df.select(*keys, parsed_date(df, date_col).alias("d")).where(F.col("d").isNotNull()).distinct()
    monday = F.weekday("d") == 0
    bounds = dates.groupBy(*keys).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi"), F.count(F.lit(1)).alias("dates"),
        F.count_if(monday).alias("present"), F.min(F.when(monday, F.col("d"))).alias("first_present"))
    bounds = bounds.where(F.col("dates") >= 2).select(
        "*", F.next_day(F.date_sub("lo", 1), "Mon").alias("first_monday"),
        F.date_sub("hi", F.weekday("hi")).alias("last_monday"))
    # A gap after a present Monday starts the week after it; the earliest such start
    # (or the first expected Monday, when it is absent) is the first missing week.
    mondays = dates.where(monday).select(
        *keys, "d", F.lead("d").over(Window.partitionBy(*keys).orderBy("d")).alias("next_d"))
    gaps = mondays.where(F.col("next_d").isNull() | (F.datediff("next_d", "d") > 7)) \
        .groupBy(*keys).agg(F.min(F.date_add("d", 7)).alias("gap"))
    expected = F.when(F.col("first_monday") > F.col("hi"), F.lit(0)).otherwise(
        F.floor(F.datediff("last_monday", "first_monday") / 7) + 1)
    joined = _join_per_group(bounds, gaps, keys)
    missing = (expected - F.col("present")).cast("long")
    first_missing = (F.when(F.col("first_present").isNull() | (F.col("first_present") > F.col("first_monday")),
                            F.col("first_monday"))
                     .otherwise(F.col("gap")))
    out = joined.select(*keys, missing.alias("missing_periods"), first_missing.alias("first_missing_date"))
    return out.where(F.col("missing_periods") > 0)


def date_gaps_summary(df: DataFrame, date_col: str, group_cols: Sequence[str] = ("category", "brand", "whseid"),
                      by: Sequence[str] = ()) -> DataFrame:
    """Check row of the gap check: total missing weeks, warning when above 0 or when no date parses."""
    if date_col not in df.columns:
        out = _group(df, by).agg(F.count(F.lit(1)).cast("long").alias("count"))
        return out.select(*by, F.lit("error").alias("severity"), "count")
    gaps = date_gaps(df, date_col, group_cols, by)
    totals = _group(gaps, by).agg(F.sum("missing_periods").alias("missing"))
    parsable = _group(df, by).agg(F.count_if(parsed_date(df, date_col).isNotNull()).alias("parsable"))
    out = _join_per_group(parsable, totals, by)
    count = F.coalesce(F.col("missing"), F.lit(0)).cast("long")
    sev = F.when(F.col("parsable") == 0, "warning").otherwise(_severity(count, "warning"))
    return out.select(*by, sev.alias("severity"), count.alias("count"))


def flagged_features(features: Sequence[str] | None, target: str | None) -> list[str]:
    """Feature names that are, or contain, the current-period target (sorted, distinct)."""
    if not features or not target:
        return []
    t = target.lower()
    short = t[len("total_"):] if t.startswith("total_") else t
    out = set()
    for f in features:
        name = f.lower()
        if name == t or ((t in name or short in name) and not any(m in name for m in HISTORY_MARKERS)):
            out.add(f)
    return sorted(out)


def leakage_risk(df: DataFrame, date_col: str | None, split_date: str | None,
                 features: Sequence[str] | None = None, target: str | None = None,
                 by: Sequence[str] = ()) -> DataFrame:
    """Risks: the split leaves a side empty (1), features contain the target (2)."""
    flagged = flagged_features(features, target)
    flag_col = F.array(*[F.lit(f) for f in flagged]).cast("array<string>")
    if date_col and split_date and date_col in df.columns:
        d = parsed_date(df, date_col)
        split = F.to_date(F.lit(split_date))
        out = _group(df, by).agg(F.count_if(d < split).alias("before"), F.count_if(d >= split).alias("after"))
        empty = (F.col("before") == 0) | (F.col("after") == 0)
    else:
        out = _group(df, by).agg(F.count(F.lit(1)).alias("rows"))
        empty = F.lit(False)
    count = empty.cast("long") + F.lit(1 if flagged else 0).cast("long")
    return out.select(*by, _severity(count, "warning").alias("severity"), count.alias("count"),
                      empty.alias("empty_side"), flag_col.alias("flagged"))


def monday_check(df: DataFrame, week_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Parsable week dates that are not Mondays (error); an absent column is a warning."""
    if week_col not in df.columns:
        out = _group(df, by).agg(F.count(F.lit(1)).alias("rows"))
        return out.select(*by, F.lit("warning").alias("severity"), F.lit(0).cast("long").alias("count"))
    d = parsed_date(df, week_col)
    out = _group(df, by).agg(F.count_if(d.isNotNull() & (F.weekday(d) != 0)).cast("long").alias("count"))
    return out.select(*by, _severity(F.col("count"), "error").alias("severity"), "count")


def cell_checks(df: DataFrame, date_col: str, measures: Sequence[str], split_date: str | None,
                week_col: str | None, features: Sequence[str] | None, target: str | None,
                by: Sequence[str] = ()) -> DataFrame:
    """The cell-level checks of the suite from one fused aggregation.

    Missing values, unparsable dates, negatives, the split sides and non-Monday
    weeks are all counts over the same rows, so one pass computes them together;
    the result has one column per check holding ``struct(severity, count)``.
    """
    cols = [c for c in df.columns if c not in by]
    aggs = [sum((F.count_if(_missing(df, c)) for c in cols), F.lit(0)).cast("long").alias("missing")]
    has_date = date_col in df.columns
    if has_date:
        d = parsed_date(df, date_col)
        aggs.append(F.count_if(F.col(date_col).isNotNull() & d.isNull()).cast("long").alias("invalid"))
    else:
        aggs.append(F.count(F.lit(1)).cast("long").alias("invalid"))
    present = [c for c in measures if c in df.columns]
    aggs.append(sum((F.count_if(F.coalesce(F.col(c).try_cast("double") < 0, F.lit(False))) for c in present),
                    F.lit(0)).cast("long").alias("negative"))
    check_split = bool(split_date and has_date)
    if check_split:
        split = F.to_date(F.lit(split_date))
        aggs += [F.count_if(d < split).alias("before"), F.count_if(d >= split).alias("after")]
    if week_col and week_col in df.columns:
        w = parsed_date(df, week_col)
        aggs.append(F.count_if(w.isNotNull() & (F.weekday(w) != 0)).cast("long").alias("non_monday"))
    counts = _group(df, by).agg(*aggs)
    flagged = 1 if flagged_features(features, target) else 0
    empty = ((F.col("before") == 0) | (F.col("after") == 0)) if check_split else F.lit(False)
    risks = empty.cast("long") + F.lit(flagged).cast("long")

    def check(sev: Column, count: Column) -> Column:
        return F.struct(sev.alias("severity"), count.cast("long").alias("count"))

    out = [check(_severity(F.col("missing"), "warning"), F.col("missing")).alias("missing_values"),
           check(F.lit("error") if not has_date else _severity(F.col("invalid"), "error"), F.col("invalid"))
           .alias("invalid_dates"),
           check(_severity(F.col("negative"), "error"), F.col("negative")).alias("negative_values"),
           check(_severity(risks, "warning"), risks).alias("train_test_leakage_risk")]
    if week_col:
        if week_col in df.columns:
            out.append(check(_severity(F.col("non_monday"), "error"), F.col("non_monday")).alias("week_start_monday"))
        else:
            out.append(check(F.lit("warning"), F.lit(0)).alias("week_start_monday"))
    return counts.select(*by, *out)


def quality_suite(df: DataFrame, date_col: str = "week_start", target: str = "total_qty",
                  group_cols: Sequence[str] = ("category", "brand", "whseid"), split_date: str | None = None,
                  features: Sequence[str] | None = None, week_col: str | None = None,
                  measures: Sequence[str] = ("total_qty", "total_cbm"), by: Sequence[str] = ()) -> DataFrame:
    """The quality suite as ``(*by, position, check, severity, count)`` rows.

    Checks in order: missing_values, duplicated_rows, invalid_dates,
    negative_values, outliers, date_gaps, train_test_leakage_risk, then
    week_start_monday when a week column is configured. ``by`` runs the suite
    per group (for example per uploaded file) in the same jobs. The cell-level
    checks share one pass; duplicates, outliers and gaps need their own.
    """
    cells = cell_checks(df, date_col, measures, split_date, week_col, features, target, by)
    cell_names = ["missing_values", "invalid_dates", "negative_values", "train_test_leakage_risk"] + (
        ["week_start_monday"] if week_col else [])
    cell_rows = cells.select(*by, F.inline(F.array(*[
        F.struct(F.lit(SUITE_ORDER.index(n) + 1).alias("position"), F.lit(n).alias("check"),
                 F.col(f"{n}.severity").alias("severity"), F.col(f"{n}.count").alias("count"))
        for n in cell_names])))
    parts = [("duplicated_rows", duplicated_rows(df, by)), ("outliers", outliers(df, target, by)),
             ("date_gaps", date_gaps_summary(df, date_col, group_cols, by))]
    out = cell_rows
    for name, part in parts:
        out = out.unionByName(part.select(*by, F.lit(SUITE_ORDER.index(name) + 1).alias("position"),
                                          F.lit(name).alias("check"), "severity",
                                          F.col("count").cast("long").alias("count")))
    return out
