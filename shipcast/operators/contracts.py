"""Contracts of uploaded weekly files and of forecast-request batches, per file or batch.

Each contract is one grouped aggregation: every file or batch is checked in the
same job, and a file of any size is reduced map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipcast import SERIES_KEYS
from shipcast.functions.text import canonical_key, nan_to_null, parse_plain_date

# History rules in the order they are reported.
HISTORY_RULES = ("bad_week", "null_key", "null_measure", "negative_measure", "non_monday", "duplicate_key")


def _any(cols: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(c, F.lit(False))
    return out


def weekly_file_contract(uploads: DataFrame, by: str = "upload_id") -> DataFrame:
    """Weekly-contract violations per file, values taken as given."""
    week = parse_plain_date(F.col("week_start"))
    negative = _any([F.col("total_qty") < 0, F.col("total_cbm") < 0])
    null_key = _any([F.col(k).isNull() for k in SERIES_KEYS])
    distinct = F.count_distinct(F.struct("week_start", *SERIES_KEYS))
    out = uploads.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(week.isNull()).alias("bad_weeks"),
        F.count_if(week.isNotNull() & (F.weekday(week) != 0)).alias("non_mondays"),
        F.count_if(negative).alias("negatives"),
        F.count_if(null_key).alias("null_keys"),
        (F.count(F.lit(1)) - distinct).alias("duplicates"),
        F.datediff(F.max(week), F.min(week)).alias("span_days"))
    counts = ["bad_weeks", "non_mondays", "negatives", "null_keys", "duplicates"]
    valid = F.lit(True)
    for c in counts:
        valid = valid & (F.col(c) == 0)
    return out.select(by, *[F.col(c).cast("long").alias(c) for c in ["rows", *counts]],
                      F.col("span_days").cast("int").alias("span_days"), valid.alias("valid"))


def canonical_rows(df: DataFrame) -> DataFrame:
    """Keys canonicalised and the week parsed from ``YYYY-MM-DD`` (NULL otherwise)."""
    return df.select("*", parse_plain_date(F.col("week_start")).alias("week"),
                     *[canonical_key(F.col(k)).alias(f"key_{k}") for k in SERIES_KEYS])


def history_file_contract(uploads: DataFrame, by: str = "upload_id") -> DataFrame:
    """Whether each file is acceptable as scoring history, and the first rule it breaks."""
    rows = canonical_rows(uploads)
    keys = [F.col(f"key_{k}") for k in SERIES_KEYS]
    qty, cbm = nan_to_null(F.col("total_qty")), nan_to_null(F.col("total_cbm"))
    counts = rows.groupBy(by).agg(
        F.count_if(F.col("week").isNull()).alias("bad_week"),
        F.count_if(_any([k.isNull() for k in keys])).alias("null_key"),
        F.count_if(qty.isNull() | cbm.isNull()).alias("null_measure"),
        F.count_if(_any([qty < 0, cbm < 0])).alias("negative_measure"),
        F.count_if(F.col("week").isNotNull() & (F.weekday("week") != 0)).alias("non_monday"),
        (F.count(F.lit(1)) - F.count_distinct(F.struct(F.col("week"), *keys))).alias("duplicate_key"))
    first = F.lit(None).cast("string")
    for rule in reversed(HISTORY_RULES):
        first = F.when(F.col(rule) > 0, F.lit(rule)).otherwise(first)
    return counts.select(by, first.isNull().alias("accepted"), first.alias("first_failure"))


def request_batch_contract(requests: DataFrame, history: DataFrame, by: str = "batch_id") -> DataFrame:
    """Per batch: bad and non-Monday weeks, null keys, repeats and overlaps with the history."""
    rows = canonical_rows(requests)
    keys = [f"key_{k}" for k in SERIES_KEYS]
    null_key = _any([F.col(k).isNull() for k in keys])
    eligible = F.col("week").isNotNull() & ~null_key
    # Only history rows of requested weeks and series matter; the semi join's small
    # side (the distinct requested keys) is broadcast by adaptive execution.
    wanted = rows.select("week", *keys).distinct()
    hist = history.select(F.col("week_start").alias("week"), *[F.col(k).alias(f"key_{k}") for k in SERIES_KEYS]) \
        .join(wanted, ["week", *keys], "left_semi").withColumn("in_history", F.lit(True))
    tagged = rows.join(hist, ["week", *keys], "left")
    out = tagged.groupBy(by).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("week").isNull()).alias("bad_weeks"),
        F.count_if(F.col("week").isNotNull() & (F.weekday("week") != 0)).alias("non_mondays"),
        F.count_if(null_key).alias("null_keys"),
        (F.count_if(eligible) - F.count_distinct(F.when(eligible, F.struct("week", *keys)))).alias("repeats"),
        F.count_if(F.coalesce(F.col("in_history"), F.lit(False))).alias("overlaps"))
    counts = ["bad_weeks", "non_mondays", "null_keys", "repeats", "overlaps"]
    valid = F.lit(True)
    for c in counts:
        valid = valid & (F.col(c) == 0)
    return out.select(by, *[F.col(c).cast("long").alias(c) for c in ["requests", *counts]], valid.alias("valid"))


def validate_history(history: DataFrame) -> DataFrame:
    """A weekly table accepted as scoring history, typed strictly with canonical keys.

    Raises ``ValueError`` naming the first broken rule (empty table, then the
    rules of ``history_file_contract``). Returns ``week_start`` as a date,
    canonical keys and both measures as doubles.
    """
    checked = history_file_contract(history.withColumn("_table", F.lit(0)), by="_table").first()
    if checked is None:
        raise ValueError("scoring history is empty")
    if not checked.accepted:
        raise ValueError(f"scoring history rejected: {checked.first_failure}")
    rows = canonical_rows(history)
    return rows.select(F.col("week").alias("week_start"), *[F.col(f"key_{k}").alias(k) for k in SERIES_KEYS],
                       F.col("total_qty").cast("double").alias("total_qty"),
                       F.col("total_cbm").cast("double").alias("total_cbm"))


def validate_request_batch(requests: DataFrame, history: DataFrame) -> None:
    """Raise ``ValueError`` when a request batch breaks its contract (empty, bad weeks, repeats, overlaps)."""
    r = request_batch_contract(requests.withColumn("_batch", F.lit(0)), history, by="_batch").first()
    if r is None:
        raise ValueError("request batch is empty")
    problems = {c: r[c] for c in ("bad_weeks", "non_mondays", "null_keys", "repeats", "overlaps") if r[c]}
    if problems:
        raise ValueError(f"request batch rejected: {problems}")
