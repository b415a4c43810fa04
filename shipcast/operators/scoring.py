"""Batch scoring: validate forecast requests and build their features from the history.

Each batch is scored alone. Its accepted requests join the history of their
series as rows whose target is unknown, and the history features are computed
by the same window expressions as in training, over windows partitioned by batch
and series. A feature that would read an unknown target is NULL, so "reads
another request" and "not enough history" both show up as a missing feature.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipcast import SERIES_KEYS
from shipcast.functions.text import canonical_key, parse_plain_date
from shipcast.operators.calendar import add_calendar_features, add_holiday_features
from shipcast.operators.features import FeatureSpec, add_history_features

KEYS = list(SERIES_KEYS)


def validate_requests(requests: DataFrame, history: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Requests with canonical keys, a parsed week and ``reason`` (NULL when accepted).

    Reasons, first match wins: bad_week, not_monday, null_key, repeated_in_batch, in_history.
    """
    rows = requests.select("request_id", batch_col, parse_plain_date(F.col("week_start")).alias("week_start"),
                           *[canonical_key(F.col(k)).alias(k) for k in KEYS])
    null_key = F.lit(False)
    for k in KEYS:
        null_key = null_key | F.col(k).isNull()
    # Copies of one request are counted by an aggregation (pre-aggregated map-side)
    # and joined back, so a request repeated millions of times never lands in one task.
    key = [batch_col, "week_start", *KEYS]
    copies = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"))
    # The history is first cut down to the requested weeks and series (a semi join
    # whose small side adaptive execution broadcasts), so the large panel is not shuffled.
    wanted = rows.select("week_start", *KEYS).distinct()
    hist = history.select("week_start", *KEYS).join(wanted, ["week_start", *KEYS], "left_semi") \
        .withColumn("_in_history", F.lit(True))
    tagged = rows.join(copies, key, "left").join(hist, ["week_start", *KEYS], "left")
    repeats = F.coalesce(F.col("_copies"), F.lit(1))
    reason = (F.when(F.col("week_start").isNull(), "bad_week")
              .when(F.weekday("week_start") != 0, "not_monday")
              .when(null_key, "null_key")
              .when(repeats > 1, "repeated_in_batch")
              .when(F.coalesce(F.col("_in_history"), F.lit(False)), "in_history"))
    return tagged.select("request_id", batch_col, "week_start", *KEYS, reason.alias("reason"))


def request_features(accepted: DataFrame, history: DataFrame, calendar: DataFrame, spec: FeatureSpec,
                     batch_col: str = "batch_id") -> DataFrame:
    """Model features of every accepted request, computed per batch over its series' history.

    Each (batch, series) pair that is requested joins only the history its features
    can read: the ``warm_up_rows`` weeks before its first request, and what lies
    between its requests. Whatever the length of a series, a batch copies no more of it.
    """
    pairs = accepted.groupBy(batch_col, *KEYS).agg(F.min("week_start").alias("_first"), F.max("week_start").alias("_last"))
    past = history.select("week_start", *KEYS, spec.target, F.lead("week_start", spec.warm_up_rows).over(
        Window.partitionBy(*KEYS).orderBy("week_start")).alias("_beyond"))
    in_reach = (F.col("week_start") < F.col("_last")) & (F.col("_beyond").isNull() | (F.col("_beyond") >= F.col("_first")))
    past = past.join(pairs, KEYS).where(in_reach).select(
        batch_col, "week_start", *KEYS, F.col(spec.target), F.lit(None).cast("long").alias("request_id"))
    asked = accepted.select(batch_col, "week_start", *KEYS, F.lit(None).cast("double").alias(spec.target),
                            "request_id")
    rows = past.unionByName(asked)
    batch_spec = replace(spec, keys=(batch_col, *spec.keys))
    feats = add_history_features(rows, batch_spec).where(F.col("request_id").isNotNull())
    feats = add_holiday_features(add_calendar_features(feats, spec.date_col), calendar, spec.date_col)
    return feats.select("request_id", batch_col, spec.date_col, *spec.keys,
                        *[c for c in spec.feature_columns if c not in spec.keys])


def complete_features(features: DataFrame, spec: FeatureSpec) -> F.Column:
    ok = F.lit(True)
    for c in spec.feature_columns:
        ok = ok & F.col(c).isNotNull()
    return ok
