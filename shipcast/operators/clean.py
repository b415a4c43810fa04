"""Cleaning of raw shipment lines: header normalisation, lenient typing, key
canonicalisation, incomplete and negative line removal, and de-duplication on
the business key.

Raw lines arrive as text from yearly exports. Cleaning is one lazy plan; the only
shuffle of the lines is the de-duplication, by ship date and series, so that a series
holding a large share of all lines is still spread over many tasks.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipcast.functions.text import canonical_key, parse_measure, parse_ship_date

log = logging.getLogger(__name__)

# Column names of the raw export after header normalisation.
RAW_COLUMNS = ("actual_ship_date", "category", "whseid", "brand", "total_qty", "total_cbm")
KEY_COLUMNS = ("category", "whseid", "brand")
MEASURES = ("total_qty", "total_cbm")
# The business key: two lines equal on all six values are one shipment.
BUSINESS_KEY = ("ship_date", "category", "whseid", "brand", "total_qty", "total_cbm")
CLEAN_COLUMNS = BUSINESS_KEY + ("source_file",)
# Raw headers spelled differently in some exports, after normalisation.
HEADER_ALIASES = {"actualshipdate": "actual_ship_date"}


def normalize_header(name: str) -> str:
    """Strip, lower-case and replace runs of spaces with ``_``."""
    return re.sub(r"\s+", "_", name.strip().lower())


def normalize_headers(df: DataFrame) -> DataFrame:
    """Normalise every header; ``ACTUALSHIPDATE`` becomes ``actual_ship_date``."""
    names = [normalize_header(c) for c in df.columns]
    return df.toDF(*[HEADER_ALIASES.get(n, n) for n in names])


def missing_columns(df: DataFrame, required: tuple[str, ...]) -> list[str]:
    """Required columns absent from ``df``, in the order given."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: tuple[str, ...], what: str = "input") -> None:
    """Raise ``ValueError`` naming every absent required column."""
    absent = missing_columns(df, required)
    if absent:
        raise ValueError(f"{what} is missing required columns: {', '.join(absent)}")


def type_lines(raw: DataFrame) -> DataFrame:
    """Typed lines: headers normalised, date and measures parsed, keys canonical.

    No line is dropped; values that do not parse are NULL. Extra columns pass
    through under their normalised names.
    """
    df = normalize_headers(raw)
    require_columns(df, RAW_COLUMNS, "raw shipment lines")
    out = []
    for c in df.columns:
        if c == "actual_ship_date":
            out.append(parse_ship_date(F.col(c)).alias("ship_date"))
        elif c in KEY_COLUMNS:
            out.append(canonical_key(F.col(c)).alias(c))
        elif c in MEASURES:
            out.append(parse_measure(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return df.select(out)


def complete_line() -> F.Column:
    """True when none of the six business values is missing."""
    cond = F.lit(True)
    for c in BUSINESS_KEY:
        cond = cond & F.col(c).isNotNull()
    return cond


def non_negative_line() -> F.Column:
    """True when both measures are at least zero."""
    return (F.col("total_qty") >= 0) & (F.col("total_cbm") >= 0)


def clean_lines(raw: DataFrame) -> DataFrame:
    """Clean shipment lines from raw export lines (lazy); see ``clean_typed_lines``."""
    return clean_typed_lines(type_lines(raw))


def with_source_file(lines: DataFrame) -> DataFrame:
    """``lines`` with a ``source_file``, NULL where they came without one."""
    return lines if "source_file" in lines.columns else lines.withColumn("source_file", F.lit(None).cast("string"))


def numbered_files(lines: DataFrame) -> DataFrame:
    """``source_file, file``: the names of the export files and their places in alphabetical order."""
    names = lines.select("source_file").where(F.col("source_file").isNotNull()).distinct()
    return names.select("source_file", F.row_number().over(Window.orderBy("source_file")).alias("file"))


def gathered(lines: DataFrame) -> DataFrame:
    """``lines`` with equal business keys in the same task.

    Few lines repeat. Grouping them before the shuffle as well would hold, and spill,
    nearly every line of an input split for little gain.
    """
    return lines.repartition("ship_date", *KEY_COLUMNS)


def one_line_per_key(lines: DataFrame, files: DataFrame, *others: F.Column) -> DataFrame:
    """One row per business key with the smallest ``source_file`` and the aggregates ``others``.

    Files are compared by their number in ``files``: grouping with the smallest of
    texts would sort all lines, with the smallest number it hashes them.
    """
    files = F.broadcast(files)
    groups = (gathered(lines.join(files, "source_file", "left").drop("source_file"))
              .groupBy(*[c for c in lines.columns if c == "week_start"], *BUSINESS_KEY).agg(F.min("file").alias("file"), *others))
    return groups.join(files, "file", "left").drop("file")


def clean_typed_lines(typed: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Clean shipment lines from typed lines (lazy).

    Drops lines missing any business value and lines with a negative measure, and
    collapses repeats of the business key: one row per key, ``source_file`` the
    smallest file name that gave it, so the survivor does not depend on row order.
    ``files`` are the ``numbered_files`` of the lines, found from ``typed`` unless given.
    """
    typed = with_source_file(typed)
    # Usability depends on the business key alone, so it is carried through the
    # de-duplication and filtered after it. Filtering first would let the
    # optimizer inline the parsing expressions into the filter and parse every
    # line twice.
    rows = typed.select(*CLEAN_COLUMNS, (complete_line() & non_negative_line()).alias("usable"))
    groups = one_line_per_key(rows, files or numbered_files(typed), F.bool_and("usable").alias("usable"))
    return groups.where(F.col("usable")).select(*CLEAN_COLUMNS)


def bad_ship_date_count(raw: DataFrame) -> int:
    """Lines whose ship date is NULL or does not parse (reads one column)."""
    df = normalize_headers(raw)
    return df.select(F.count_if(parse_ship_date(F.col("actual_ship_date")).isNull())).first()[0]


def raw_contract(raw: DataFrame) -> DataFrame:
    """Raw contract as ``(rule, violations, severity)`` rows.

    ``absent_headers`` counts required columns without an exact match (error);
    ``bad_ship_dates`` counts NULL or unparsable ship dates (warning).
    """
    df = normalize_headers(raw)
    absent = len(missing_columns(raw, RAW_COLUMNS))
    if "actual_ship_date" in df.columns:
        bad = F.count_if(parse_ship_date(F.col("actual_ship_date")).isNull())
    else:
        bad = F.count(F.lit(1))
    counts = df.agg(F.lit(absent).cast("long").alias("absent_headers"), bad.cast("long").alias("bad_ship_dates"))
    rows = counts.select(F.inline(F.array(
        F.struct(F.lit("absent_headers").alias("rule"), F.col("absent_headers").alias("violations"),
                 F.lit("error").alias("bad_severity")),
        F.struct(F.lit("bad_ship_dates").alias("rule"), F.col("bad_ship_dates").alias("violations"),
                 F.lit("warning").alias("bad_severity")))))
    return rows.select("rule", "violations",
                       F.when(F.col("violations") > 0, F.col("bad_severity")).otherwise("info").alias("severity"))


def validate_raw(raw: DataFrame) -> int:
    """Fail naming every absent raw column; log and return the bad ship-date count."""
    df = normalize_headers(raw)
    require_columns(df, RAW_COLUMNS, "raw shipment lines")
    bad = bad_ship_date_count(df)
    if bad:
        log.warning("%d raw lines have a missing or unparsable ship date", bad)
    return bad


def clean_contract(typed: DataFrame) -> DataFrame:
    """Clean-table rule violations as ``(position, rule, violations)`` rows.

    Works on typed lines before any drop as well as on a clean table:
    null_values, nan_keys (a key equal to NAN or empty), negative_values and
    duplicate_keys (rows minus distinct business keys, NULLs comparing equal).
    """
    keys = [F.col(c) for c in KEY_COLUMNS]
    null_any = F.col("ship_date").isNull()
    for k in keys:
        null_any = null_any | k.isNull()
    nan_any = F.lit(False)
    for k in keys:
        nan_any = nan_any | (F.upper(k) == "NAN") | (k == "")
    negative = (F.col("total_qty") < 0) | (F.col("total_cbm") < 0)
    # The rules look at the business key alone, so they are judged once per key.
    keys_found = gathered(typed.select(*BUSINESS_KEY)).groupBy(*BUSINESS_KEY).agg(F.count(F.lit(1)).alias("n"))

    def lines_where(broken: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(broken, F.col("n"))), F.lit(0))

    counts = keys_found.agg(
        lines_where(null_any).alias("null_values"), lines_where(nan_any).alias("nan_keys"),
        lines_where(negative).alias("negative_values"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_keys"))
    rules = ("null_values", "nan_keys", "negative_values", "duplicate_keys")
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(r).alias("rule"), F.col(r).cast("long").alias("violations"))
        for i, r in enumerate(rules)])))


def row_rule_columns() -> list[F.Column]:
    """Per-row clean-table rules as counting aggregates (for ``observe`` while writing)."""
    keys = [F.col(c) for c in KEY_COLUMNS]
    null_any = F.col("ship_date").isNull()
    nan_any = F.lit(False)
    for k in keys:
        null_any = null_any | k.isNull()
        nan_any = nan_any | (F.upper(k) == "NAN") | (k == "")
    negative = (F.col("total_qty") < 0) | (F.col("total_cbm") < 0)
    return [F.count_if(null_any).alias("null_values"),
            F.count_if(F.coalesce(nan_any, F.lit(False))).alias("nan_keys"),
            F.count_if(F.coalesce(negative, F.lit(False))).alias("negative_values")]


def validate_clean(clean: DataFrame) -> None:
    """Raise ``ValueError`` on the first broken clean-table rule."""
    for row in clean_contract(clean).orderBy("position").collect():
        if row.violations:
            raise ValueError(f"clean contract broken: {row.rule} ({row.violations} lines)")


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Lines removed by each cleaning step, and the lines kept.

    Every line is counted at the first step that removes it:
    missing_date_or_measure, missing_key, negative_measure, duplicate (surviving
    lines minus distinct business keys), kept. The five counts add up to the raw
    line count.
    """
    typed = type_lines(raw)
    date_or_measure_ok = F.col("ship_date").isNotNull() & F.col("total_qty").isNotNull() & \
        F.col("total_cbm").isNotNull()
    keys_ok = F.col("category").isNotNull() & F.col("whseid").isNotNull() & F.col("brand").isNotNull()
    step = (F.when(~date_or_measure_ok, "missing_date_or_measure")
            .when(~keys_ok, "missing_key")
            .when(~non_negative_line(), "negative_measure")
            .otherwise("survivor"))
    # One pass: group lines by (step, business key); survivor groups give both the
    # surviving lines and the distinct keys.
    groups = gathered(typed.select(*BUSINESS_KEY)).groupBy(step.alias("step"), *BUSINESS_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_step = groups.groupBy("step").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("keys"))
    totals = per_step.agg(
        *[F.coalesce(F.sum(F.when(F.col("step") == s, F.col("lines"))), F.lit(0)).alias(s)
          for s in ("missing_date_or_measure", "missing_key", "negative_measure")],
        F.coalesce(F.sum(F.when(F.col("step") == "survivor", F.col("lines") - F.col("keys"))), F.lit(0))
        .alias("duplicate"),
        F.coalesce(F.sum(F.when(F.col("step") == "survivor", F.col("keys"))), F.lit(0)).alias("kept"))
    names = ("missing_date_or_measure", "missing_key", "negative_measure", "duplicate", "kept")
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("step"), F.col(n).cast("long").alias("rows"))
        for i, n in enumerate(names)])))


def lines_by_source_file(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Raw lines per source file, and clean rows each file supplied first."""
    raw_counts = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_lines"))
    clean_counts = clean.groupBy("source_file").agg(F.count(F.lit(1)).alias("clean_rows"))
    return (raw_counts.join(clean_counts, "source_file", "left")
            .select("source_file", "raw_lines",
                    F.coalesce(F.col("clean_rows"), F.lit(0)).cast("long").alias("clean_rows")))
