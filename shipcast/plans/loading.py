"""Clean lines and weekly panel that grow by whole export files, week by week.

A store under one folder keeps both tables in batches, and which files are in them.
A load cleans only files that are not loaded yet, merges them with the stored lines of
the weeks they touch, and writes those weeks as a new batch. An index names the batch
that holds each week; publishing a new index and file list is what makes a load count,
so a load that fails leaves the store as it was.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shipcast import SERIES_KEYS
from shipcast.functions.text import monday_on_or_before
from shipcast.operators import clean as C
from shipcast.operators import rollup as R
from shipcast.plans.shipments import CLEAN_LINES_SQL, raw_lines
from shipcast.session import run_folder
from shipcast.sources.sinks import latest_published, publish_tables, write_and_reload

INDEX = "week_start date, batch long"
CHANGES = ("week_start date, category string, brand string, whseid string, new_lines long, old_total_qty double, "
           "old_total_cbm double, total_qty double, total_cbm double")
TOTALS = ("total_qty", "total_cbm")


def loaded_files(spark: SparkSession, store: str) -> DataFrame:
    """``source_file`` of every file in the store."""
    version = latest_published(spark, f"{store}/versions")
    return spark.read.parquet(f"{version}/files") if version else spark.createDataFrame([], "source_file string")


def stored_table(spark: SparkSession, store: str, name: str, weeks: DataFrame | None = None) -> DataFrame | None:
    """The stored ``lines`` or ``panel``, or only those of ``weeks``; None before the first load.

    Both tables are partitioned by batch and week, so other weeks are not read.
    """
    version = latest_published(spark, f"{store}/versions")
    if not version:
        return None
    index = spark.read.schema(INDEX).parquet(f"{version}/{name}_index")
    if weeks is not None:
        index = index.join(weeks, "week_start", "left_semi")
    return spark.read.parquet(f"{store}/{name}").join(index, ["batch", "week_start"], "left_semi").drop("batch")


def _write_weeks(rows: DataFrame, folder: str, order: tuple[str, ...]) -> DataFrame:
    """Write rows by week; a week with very many rows is spread over several tasks."""
    rows.repartitionByRange("week_start", *order).write.partitionBy("week_start").parquet(folder)
    return rows.sparkSession.read.parquet(folder).withColumn("week_start", F.col("week_start").cast("date"))


def _moved(spark: SparkSession, version: str | None, name: str, written: DataFrame, batch: int) -> DataFrame:
    """The index of a table after the weeks of ``written`` moved to ``batch``."""
    moved = written.select("week_start").distinct().withColumn("batch", F.lit(batch).cast("long"))
    if not version:
        return moved
    return spark.read.schema(INDEX).parquet(f"{version}/{name}_index").join(moved, "week_start", "left_anti").unionByName(moved)


def load_files(spark: SparkSession, raw: DataFrame, store: str) -> DataFrame:
    """Add the raw lines of files that are not in the store yet; returns every weekly total this changed.

    One row per week and series with a new clean line: their number and the totals
    before and after. A line that a stored file holds too is not new; the stored one
    then names the smaller of both files. Lines without a file name are refused.
    """
    lines = C.normalize_headers(raw)
    C.require_columns(lines, (*C.RAW_COLUMNS, "source_file"), "raw shipment lines")
    files = write_and_reload(spark, lines.select("source_file").distinct().join(loaded_files(spark, store), "source_file", "left_anti"),
                             f"{store}/arrived/{time.time_ns()}")
    if lines.where(F.col("source_file").isNull()).limit(1).count():
        raise ValueError("raw shipment lines without a source file cannot be loaded")
    if not files.limit(1).count():
        return spark.createDataFrame([], CHANGES)
    version, batch = latest_published(spark, f"{store}/versions"), time.time_ns()
    folder = f"{store}/work/{batch}"
    week = monday_on_or_before(F.col("ship_date")).alias("week_start")
    merged = C.clean_lines(lines.join(files, "source_file", "left_semi")).select(week, "*", F.lit(False).alias("known"))
    if version:
        arrived = write_and_reload(spark, merged, f"{folder}/arrived")
        touched = write_and_reload(spark, arrived.select("week_start").distinct(), f"{folder}/weeks")
        merged = arrived.unionByName(stored_table(spark, store, "lines", touched).withColumn("known", F.lit(True)))
        merged = C.one_line_per_key(merged, C.numbered_files(merged), F.bool_or("known").alias("known"))
    seen = Observation("merged lines")
    merged = write_and_reload(spark, merged.observe(seen, *C.row_rule_columns()), f"{folder}/merged")
    broken = {rule: n for rule, n in seen.get.items() if n}
    if broken:
        raise ValueError(f"clean contract broken: {broken}")
    keys = ["week_start", *SERIES_KEYS]
    totals = write_and_reload(spark, R.weekly_panel(merged, "ship_date", F.count_if(~F.col("known")).alias("new_lines")), f"{folder}/totals")
    new = totals.where("new_lines > 0")
    # Weeks in which nothing is new keep the totals they have.
    changed = new.select("week_start").distinct()
    panel = write_and_reload(spark, totals.drop("new_lines").join(changed, "week_start", "left_semi"), f"{folder}/panel")
    before = stored_table(spark, store, "panel", changed) if version else panel.limit(0)
    changes = write_and_reload(spark, new.join(before.select(*keys, *[F.col(t).alias(f"old_{t}") for t in TOTALS]), keys, "left")
                               .select(*keys, "new_lines", *[f"old_{t}" for t in TOTALS], *TOTALS), f"{folder}/changes")
    if panel.limit(1).count():
        R.validate_weekly(panel)
        _write_weeks(panel, f"{store}/panel/batch={batch}", SERIES_KEYS)
    if merged.limit(1).count():
        _write_weeks(merged.drop("known"), f"{store}/lines/batch={batch}", ("ship_date", *SERIES_KEYS))
    publish_tables(spark, {"files": loaded_files(spark, store).unionByName(files),
                           "lines_index": _moved(spark, version, "lines", merged, batch),
                           "panel_index": _moved(spark, version, "panel", panel, batch)}, f"{store}/versions")
    return changes


def load_new_exports(spark: SparkSession, data_dir: str, new: str = "_2025.csv") -> DataFrame:
    """Store the export files but those ending in ``new``, then add these; returns the weekly totals they change."""
    store, lines = run_folder(spark, "load_new_exports"), raw_lines(spark, data_dir)
    load_files(spark, lines.where(~F.col("source_file").endswith(new)), store)
    return load_files(spark, lines.where(F.col("source_file").endswith(new)), store)


_FIRST = "(source_file) NOT LIKE '%\\_2025.csv' ESCAPE '\\'"
_SIX = "ship_date, category, brand, whseid, total_qty, total_cbm"
_KNOWN_SQL = CLEAN_LINES_SQL.replace("shipment_lines", f"(SELECT * FROM shipment_lines WHERE {_FIRST})")
_WEEKLY = "CAST(date_trunc('week', ship_date) AS DATE) AS week_start, category, brand, whseid"

LOAD_NEW_EXPORTS_SQL = f"""
WITH everything AS ({CLEAN_LINES_SQL}), known AS ({_KNOWN_SQL}),
fresh AS (SELECT {_SIX} FROM everything EXCEPT SELECT {_SIX} FROM known),
n AS (SELECT {_WEEKLY}, count(*) AS new_lines FROM fresh GROUP BY ALL),
o AS (SELECT {_WEEKLY}, sum(total_qty) AS old_total_qty, sum(total_cbm) AS old_total_cbm FROM known GROUP BY ALL),
a AS (SELECT {_WEEKLY}, sum(total_qty) AS total_qty, sum(total_cbm) AS total_cbm FROM everything GROUP BY ALL)
SELECT * FROM n JOIN a USING (week_start, category, brand, whseid) LEFT JOIN o USING (week_start, category, brand, whseid)"""
