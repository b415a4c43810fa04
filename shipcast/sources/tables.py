"""Scans of the planning tables and of raw CSV exports.

Columnar tables are read with Parquet so that column pruning and filter pushdown
reach the scan. Raw CSV exports are read as text, one scan per distinct header,
and stacked by column name, because a multi-file CSV scan binds columns by
position and would silently swap reordered columns.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The planning tables, stored as ``<name>.parquet`` under one folder.
TABLES = ("shipment_lines", "weekly_uploads", "forecast_requests", "run_events", "holiday_calendar")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the planning table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_optional(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Typed read of a stored result; a missing table reads as an empty DataFrame."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


def _header_of(spark: SparkSession, path: str) -> tuple[str, ...]:
    """Header of one CSV file, read from its first line through the Hadoop file system.

    Only the first line is read, on the driver, so listing thousands of export
    files costs no Spark job per file.
    """
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    stream = hpath.getFileSystem(spark._jsc.hadoopConfiguration()).open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    if line is None:
        return ()
    return tuple(next(csv.reader(io.StringIO(line.lstrip("\ufeff")))))


def read_raw_csv(spark: SparkSession, paths: Iterable[str], null_tokens: Iterable[str] = ()) -> DataFrame:
    """Read raw CSV exports as text with their file name in ``source_file``.

    Files are grouped by header and each group is scanned with its own all-string
    schema, then the groups are stacked with ``unionByName`` so that the same
    column lands in the same place whatever its position in the file. Texts in
    ``null_tokens`` are read as NULL.
    """
    paths = list(paths)
    if not paths:
        raise FileNotFoundError("no CSV files to read")
    groups: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        groups.setdefault(_header_of(spark, path), []).append(path)
    frames = []
    for header, files in groups.items():
        schema = T.StructType([T.StructField(name, T.StringType()) for name in header])
        reader = spark.read.option("header", True).option("enforceSchema", False).schema(schema)
        df = reader.csv(files).withColumn("source_file", F.col("_metadata.file_name"))
        tokens = list(null_tokens)
        if tokens:
            df = df.select([F.when(F.col(c).isin(*tokens), None).otherwise(F.col(c)).alias(c)
                            if c != "source_file" else F.col(c) for c in df.columns])
        frames.append(df)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def list_csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Every ``*.csv`` file directly under ``folder``; an error when there is none."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    statuses = fs.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*.csv")) or []
    files = sorted(str(s.getPath().toString()) for s in statuses)
    if not files:
        raise FileNotFoundError(f"no CSV files found in {folder}")
    return files
