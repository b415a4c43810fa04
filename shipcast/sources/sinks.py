"""Table and JSON sinks for stage tables, models' outputs and reports."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` to ``path`` (overwriting) and return the path."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Materialise ``df`` as Parquet at ``path`` and read it back.

    This cuts the lineage of long plans: a lost executor re-reads the stored
    files instead of recomputing everything upstream.
    """
    write_table(df, path, partition_by=partition_by)
    return spark.read.parquet(path)


def write_json_document(df: DataFrame, path: str) -> str:
    """Write a (typically one-row) DataFrame as JSON lines."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def write_json_list(df: DataFrame, path: str) -> str:
    """Write the few rows of a summary table as one JSON document, a list of objects."""
    df.select(F.to_json(F.collect_list(F.struct("*")))).coalesce(1).write.mode("overwrite").text(path)
    return path


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> str:
    """Write several tables as one new version under ``root`` and return its folder.

    A version counts from the moment its list of tables is written, after all of them,
    so that readers of the latest one never see half of it.
    """
    version = f"{root}/v={time.time_ns()}"
    for name, table in tables.items():
        write_table(table, f"{version}/{name}")
    spark.createDataFrame([(name,) for name in tables], "name string").coalesce(1).write.text(f"{version}/published")
    return version


def latest_published(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest version under ``root`` that is complete, if there is one."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/v=*/published/_SUCCESS")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    versions = [s.getPath().getParent().getParent().toString() for s in found]
    return max(versions, key=lambda v: int(v.rsplit("v=", 1)[1])) if versions else None


# Stage tables written in this application, by (application, name, input version).
_STAGES: dict[tuple, str] = {}


def input_version(spark: SparkSession, path: str) -> tuple:
    """Size and modification time of a file or folder, to tell a changed input from a reused one."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(jvm_path)
    return (path, summary.getLength(), summary.getFileCount(), fs.getFileStatus(jvm_path).getModificationTime())


def staged(spark: SparkSession, name: str, inputs: tuple, build) -> DataFrame:
    """A stage table stored once per application and input version, then reused.

    The first call writes ``build()`` under the shared folder; later calls with
    the same inputs read the stored table instead of recomputing it. Reading a
    stored table also cuts the lineage, so a lost executor re-reads files rather
    than recomputing the cleaning and roll-up.
    """
    from shipcast.session import shared_dir
    key = (spark.sparkContext.applicationId, name, inputs)
    path = _STAGES.get(key)
    if path is None:
        import uuid
        path = f"{shared_dir(spark)}/shipcast-stages/{name}/{uuid.uuid4().hex}"
        write_table(build(), path)
        _STAGES[key] = path
    return spark.read.parquet(path)


def register_stage(spark: SparkSession, name: str, inputs: tuple, path: str) -> None:
    """Record a table a job has just stored as the stage for ``inputs``, so later queries reuse it."""
    _STAGES[(spark.sparkContext.applicationId, name, inputs)] = path
