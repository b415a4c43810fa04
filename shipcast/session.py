"""Session defaults and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "shipcast",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators assume.

    Adaptive execution stays on so that small per-week and per-fold tables are
    broadcast only when their measured size allows it, and skewed shuffle
    partitions are split at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh folder of its own; on a
    cluster the setting is required, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="shipcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique output folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/shipcast-runs/{job}/{uuid.uuid4().hex}"


def input_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The folder under the shared folder where ``job`` keeps what it continues from for this input."""
    digest = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:32]
    return f"{shared_dir(spark)}/shipcast-inputs/{job}/{digest}"
