"""Versions of the trained models, and which of them each target uses.

A registry is a folder: every training is kept under ``versions``, with its models, their
settings and features, test predictions and metrics; ``promotions`` names the version in
use per target. A promotion is published as a whole, so that a call that fails changes none.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipcast import TARGETS
from shipcast.operators import evaluation as E
from shipcast.operators.features import FeatureSpec
from shipcast.plans.features import SPLIT_DATE, holidays
from shipcast.plans.shipments import clean_lines, weekly_panel
from shipcast.session import input_folder, run_folder
from shipcast.sources.sinks import latest_published, publish_tables, write_and_reload
from shipcast.sources.tables import read_table

RESULT = ("target string, version string, train_rows bigint, test_rows bigint, model_wmape double, baseline_wmape double, "
          "promoted_wmape double, promoted boolean")


def promoted_versions(spark: SparkSession, registry: str) -> dict[str, str]:
    """The version in use per target; targets without one are absent."""
    published = latest_published(spark, f"{registry}/promotions")
    return {r.target: r.version for r in spark.read.parquet(f"{published}/promoted").collect()} if published else {}


def model_folders(registry: str, versions: dict[str, str]) -> dict[str, str]:
    return {target: f"{registry}/versions/{version}/models/{target}" for target, version in versions.items()}


def _wmape(rows: DataFrame, target: str, prediction: str) -> float | None:
    return E.holdout_metrics(rows, target, prediction).first().wmape


def _better(new: float | None, old: float | None) -> bool:
    return new is not None and old is not None and new < old


def model_registry(spark: SparkSession, data_dir: str) -> str:
    return input_folder(spark, "model_registry", data_dir)
