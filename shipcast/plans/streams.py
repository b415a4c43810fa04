"""Streaming versions of the weekly roll-up and the run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipcast.session import input_folder
from shipcast.sources.tables import read_table
from shipcast.streaming.runs import run_run_states
from shipcast.streaming.weekly import run_weekly_rollup


def _files_of(data_dir: str, table: str) -> str:
    """Path pattern that a stream can read a table by, be it one file or a folder of part files."""
    return f"{data_dir.rstrip('/')}/{table}.parque[t]"


def stream_weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly panel kept current by a stream over the raw shipment lines."""
    return run_weekly_rollup(spark, _files_of(data_dir, "shipment_lines"),
                             input_folder(spark, "stream_weekly_rollup", data_dir))


def stream_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run states kept current by a stream over the run event log."""
    schema = read_table(spark, data_dir, "run_events").schema
    return run_run_states(spark, _files_of(data_dir, "run_events"), input_folder(spark, "stream_run_state", data_dir),
                          schema)
