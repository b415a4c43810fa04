"""Run states maintained from a stream of run events.

The per-run partial state (first event, first running event, finishing event,
each with its ``(event_time, event_id)`` key) is a streaming aggregation; repeated
events change nothing and late ones take their place by event time. Each
micro-batch emits the partials of the runs it touched, and the current state of
a run is its partial from the newest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shipcast.operators.runs import run_partials, states_from_partials
from shipcast.streaming.updates import arriving_files, batch_writer, current_rows, use_rocksdb


def run_state_stream(events: DataFrame) -> DataFrame:
    """Streaming per-run partial states (update mode)."""
    return run_partials(events)


def run_run_states(spark: SparkSession, source_dir: str, out_dir: str, schema, file_glob: str = "*.parquet",
                   files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over every event file available now and return the current run states."""
    use_rocksdb(spark)
    events = arriving_files(spark, source_dir, schema, file_glob, files_per_trigger)
    query = (run_state_stream(events).writeStream.outputMode("update")
             .foreachBatch(batch_writer(f"{out_dir}/updates"))
             .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return states_from_partials(current_rows(spark, f"{out_dir}/updates", ["run_id"]))
