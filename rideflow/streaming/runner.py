"""Run a stream through a micro-batch writer until its backlog is processed or it is stopped."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rideflow.sources.files import FileSystem
from rideflow.sources.journal import Batch
from rideflow.sources.lake import Lake
from rideflow.sources.scratch import cached

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


@dataclass(frozen=True)
class Continuously:
    """Trigger a micro-batch at a fixed interval until ``stop`` is set."""

    interval_seconds: float = 60
    stop: threading.Event = field(default_factory=threading.Event)


def run_stream(
    lake: Lake,
    job_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Batch], None],
    schedule: Continuously | None = None,
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` on each micro-batch; without a schedule, drain the source and return.

    On restart, Spark replays the unfinished batch. ``write_batch`` passes the ``Batch`` to its
    output tables and directories, which use it to write idempotently. A scheduled stream drains
    its source once more on shutdown, so no available data is left unprocessed.
    """
    checkpoint_dir = lake.progress_folder(job_name)
    fs = FileSystem(lake.spark, checkpoint_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, so the writer ID includes its query ID.
        query_id = json.loads(fs.read_text(f"{checkpoint_dir}/metadata"))["id"]
        # Caching evaluates every partition once, which commits state even for a replayed batch.
        with _inherit_aqe_setting(lake.spark, batch_df.sparkSession), cached(batch_df):
            write_batch(batch_df, Batch(f"{job_name}-{query_id}", batch_id))

    def start_query(**trigger: str | bool) -> StreamingQuery:
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )

    if schedule:
        query = start_query(processingTime=f"{schedule.interval_seconds} seconds")
        try:
            while not schedule.stop.is_set() and not query.awaitTermination(1):
                continue
        finally:
            query.stop()
    start_query(availableNow=True).awaitTermination()


@contextmanager
def _inherit_aqe_setting(
    spark: SparkSession, stream_session: SparkSession
) -> Iterator[None]:
    """Apply the main session's AQE setting so batch writes can handle skew and size their files.

    Spark disables adaptive query execution in a stateful stream's session to keep the state
    partitioning stable. The batch's own plan is already fixed, so AQE can be enabled temporarily.
    """
    original_value = stream_session.conf.get(_AQE_ENABLED_KEY)
    stream_session.conf.set(_AQE_ENABLED_KEY, spark.conf.get(_AQE_ENABLED_KEY))
    try:
        yield
    finally:
        stream_session.conf.set(_AQE_ENABLED_KEY, original_value)
