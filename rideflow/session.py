"""Spark session setup and configuration for the jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Required for correctness: dates are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so values set by the deployment take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE size the partitions of cached DataFrames, as it does for uncached results.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default INT96 encoding has no statistics, so timestamp filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The streams never drop late data, so their state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These can only be set before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Otherwise a stream would accumulate checkpoints from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One run generates several hundred classes, which the next batch can reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each expression's Python call site takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_PARTITIONS_PER_CLUSTER_CORE = 8


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a session. This is idempotent."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in (PREFERRED_SETTINGS | _sizing_settings(spark)).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def start_session(app_name: str = "rideflow") -> SparkSession:
    """Return a configured session. spark-submit supplies master, memory and storage credentials."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return configure(builder.getOrCreate())


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently, so a small write does not leave the cluster idle.

    All steps finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def _sizing_settings(spark: SparkSession) -> dict[str, str]:
    """Return shuffle partition settings for local or cluster mode, based on the core count."""
    cores = spark.sparkContext.defaultParallelism
    if is_single_machine(spark):
        return {_SHUFFLE_PARTITIONS: str(cores)}
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is not None:
        return {}
    # AQE can coalesce shuffle partitions later, but cannot split those of an aggregation.
    num_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS)), _PARTITIONS_PER_CLUSTER_CORE * cores
    )
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }
