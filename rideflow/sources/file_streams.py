"""Structured Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rideflow.session import configure
from rideflow.sources.files import FileSystem

# By default, Spark skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

# Micro-batches are cached while being written, so split a backlog into batches that fit the cluster.
_BATCH_BYTES_PER_CORE = 2**28


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create an oldest-first reader that limits batches by file count if given, else by bytes."""
    reader = configure(spark).readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files at a path, which may be a single file."""
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or glob, so use a glob matching only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = create_file_stream_reader(spark, files_per_batch).schema(schema)
    return reader.parquet(path, pathGlobFilter="*.parquet")
