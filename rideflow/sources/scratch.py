"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from rideflow.session import is_single_machine
from rideflow.sources.files import FileSystem, ManagedFolder


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single machine may go without it."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    if root is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="rideflow-")
    if current_checkpoint_dir is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a temporary folder on shared storage that is deleted when the application exits."""
    root = get_checkpoint_root(spark)
    fs = FileSystem(spark, root)
    folder = fs.new_folder(fs.absolute(root), "rideflow-")
    folder.discard_at_exit()
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame so that all downstream readers see the same rows."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_aggregate(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint the DataFrame and compute an aggregate over it in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(rows.observe(observation, agg_expr.alias("measure")))
    return checkpointed_df, observation.get["measure"]


def stored(rows: DataFrame) -> DataFrame:
    """Materialize to Parquet: like a checkpoint, but with compression and column pruning."""
    return _materialize_to_parquet(rows, create_scratch_folder(rows.sparkSession))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the DataFrame for reuse across writes. Lost blocks are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def staged(rows: DataFrame, partition_by: str) -> Iterator[DataFrame]:
    """Stage the DataFrame as partitioned Parquet so that each reader gets partition pruning."""
    folder = create_scratch_folder(rows.sparkSession)
    try:
        yield _materialize_to_parquet(rows, folder, partition_by)
    finally:
        folder.discard()


class IterationState:
    """The state of an iterative algorithm, materialized to Parquet between iterations.

    A checkpoint would also truncate the lineage, but it retains the plan's size estimate, which
    joins multiply on each iteration until planning stalls. A Parquet scan uses the actual size.
    """

    def __init__(self) -> None:
        self._folders: list[ManagedFolder] = []

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next state. The previous state stays readable; older ones are deleted."""
        self._folders.append(create_scratch_folder(rows.sparkSession))
        state_df = _materialize_to_parquet(rows, self._folders[-1])
        if len(self._folders) > 2:
            self._folders.pop(0).discard()
        return state_df

    def advance_and_measure(
        self, rows: DataFrame, agg_expr: Column
    ) -> tuple[DataFrame, Any]:
        """Materialize the next state and compute an aggregate over it in the same pass."""
        observation = Observation()
        state_df = self.advance(rows.observe(observation, agg_expr.alias("measure")))
        return state_df, observation.get["measure"]


def _materialize_to_parquet(
    rows: DataFrame, folder: ManagedFolder, *partition_by: str
) -> DataFrame:
    path = f"{folder.path}/rows"
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
