"""Publish files exactly once to directories that other applications read directly."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrameWriter, SparkSession

from rideflow.session import run_concurrently
from rideflow.sources.files import FileSystem
from rideflow.sources.journal import Batch


def write_and_publish_files(
    spark: SparkSession,
    writer: DataFrameWriter,
    target_dir: str,
    make_file_name: Callable[[], str],
    batch: Batch | None = None,
) -> None:
    """Stage a write partitioned by one column, then move its files into ``target_dir``.

    Spark does not support custom output file names, so each file is renamed using
    ``make_file_name``. Empty input produces no files. Streaming callers pass ``batch``: a commit
    marker then records the completed write, so a retry only moves the remaining staged files.
    """
    fs = FileSystem(spark, target_dir)
    parent, _, name = target_dir.rpartition("/")
    staging_root = f"{parent}/_staging/{name}"

    def move_files(staged_path: str) -> None:
        moves = []
        for partition in fs.names(staged_path) if fs.exists(staged_path) else ():
            fs.make_folder(target_dir)
            for part_file in fs.names(f"{staged_path}/{partition}"):
                target_path = f"{target_dir}/{make_file_name()}"
                moves.append(
                    partial(
                        fs.move, f"{staged_path}/{partition}/{part_file}", target_path
                    )
                )
        run_concurrently(spark, moves)

    commit_marker = f"{staging_root}/{batch.writer}-{batch.number}" if batch else None
    if commit_marker and fs.exists(commit_marker):
        move_files(f"{staging_root}/{fs.read_text(commit_marker)}")
        return
    with fs.new_folder(staging_root, "write-") as staging_dir:
        writer.save(staging_dir.path)
    if commit_marker:
        fs.create_text(commit_marker, staging_dir.name)
    move_files(staging_dir.path)
    staging_dir.discard()
