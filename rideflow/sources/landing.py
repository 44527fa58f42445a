"""The landing store: batch files organized into one folder per processing state."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from rideflow.operators.joins import KeySet
from rideflow.session import run_concurrently
from rideflow.sources.files import FileSystem
from rideflow.sources.landed_files import (
    BATCH_SUFFIX,
    list_batch_files,
    list_file_keys,
    list_files,
    load_binary_files,
    read_batch_files,
)

PENDING, PROCESSING, PROCESSED, FAILED = STATES = (
    "pending",
    "processing",
    "processed",
    "failed",
)


def is_batch_file() -> Column:
    return col("source_file").endswith(BATCH_SUFFIX)


def landed_date() -> Column:
    """Parse the date, if any, from a name like events_20250324T053243252250_60534641.parquet."""
    digits = regexp_extract("source_file", r"^events_(?!0000)(\d{8})", 1)
    return regexp_replace(digits, "(....)(..)(..)", "$1-$2-$3").try_cast("date")


def with_folder_and_file_name(objects_df: DataFrame) -> DataFrame:
    """Split ``object_key``: ``folder`` before the first slash, ``source_file`` after the last."""
    key = col("object_key")
    return objects_df.withColumns(
        {
            "folder": when(key.contains("/"), substring_index(key, "/", 1)),
            "source_file": substring_index(key, "/", -1),
        }
    )


class LandingStore(Protocol):
    # Maximum number of files to read or move per call, or None for no limit.
    files_at_once: int | None

    def objects(self, states: Sequence[str] = STATES) -> DataFrame:
        """List the ``object_key`` of every object in the given state folders. May include others."""

    def rows(self, files_df: DataFrame) -> DataFrame:
        """Read the rows of the files named in ``source_file``, skipping unreadable files."""

    def put_away(self, files_df: DataFrame) -> None:
        """Move each ``object_key`` to the folder for its ``status``, if the store supports moves."""


@dataclass(frozen=True)
class LandingTables:
    """A landing store backed by two tables: an object inventory and the rows of all its files."""

    inventory: DataFrame
    content: DataFrame
    files_at_once: int | None = None

    def objects(self, states: Sequence[str] = STATES) -> DataFrame:
        return self.inventory

    def rows(self, files_df: DataFrame) -> DataFrame:
        return KeySet(files_df, "source_file").keep(self.content)

    def put_away(self, files_df: DataFrame) -> None:
        """Do nothing. The tables are read-only, so only the ledger records each file's status."""


@dataclass(frozen=True)
class LandingFolder:
    """A landing store backed by a file system.

    Finished files are moved out of the pending folder, so a run lists only unprocessed files. Spark
    plans a scan from an in-memory list of paths, so a large backlog is read in chunks. If the store
    is too large to list, pass the storage provider's ``inventory``; files are then left at the
    locations it records.
    """

    spark: SparkSession
    root: str
    files_at_once: int = 50_000
    inventory: DataFrame | None = None

    def objects(self, states: Sequence[str] = STATES) -> DataFrame:
        if self.inventory is not None:
            return self.inventory
        listings = (
            (state, list_file_keys(self.spark, f"{self.root}/{state}"))
            for state in states
        )
        object_keys = pa.array(
            [f"{state}/{key}" for state, keys in listings for key in keys], pa.string()
        )
        return self.spark.createDataFrame(pa.table({"object_key": object_keys}))

    def described_objects(self) -> DataFrame:
        """List objects with their ``size_bytes`` and ``last_modified`` (null for empty files)."""
        root = FileSystem(self.spark, self.root).absolute(self.root)
        metadata_df = list_files(self.spark, self.root).select(
            substr("path", lit(len(f"{root}/") + 1)).alias("object_key"),
            col("length").alias("size_bytes"),
            col("modificationTime").alias("last_modified"),
        )
        return (
            self.objects()
            .select("object_key")
            .join(metadata_df, "object_key", "left")
            .fillna(0)
        )

    def rows(self, files_df: DataFrame) -> DataFrame:
        file_rows = files_df.select("object_key").collect()
        paths = [f"{self.root}/{key}" for (key,) in file_rows]
        if self.inventory is not None:
            # The inventory is a periodic snapshot, so it may list files that no longer exist.
            paths = FileSystem(self.spark, self.root).existing(paths)
        return read_batch_files(load_binary_files(self.spark, paths))

    def put_away(self, files_df: DataFrame) -> None:
        fs = FileSystem(self.spark, self.root)

        def move_file(key: str, status: str) -> None:
            target = f"{self.root}/{status}/{key.rpartition('/')[2]}"
            if not fs.exists(target):
                fs.move(f"{self.root}/{key}", target)

        if self.inventory is None:
            file_rows = files_df.select("object_key", "status").collect()
            for status in {status for _, status in file_rows}:
                fs.make_folder(f"{self.root}/{status}")
            run_concurrently(
                self.spark, [partial(move_file, *row) for row in file_rows]
            )

    def all_rows(self) -> DataFrame:
        """Read the rows of every readable batch file, regardless of state."""
        return read_batch_files(list_batch_files(self.spark, self.root))
