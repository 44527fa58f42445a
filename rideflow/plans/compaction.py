"""Compact a table's small files into fewer files per daily partition without changing its data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    octet_length,
    pmod,
    xxhash64,
)

from rideflow.operators.joins import lookup_join
from rideflow.plans.bronze import BRONZE
from rideflow.sources.lake import Lake
from rideflow.sources.scratch import checkpoint
from rideflow.sources.tables import Table

TARGET_FILE_BYTES = 256 * 2**20


class RowCountMismatchError(RuntimeError):
    """Raised when staged and original row counts differ. The original files are kept."""


def get_file_stats(table: Table) -> DataFrame:
    """Return ``rows``, ``files`` and ``bytes`` per ``day`` (a string) for a file-based table."""
    day = table.entry.day().cast("string").alias("day")
    per_file_df = (
        table.read().groupBy(day, "_metadata.file_path", "_metadata.file_size").count()
    )
    return per_file_df.groupBy("day").agg(
        F.sum("count").alias("rows"),
        count("*").alias("files"),
        F.sum("file_size").alias("bytes"),
    )


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite each daily partition that has more files than the target file size requires.

    Spark replaces the original files only after the staged row counts are verified. Returns the
    ``get_file_stats`` result from before compaction. Transactional table formats provide their
    own compaction.
    """
    before_df = checkpoint(get_file_stats(table))
    target_files = ceil(col("bytes") / target_file_bytes)
    fragmented_df = before_df.filter(col("files") > target_files).select(
        "day", "rows", target_files.alias("_files")
    )
    compaction_plan = fragmented_df.collect()
    if not compaction_plan:
        return before_df
    expected_counts = {day: row_count for day, row_count, _ in compaction_plan}
    staged_write = table.draft(
        table.read(expected_counts), expected_counts, is_upkeep=True
    )
    if (
        dict(
            staged_write.staged()
            .groupBy(table.entry.day().cast("string"))
            .count()
            .collect()
        )
        != expected_counts
    ):
        raise RowCountMismatchError(
            f"compacting {table.name} would change its row counts"
        )
    num_tasks = sum(file_count for _, _, file_count in compaction_plan)
    staged_write.publish(
        arrange=partial(_repartition_by_output_file, table, fragmented_df, num_tasks)
    )
    return before_df


def compact_bronze(lake: Lake, target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact bronze and return daily control totals with file counts before and after."""
    before_df = compact(lake.table(BRONZE), target_file_bytes)
    table = lake.table(BRONZE)
    after_df = get_file_stats(table)
    return (
        table.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("event_id").alias("event_count"),
            count_distinct("source_file").alias("source_files"),
            F.sum(octet_length("raw_payload")).alias("payload_bytes"),
            F.max("ingested_at").alias("last_ingested_at"),
        )
        .join(
            before_df.selectExpr("date(day) AS event_date", "files AS files_before"),
            "event_date",
        )
        .join(
            after_df.selectExpr("date(day) AS event_date", "files AS files_after"),
            "event_date",
        )
    )


def _repartition_by_output_file(
    table: Table, days: DataFrame, tasks: int, rows: DataFrame
) -> DataFrame:
    """Repartition each day's rows across ``_files`` tasks, one per output file.

    Larger days get more tasks, which avoids skew. The salt is a hash of each row's file position
    rather than its content, so duplicate rows do not all end up in one file.
    """
    partition_offset = F.sum("_files").over(Window.orderBy("day")) - col("_files")
    # Safe to broadcast: one row per calendar day, regardless of table size.
    offsets_df = broadcast(
        days.select(col("day").alias("_day"), "_files", partition_offset.alias("_at"))
    )
    salted_df = rows.withColumns(
        {
            "_day": table.entry.day().cast("string"),
            "_place": xxhash64("_metadata.file_path", "_metadata.row_index"),
        }
    )
    partition_id = (col("_at") + pmod("_place", "_files")).cast("int")
    with_offsets_df = lookup_join(salted_df, offsets_df, ["_day"], match_nulls=True)
    return with_offsets_df.repartitionById(tasks, partition_id).select(*rows.columns)
