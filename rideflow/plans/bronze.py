"""Bronze layer: an append-only log of valid events with source file and run lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    lit,
    now,
    struct,
    substring,
    when,
)

from rideflow.event_schema import COMMON_FIELDS
from rideflow.functions.times import timestamp_literal
from rideflow.operators.days import distinct_days
from rideflow.operators.frames import union_all
from rideflow.operators.joins import KeySet
from rideflow.operators.payloads import sent, typed
from rideflow.plans.validation import validate_landed_rows
from rideflow.session import run_concurrently
from rideflow.sources.dead_letters import SCHEMA_ERRORS
from rideflow.sources.lake import Lake
from rideflow.sources.landing import landed_date
from rideflow.sources.scratch import cached, checkpoint, checkpoint_and_aggregate
from rideflow.sources.tables import Table, TableSpec

BRONZE = TableSpec("bronze", "events_valid", "event_date", loaded_at="ingested_at")

# Old, superseded event records that the retention job has moved out of bronze.
ARCHIVE = TableSpec("bronze", "events_archive", "event_date")

# Columns common to all bronze rows. Rows loaded here also have row_no and message_id for lineage.
EVENT_COLUMNS = (
    "event_id",
    "event_type",
    "event_ts",
    "raw_payload",
    "source_file",
    "run_id",
    "ingested_at",
    "event_date",
)


def new_run_id() -> str:
    return str(uuid.uuid4())


def load(lake: Lake, landed_df: DataFrame, run_id: str | None = None) -> DataFrame:
    """Load landed rows, skipping files that are already in bronze, and return counts per file."""
    new_rows_df = find_loaded_files(lake, landed_df).remove(landed_df)
    return append_new_files(lake, new_rows_df, run_id or new_run_id())


def find_loaded_files(lake: Lake, files_df: DataFrame) -> KeySet:
    """Return the ``source_file`` keys in ``files_df`` that have rows in bronze or its archive."""
    tables = [
        table for table in (lake.table(BRONZE), lake.view(ARCHIVE)) if table.exists()
    ]
    if not tables:
        return KeySet(files_df.limit(0), "source_file")
    file_name = col("source_file")
    name_range = array(F.min(file_name), F.max(file_name))
    names_df, (min_name, max_name) = checkpoint_and_aggregate(
        files_df.select(file_name).distinct(), name_range
    )
    # File names start with the landing time, so a range filter skips nearly all of bronze's history.
    loaded_df = union_all(table.read().select(file_name) for table in tables)
    loaded_df = loaded_df.filter(file_name.between(min_name, max_name)).distinct()
    return KeySet(loaded_df.join(names_df, "source_file"), "source_file")


def append_new_files(lake: Lake, landed_df: DataFrame, run_id: str) -> DataFrame:
    """Load rows from files not yet in bronze and return valid and invalid row counts per file.

    The load is safe to retry after a failure at any point. The quarantine write runs first and is
    idempotent. The bronze append is always completed once started, and marks the files as loaded.
    """
    bronze_table = lake.table(BRONZE)
    with cached(validate_for_bronze(landed_df)) as validated_df:
        tasks = [
            lambda: checkpoint(_counts_per_file(validated_df)),
            lambda: next_ingestion_time(bronze_table),
            lambda: _quarantine_new_rows(
                lake, build_schema_error_dead_letters(validated_df, run_id)
            ),
        ]
        counts_df, ingested_at, _ = run_concurrently(lake.spark, tasks)
        bronze_table.append(bronze_rows(validated_df, run_id, ingested_at))
    return counts_df


def accepted_event() -> Column:
    """Return a struct of the payload fields stored in bronze, or null if the payload is invalid.

    ``event_date`` is the date part of the sender's timestamp, without time zone conversion.
    """
    event = struct(
        *(typed(field).alias(field) for field in COMMON_FIELDS),
        substring(sent("event_ts"), 1, len("YYYY-MM-DD"))
        .try_cast("date")
        .alias("event_date"),
    )
    return when(col("is_valid"), event)


def validate_for_bronze(landed_df: DataFrame) -> DataFrame:
    """Validate landed rows and select the columns needed by the bronze and quarantine tables."""
    return validate_landed_rows(landed_df).select(
        "source_file",
        "row_no",
        "message_id",
        "raw_payload",
        "is_valid",
        "error_reason",
        accepted_event().alias("accepted"),
        when(~col("is_valid"), struct(*COMMON_FIELDS)).alias("as_landed"),
    )


def bronze_rows(validated_df: DataFrame, run_id: str, ingested_at: Column) -> DataFrame:
    return (
        validated_df.filter("is_valid")
        .select("accepted.*", "raw_payload", "source_file", "row_no", "message_id")
        .withColumns({"run_id": lit(run_id), "ingested_at": ingested_at})
        .select(*EVENT_COLUMNS, "row_no", "message_id")
    )


def build_schema_error_dead_letters(validated_df: DataFrame, run_id: str) -> DataFrame:
    """Build a dead-letter record per invalid row, preserving its raw ID, type and timestamp."""
    audit_columns = {
        "run_id": lit(run_id),
        "failed_at": now(),
        "landed_date": landed_date(),
    }
    return (
        validated_df.filter("NOT is_valid")
        .select("*", "as_landed.*")
        .withColumns(audit_columns)
    )


def next_ingestion_time(bronze_table: Table) -> Column:
    """Return the current time, advanced past the table's high watermark if necessary.

    This ensures that a new load wins deduplication ties even under clock skew.
    """
    watermark = bronze_table.loaded_until()
    return (
        now()
        if watermark is None
        else greatest(now(), timestamp_literal(watermark + 1))
    )


def _counts_per_file(validated_df: DataFrame) -> DataFrame:
    is_valid = col("is_valid")
    return validated_df.groupBy("source_file").agg(
        count_if(is_valid).alias("rows_valid"),
        count_if(~is_valid).alias("rows_invalid"),
    )


def _quarantine_new_rows(lake: Lake, dead_letters_df: DataFrame) -> None:
    if (quarantine := SCHEMA_ERRORS.table(lake)).exists():
        existing_df = quarantine.read(
            distinct_days(dead_letters_df, col("landed_date"))
        )
        dead_letters_df = dead_letters_df.join(
            existing_df, ["source_file", "row_no"], "left_anti"
        )
    SCHEMA_ERRORS.append(lake, dead_letters_df)
