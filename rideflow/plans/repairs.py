"""Bronze repair jobs: roll back failed files and replay dead letters."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from rideflow.functions.times import month_start
from rideflow.operators.joins import KeySet
from rideflow.plans import bronze
from rideflow.plans.copies import DEDUP_ORDER
from rideflow.plans.file_ledger import file_states
from rideflow.plans.validation import validate_payloads
from rideflow.session import run_concurrently
from rideflow.sources.lake import Lake
from rideflow.sources.scratch import checkpoint
from rideflow.sources.tables import TableSpec
from rideflow.sources.upserts import Upsert

OPEN_DEAD_LETTERS = TableSpec(
    "ops", "open_dead_letters", "failed_month", partial(month_start, "first_failed_at")
)


def withdraw_failed_files(lake: Lake, landing_objects: DataFrame) -> DataFrame:
    """Delete the bronze rows of files that failed and were never processed successfully."""
    return withdraw_files(
        lake,
        file_states(lake, landing_objects).filter("is_failed AND NOT is_processed"),
    )


def withdraw_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Delete the given files' rows from bronze and return one row per affected event.

    ``effect`` indicates whether the event is 'gone', 'reverted' to an older version, or
    'unchanged'.
    """
    table = lake.table(bronze.BRONZE)
    file_keys = KeySet(files, "source_file")
    stored = table.read()
    deletion = Upsert(table, file_keys)
    versions = file_keys.mark(
        KeySet(deletion.stored(), "event_id").keep(stored), "is_withdrawn"
    )
    version_key = struct(*DEDUP_ORDER, "is_withdrawn")
    is_retained = ~col("is_withdrawn")
    event_summary = versions.groupBy("event_id").agg(
        count_if("is_withdrawn").alias("rows_removed"),
        count_if(is_retained).alias("rows_left"),
        F.max(version_key).alias("latest_before"),
        F.max(when(is_retained, version_key)).alias("latest"),
    )
    effect = (
        when(isnull("latest"), "gone")
        .when(col("latest_before.is_withdrawn"), "reverted")
        .otherwise("unchanged")
    )
    report = event_summary.select(
        "event_id",
        "rows_removed",
        "rows_left",
        effect.alias("effect"),
        col("latest.source_file").alias("latest_source_file"),
        col("latest.event_ts").alias("latest_event_ts"),
    )
    report = checkpoint(report)
    deletion.draft(stored.limit(0)).publish()
    return report


def replay_dead_letters(
    lake: Lake, dead_letters: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Revalidate dead letters against the current rules and load valid ones not yet in bronze.

    Returns one row per file and payload with its ``outcome``. Those that still fail are written
    to the open dead letters table, deduplicated and with their current error reason.
    """
    table = lake.table(bronze.BRONZE)
    deduplicated = dead_letters.groupBy("source_file", "raw_payload").agg(
        count("*").alias("copies"), F.min("failed_at").alias("first_failed_at")
    )
    report_columns = [*deduplicated.columns, "error_reason"]
    validated = checkpoint(
        validate_payloads(deduplicated)
        .select(*report_columns, "is_valid", bronze.accepted_event().alias("accepted"))
        .withColumn("event_id", col("accepted.event_id"))
    )
    stored = (
        KeySet(validated, "event_id").keep(table.read())
        if table.exists()
        else validated.limit(0)
    )
    outcome = (
        when(~col("is_valid"), "still_invalid")
        .when(col("is_stored"), "already_loaded")
        .otherwise("replayed")
    )
    outcomes = (
        KeySet(stored, "event_id")
        .mark(validated, "is_stored")
        .withColumn("outcome", outcome)
    )

    def write_open_dead_letters() -> None:
        still_invalid = validated.filter("NOT is_valid").select(*report_columns)
        lake.table(OPEN_DEAD_LETTERS).replace(still_invalid, keep_if_empty=False)

    def append_replayed_events() -> None:
        # A deduplicated dead letter has no single source row or message, so its lineage is null.
        null_lineage = dict.fromkeys(["row_no", "message_id"], lit(None).cast("bigint"))
        replayed = outcomes.filter("outcome = 'replayed'").withColumns(null_lineage)
        ingested_at = bronze.next_ingestion_time(table)
        table.append(
            bronze.bronze_rows(replayed, run_id or bronze.new_run_id(), ingested_at)
        )

    run_concurrently(lake.spark, [write_open_dead_letters, append_replayed_events])
    return outcomes.select(*report_columns, "outcome", "event_id")
