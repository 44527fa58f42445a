"""Move superseded event versions past the retention period from bronze to an archive table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, octet_length

from rideflow.functions.numbers import total
from rideflow.functions.times import timestamp_literal
from rideflow.operators.days import distinct_days, is_on_days
from rideflow.operators.joins import KeySet
from rideflow.plans.bronze import ARCHIVE, BRONZE
from rideflow.plans.copies import deduplicate_events
from rideflow.sources.journal import Batch, Journal
from rideflow.sources.lake import Lake
from rideflow.sources.schemas import SCHEMAS
from rideflow.sources.scratch import cached

JOB = "retention"
RETENTION = timedelta(hours=168)


def archive_superseded_events(lake: Lake, retention: timedelta = RETENTION) -> None:
    """Archive superseded rows ingested more than ``retention`` before the latest load.

    Each event's latest version stays in bronze, so silver is built from the same rows as before.
    A run is journaled first and applied idempotently to both tables, so an interrupted run resumes
    with its original bounds, regardless of later loads.
    """
    journal = Journal(lake.spark, lake.progress_folder(JOB))
    if journal.last:
        _move_to_archive(lake, Batch(JOB, journal.length), **journal.last)
    if (high_watermark := lake.table(BRONZE).require().loaded_until()) is not None:
        journal.append(
            {
                "up_to": high_watermark,
                "cutoff": high_watermark - retention // timedelta(microseconds=1),
            }
        )
        _move_to_archive(lake, Batch(JOB, journal.length), **journal.last)


def retention_report(lake: Lake) -> DataFrame:
    """Return row counts and payload bytes in bronze and in the archive, per ``event_date``."""
    retained, archived = (
        lake.read_or_empty(spec, SCHEMAS["bronze_events"]).select(
            "event_date", octet_length("raw_payload").alias(name)
        )
        for spec, name in ((BRONZE, "kept"), (ARCHIVE, "archived"))
    )
    return (
        retained.unionByName(archived, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            count("kept").alias("rows_kept"),
            count("archived").alias("rows_archived"),
            total("kept").alias("kept_bytes"),
            total("archived").alias("archived_bytes"),
        )
    )


def _move_to_archive(lake: Lake, batch: Batch, up_to: int, cutoff: int) -> None:
    bronze = lake.table(BRONZE)
    if bronze.holds(batch):
        return
    snapshot = bronze.read_loaded(None, up_to)
    is_expired = col("ingested_at") < timestamp_literal(cutoff)
    # Most events have one row. Find duplicates from IDs and timestamps to avoid reading payloads.
    is_candidate = ((count("*") > 1) & bool_or(is_expired)).alias("has_spares")
    duplicate_ids = KeySet(
        snapshot.groupBy("event_id").agg(is_candidate).filter("has_spares"), "event_id"
    )
    versions = duplicate_ids.keep(snapshot)
    with cached(
        deduplicate_events(versions).filter(is_expired).select(*snapshot.columns)
    ) as to_retain:
        with cached(versions.filter(is_expired).exceptAll(to_retain)) as to_archive:
            affected_days = distinct_days(to_archive, col("event_date"))
            lake.table(ARCHIVE).append(to_archive, batch)
        unaffected = duplicate_ids.mark(bronze.read(affected_days), "is_repeated")
        unaffected = unaffected.filter(~(is_expired & col("is_repeated"))).drop(
            "is_repeated"
        )
        remaining = unaffected.unionByName(
            to_retain.filter(is_on_days("event_date", affected_days))
        )
        staged = bronze.draft(remaining, affected_days, is_upkeep=True)
    staged.publish(batch)
