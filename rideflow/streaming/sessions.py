"""Rider activity sessions, updated incrementally from a stream of landing rows.

Spark's session windows emit a session only after the watermark closes it, and drop data that
arrives later. Here an arbitrarily late row can still merge two stored sessions.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, to_date

from rideflow.functions.json_values import as_timestamp, is_blank
from rideflow.functions.numbers import indicator
from rideflow.functions.times import interval
from rideflow.operators.days import distinct_days, overlaps_days
from rideflow.operators.frames import differences, evaluate_once
from rideflow.operators.joins import KeySet
from rideflow.operators.sessions import merge_spans
from rideflow.sources.journal import Batch
from rideflow.sources.lake import Lake
from rideflow.sources.scratch import cached
from rideflow.sources.tables import Table, TableSpec
from rideflow.sources.upserts import upsert
from rideflow.streaming.runner import Continuously, run_stream

SESSIONS = TableSpec(
    "live", "rider_sessions", "session_date", partial(to_date, "session_start")
)

SESSION_GAP = timedelta(minutes=30)


def keep_sessions(
    lake: Lake, landed: DataFrame, schedule: Continuously | None = None
) -> None:
    """Maintain a table of sessions, each ending after more than 30 minutes of inactivity."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        table = lake.table(SESSIONS)
        if not table.exists():
            table.replace(_merge_sessions(batch_df), batch, keep_if_empty=False)
        elif not table.holds(batch):
            _upsert_sessions(table, batch_df, batch)

    run_stream(
        lake, SESSIONS.name, _to_single_event_sessions(landed), write_batch, schedule
    )


def _to_single_event_sessions(landed: DataFrame) -> DataFrame:
    rider_events_df = landed.filter(~is_blank(col("rider_id")))
    parsed_df = evaluate_once(rider_events_df, "instant", as_timestamp(col("event_ts")))
    return parsed_df.dropna(subset="instant").select(
        "rider_id",
        col("instant").alias("session_start"),
        col("instant").alias("session_end"),
        lit(1).cast("bigint").alias("row_count"),
        indicator(col("event_type") == "ride_requested").alias("request_count"),
        indicator(col("event_type") == "payment_completed").alias("payment_count"),
    )


def _merge_sessions(sessions_df: DataFrame) -> DataFrame:
    return merge_spans(
        sessions_df, "rider_id", "session_start", "session_end", SESSION_GAP
    )


def _upsert_sessions(table: Table, incoming_df: DataFrame, batch: Batch) -> None:
    """Merge incoming sessions with nearby stored sessions, and write only those that change."""
    gap = interval(SESSION_GAP)
    merge_bounds = array(col("session_start") - gap, col("session_end") + gap)
    days = distinct_days(incoming_df, explode(merge_bounds.cast("array<date>")))
    candidates_df = table.read().filter(
        overlaps_days("session_start", "session_end", days)
    )
    existing_df = (
        KeySet(incoming_df, "rider_id").keep(candidates_df).select(*incoming_df.columns)
    )
    with cached(
        differences(existing_df, _merge_sessions(existing_df.union(incoming_df)))
    ) as changes_df:
        old_df = changes_df.filter("NOT is_new")
        new_df = changes_df.filter("is_new").drop("is_new")
        old_days = distinct_days(old_df, to_date("session_start"))
        upsert(
            table, new_df, KeySet(old_df, "rider_id", "session_start"), batch, old_days
        )
