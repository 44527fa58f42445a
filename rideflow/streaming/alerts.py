"""Streaming alerts for rides that were not started, or not completed, by their deadline.

The latest ingestion time seen serves as the clock, so any event can trigger alerts for other rides
and replays are deterministic. Open rides are partitioned by deadline date; each micro-batch reads
only the partitions that may contain its rides and those between the previous and current clock.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    isnotnull,
    isnull,
    to_date,
    unix_micros,
    when,
)

from rideflow.functions.times import timestamp_literal, interval
from rideflow.operators.days import distinct_days
from rideflow.operators.joins import KeySet
from rideflow.operators.payloads import parse_payload_fields, sent
from rideflow.plans.silver import RIDE_EVENTS
from rideflow.sources.journal import Batch, Journal
from rideflow.sources.lake import Lake
from rideflow.sources.tables import TableSpec
from rideflow.sources.upserts import upsert
from rideflow.streaming.runner import Continuously, run_stream

START_TIMEOUT = timedelta(minutes=30)
COMPLETION_TIMEOUT = timedelta(hours=6)

_DEADLINE_PARTITION = ("deadline_date", partial(to_date, "deadline"))
STALLED_RIDES = TableSpec("live", "stalled_rides", *_DEADLINE_PARTITION)
_OPEN_RIDES = TableSpec("ops", "open_rides", *_DEADLINE_PARTITION)


def watch_stalled_rides(
    lake: Lake, bronze: DataFrame, schedule: Continuously | None = None
) -> None:
    """Maintain the stalled rides table. A late start or completion clears the ride's alert."""
    write_batch = partial(_update_alerts, lake)
    run_stream(
        lake,
        STALLED_RIDES.name,
        _aggregate_ride_progress(bronze),
        write_batch,
        schedule,
        output_mode="update",
    )


def _aggregate_ride_progress(bronze: DataFrame) -> DataFrame:
    """Aggregate progress per ride. Non-ride events share a null key and only advance the clock."""
    event_type = col("event_type")
    event_time = coalesce("event_ts", "ingested_at")
    requested_at = when(event_type == "ride_requested", event_time)
    started_at = when(event_type == "ride_started", event_time)
    return (
        parse_payload_fields(bronze, ["ride_id"])
        .groupBy(when(RIDE_EVENTS.is_own_event(), sent("ride_id")).alias("ride_id"))
        .agg(
            F.min(requested_at).alias("requested"),
            F.min(started_at).alias("started"),
            bool_or(event_type == "trip_completed").alias("is_completed"),
            F.max("ingested_at").alias("clock"),
            # All partitions that an earlier batch may have written the ride to.
            collect_set(to_date(_deadline(requested_at, started_at))).alias("days"),
        )
    )


def _deadline(requested_at: Column, started_at: Column) -> Column:
    return coalesce(
        started_at + interval(COMPLETION_TIMEOUT),
        requested_at + interval(START_TIMEOUT),
    )


def _update_alerts(lake: Lake, rides: DataFrame, batch: Batch) -> None:
    open_rides_df = rides.filter(isnotnull("ride_id") & ~col("is_completed")).select(
        "ride_id",
        when(isnull("started"), "requested").otherwise("started").alias("stage"),
        coalesce("started", "requested").alias("since"),
        _deadline(col("requested"), col("started")).alias("deadline"),
    )
    open_rides_table = lake.table(_OPEN_RIDES)
    affected_days = distinct_days(rides, explode("days"))
    upsert(
        open_rides_table, open_rides_df, KeySet(rides, "ride_id"), batch, affected_days
    )

    clock_journal = Journal(lake.spark, lake.progress_folder("stalled_rides_clock"))
    previous_clock = clock_journal.last and clock_journal.last["micros"]
    (current_clock,) = rides.agg(
        unix_micros(greatest(F.max("clock"), timestamp_literal(previous_clock)))
    ).first()
    if previous_clock is not None:
        in_elapsed_range = col("deadline_date").between(
            *(to_date(timestamp_literal(t)) for t in (previous_clock, current_clock))
        )
        affected_days |= distinct_days(
            open_rides_table.read().filter(in_elapsed_range), col("deadline_date")
        )
    overdue_df = open_rides_table.read(affected_days).filter(
        col("deadline") < timestamp_literal(current_clock)
    )
    lake.table(STALLED_RIDES).replace_days(overdue_df, affected_days, batch)
    # Advance the clock last so that a retried batch processes the same partitions.
    clock_journal.append({"micros": current_clock})
