"""Live tables in which a corrected event retracts the contribution of its previous version.

Spark's streaming deduplication keeps the first record and does not support retractions. Each job
therefore stores the latest version of every event in a table, and recomputes the aggregates
affected by the old or new version of an incoming event. That table is committed last, so a
retried batch reads the same old versions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, to_date, when

from rideflow.functions.ride_terms import ride_date
from rideflow.operators.joins import KeySet
from rideflow.operators.payloads import parse_payload_fields, sent
from rideflow.plans.copies import deduplicate_events, with_message_id
from rideflow.plans.gold import PAYMENT_METHOD_DAILY
from rideflow.plans.ride_fold import MIN_VALUE_COLUMNS, PARTY_COLUMNS, aggregate_rides
from rideflow.plans.silver import PAYMENTS, RIDE_EVENTS
from rideflow.sources.journal import Batch
from rideflow.sources.lake import Lake
from rideflow.sources.tables import StagedWrite, TableSpec
from rideflow.sources.upserts import Upsert, upsert
from rideflow.streaming.runner import Continuously, run_stream

LATEST_EVENTS = TableSpec("live", "latest_events", "event_date")
RIDE_STATE = TableSpec("live", "ride_state", "business_date", ride_date)
PAYMENT_MART = TableSpec("live", "payment_method_daily", "business_date")

# Each stream has its own event table, so the streams can run and lag independently.
_RIDE_STATE_EVENTS = TableSpec("ops", "ride_state_events", "event_date")
_PAYMENT_MART_EVENTS = TableSpec(
    "ops", "payment_mart_events", "utc_date", partial(to_date, "event_ts")
)

_RIDE_STATE_COLUMNS = (
    *PARTY_COLUMNS,
    *MIN_VALUE_COLUMNS,
    "distance_km",
    "fare",
    "ride_status",
    "event_count",
)

# Updates a table from all latest events, given the old and new versions of the incoming events.
RefreshCallback = Callable[[StagedWrite, DataFrame, Batch], None]


def keep_latest_events(
    lake: Lake, bronze: DataFrame, schedule: Continuously | None = None
) -> None:
    """Maintain a table of each event's latest version, with its record count in ``copies``."""
    write_batch = partial(_upsert_latest_events, lake, LATEST_EVENTS)
    run_stream(lake, LATEST_EVENTS.name, bronze, write_batch, schedule)


def keep_ride_state(
    lake: Lake, bronze: DataFrame, schedule: Continuously | None = None
) -> None:
    """Maintain each ride's current state. A ride with no remaining events is deleted."""

    def recompute_rides(
        staged_events: StagedWrite, versions_df: DataFrame, batch: Batch
    ) -> None:
        ride_ids = KeySet(versions_df.dropna(subset="ride_id"), "ride_id")
        events_df = RIDE_EVENTS.from_latest(staged_events.read_matching(ride_ids))
        rides_df = aggregate_rides(events_df, event_count=count("*")).select(
            "ride_id", *_RIDE_STATE_COLUMNS
        )
        upsert(lake.table(RIDE_STATE), rides_df, ride_ids, batch)

    ride_id = when(RIDE_EVENTS.is_own_event(), sent("ride_id")).alias("ride_id")
    keyed_df = parse_payload_fields(bronze, ["ride_id"]).select(
        *bronze.columns, ride_id
    )
    write_batch = partial(
        _upsert_latest_events, lake, _RIDE_STATE_EVENTS, refresh=recompute_rides
    )
    run_stream(lake, RIDE_STATE.name, keyed_df, write_batch, schedule)


def keep_payment_mart(
    lake: Lake, bronze: DataFrame, schedule: Continuously | None = None
) -> None:
    """Maintain the daily payment mart, recomputing affected days to avoid floating-point drift."""

    def recompute_daily_totals(
        staged_events: StagedWrite, versions_df: DataFrame, batch: Batch
    ) -> None:
        days = PAYMENT_METHOD_DAILY.days_of(versions_df.filter(PAYMENTS.is_own_event()))
        payments_df = PAYMENTS.from_latest(staged_events.read(days))
        lake.table(PAYMENT_MART).replace_days(
            PAYMENT_METHOD_DAILY.build(payments_df), days, batch
        )

    write_batch = partial(
        _upsert_latest_events,
        lake,
        _PAYMENT_MART_EVENTS,
        refresh=recompute_daily_totals,
    )
    run_stream(lake, PAYMENT_MART.name, bronze, write_batch, schedule)


def _upsert_latest_events(
    lake: Lake,
    spec: TableSpec,
    arrivals: DataFrame,
    batch: Batch,
    refresh: RefreshCallback | None = None,
) -> None:
    table = lake.table(spec)
    if table.holds(batch):
        return
    upsert_op = Upsert(table, KeySet(arrivals, "event_id"))
    versions_df = upsert_op.stored_and(
        with_message_id(arrivals).withColumn("copies", lit(1))
    )
    staged_events = upsert_op.draft(
        deduplicate_events(versions_df, copies=F.sum("copies"))
    )
    if refresh:
        refresh(staged_events, versions_df, batch)
    staged_events.publish(batch)
