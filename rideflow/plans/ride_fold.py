"""Fold a ride's request, start and completion events into one row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    min_by,
    now,
    struct,
    when,
)

from rideflow.event_schema import LOCATION_PARTS
from rideflow.functions.ride_terms import ride_status

PARTY_COLUMNS = ("rider_id", "driver_id", "service_id")
LOCATION_COLUMNS = tuple(
    f"{end}_{part}" for end in ("pickup", "dropoff") for part in LOCATION_PARTS
)

# How a ride's columns come from its events: the first known, the earliest or the greatest value.
FIRST_NON_NULL_COLUMNS = (*PARTY_COLUMNS, *LOCATION_COLUMNS)
MIN_VALUE_COLUMNS = ("requested_at", "started_at", "completed_at")
MAX_VALUE_COLUMNS = (
    "distance_km",
    "fare",
    "source_file",
    "run_id",
    "bronze_ingested_at",
)

RIDE_COLUMNS = (
    *PARTY_COLUMNS,
    *MIN_VALUE_COLUMNS,
    *LOCATION_COLUMNS,
    *MAX_VALUE_COLUMNS,
)


def aggregate_rides(ride_events: DataFrame, **totals: Column) -> DataFrame:
    """One row per ride, however many events it has and whichever of them are lost.

    Every column is a minimum or a maximum, so each task folds its own rows first and a stuck
    ride with endless events costs no more to shuffle than any other.
    """
    rides = (
        ride_events.withColumn("_sequence", event_order())
        .groupBy("ride_id")
        .agg(*_ride_columns(), *(value.alias(name) for name, value in totals.items()))
    )
    return with_ride_status(rides)


def event_order() -> Column:
    """Sorts a ride's events by time, untimed ones last, and then by how they arrived."""
    return struct(isnull("event_ts"), "event_ts", "message_id", "event_id")


def with_ride_status(rides: DataFrame) -> DataFrame:
    return rides.withColumns({"ride_status": ride_status(), "updated_at": now()})


def compute_partial_aggregates(
    ride_events: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Per key, a ``fold`` of its events that ``finish_folds`` can combine with any others."""
    order = event_order().alias("order")
    firsts = {
        name: F.min(when(isnotnull(name), struct(order, col(name).alias("value"))))
        for name in FIRST_NON_NULL_COLUMNS
    }
    fold = struct(
        *(value.alias(name) for name, value in (firsts | _min_max_aggregates()).items())
    )
    return ride_events.groupBy(*keys).agg(fold.alias("fold"))


def merge_partial_aggregates(
    folds: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Per key, the ride that all events of its folds give."""
    columns = {
        **{name: F.min(f"fold.{name}")["value"] for name in FIRST_NON_NULL_COLUMNS},
        **{name: F.min(f"fold.{name}") for name in MIN_VALUE_COLUMNS},
        **{name: F.max(f"fold.{name}") for name in MAX_VALUE_COLUMNS},
        **totals,
    }
    return folds.groupBy(*keys).agg(
        *(value.alias(name) for name, value in columns.items())
    )


@cache
def _ride_columns() -> tuple[Column, ...]:
    def first_known(name: str) -> Column:
        return min_by(name, when(isnotnull(name), col("_sequence")))

    columns = {
        name: first_known(name) for name in FIRST_NON_NULL_COLUMNS
    } | _min_max_aggregates()
    return tuple(columns[name].alias(name) for name in RIDE_COLUMNS)


def _min_max_aggregates() -> dict[str, Column]:
    def earliest(event_type: str, time: Column) -> Column:
        return F.min(when(col("event_type") == event_type, time))

    return {
        "requested_at": earliest("ride_requested", col("event_ts")),
        "started_at": earliest("ride_started", coalesce("started_at", "event_ts")),
        "completed_at": earliest(
            "trip_completed", coalesce("completed_at", "event_ts")
        ),
        **{name: F.max(name) for name in MAX_VALUE_COLUMNS},
    }
