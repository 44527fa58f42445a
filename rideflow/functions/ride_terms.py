"""Business definitions for the rides table, as column expressions shared by all jobs."""

from __future__ import annotations

from datetime import timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnotnull, to_date, when

from rideflow.functions.geo import distance_km, is_null_island, has_valid_coordinates
from rideflow.functions.times import interval

# Longer durations indicate clock errors.
MAX_TRIP_DURATION = timedelta(hours=6)


def ride_start_time() -> Column:
    """Return the request time, falling back to the start time and then the completion time."""
    return coalesce("requested_at", "started_at", "completed_at")


def ride_date() -> Column:
    """Return the ride's reporting date."""
    return to_date(ride_start_time())


def completion_date() -> Column:
    return to_date("completed_at")


def is_completed() -> Column:
    return isnotnull("completed_at")


def final_fare() -> Column:
    """Return the fare for completed rides, or null for others, whose fare is only a quote."""
    return when(is_completed(), col("fare"))


def ride_status() -> Column:
    return (
        when(is_completed(), "completed")
        .when(isnotnull("started_at"), "started")
        .otherwise("requested")
    )


def is_valid_trip() -> Column:
    """Check that the ride completed with a positive duration of at most ``MAX_TRIP_DURATION``."""
    start = col("started_at")
    end = col("completed_at")
    return (end > start) & (end <= start + interval(MAX_TRIP_DURATION))


@cache
def has_route() -> Column:
    return has_valid_coordinates("pickup") & has_valid_coordinates("dropoff")


@cache
def has_failed_fix() -> Column:
    return is_null_island("pickup") | is_null_island("dropoff")


@cache
def route_km() -> Column:
    """Return the uncapped great-circle distance, or null if an endpoint is invalid or (0, 0)."""
    return when(has_route() & ~has_failed_fix(), distance_km("pickup", "dropoff"))
