"""Fleet analytics: current driver and vehicle state, shifts, and trip concurrency."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_trunc,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    minute,
    sequence,
    struct,
)

from rideflow.analytics.registrations import get_latest_registrations
from rideflow.functions.numbers import indicator, zero_if_null
from rideflow.functions.ride_terms import is_completed, is_valid_trip
from rideflow.functions.times import micros_to_seconds, interval, micros_between
from rideflow.operators.joins import lookup_join
from rideflow.operators.running import over_preceding, running_aggregates
from rideflow.operators.sessions import merge_spans

MAX_SHIFT_BREAK = timedelta(minutes=60)

_HOUR = timedelta(hours=1)
_SERVICE_HOUR_KEYS = ("service_id", "hour_start")


def get_current_driver_state(
    drivers: DataFrame, vehicles: DataFrame, rides: DataFrame
) -> DataFrame:
    """Return each driver's latest registration with vehicle details and lifetime trip stats."""
    current_drivers = get_latest_registrations(
        drivers, "driver_id", "name", "rating", "vehicle_id", registrations=count("*")
    )
    current_vehicles = (
        current_drivers.groupBy("vehicle_id")
        .agg(count("*").alias("drivers_on_vehicle"))
        .join(
            get_latest_registrations(
                vehicles, "vehicle_id", "vehicle_type", "license_plate"
            ),
            "vehicle_id",
            "left",
        )
    )
    trip_stats = (
        rides.filter(is_completed())
        .groupBy("driver_id")
        .agg(
            count("*").alias("trips"), F.max("completed_at").alias("last_completed_at")
        )
    )
    return lookup_join(
        current_drivers.join(trip_stats, "driver_id", "left"),
        current_vehicles,
        ["vehicle_id"],
    ).select(
        *current_drivers.columns,
        "vehicle_type",
        "license_plate",
        "drivers_on_vehicle",
        zero_if_null("trips").alias("trips_completed"),
        "last_completed_at",
    )


def sessionize_shifts(
    rides: DataFrame, max_gap: timedelta = MAX_SHIFT_BREAK
) -> DataFrame:
    """Group each driver's trips into shifts. A gap longer than ``max_gap`` ends a shift."""
    trips = rides.filter(is_valid_trip()).dropna(subset="driver_id")
    ordered_trips = running_aggregates(
        trips.select("driver_id", "started_at", "ride_id", "completed_at", "fare"),
        ["driver_id"],
        ["started_at", "ride_id"],
        busy_until=over_preceding(F.max, col("completed_at")),
    )
    non_overlapping_micros = micros_between(
        greatest("started_at", "busy_until"), "completed_at"
    )
    spans = ordered_trips.select(
        "driver_id",
        col("started_at").alias("shift_start"),
        col("completed_at").alias("shift_end"),
        lit(1).alias("trips"),
        indicator(col("started_at") < col("busy_until")).alias("overlapping_trips"),
        greatest(non_overlapping_micros, lit(0)).alias("busy_micros"),
        zero_if_null("fare").alias("revenue"),
    )
    return merge_spans(spans, "driver_id", "shift_start", "shift_end", max_gap).select(
        "driver_id",
        "shift_start",
        "shift_end",
        "trips",
        "overlapping_trips",
        micros_to_seconds("busy_micros").alias("busy_seconds"),
        "revenue",
    )


def peak_concurrency(rides: DataFrame) -> DataFrame:
    """Compute active trips, peak concurrency and the time of the peak per service and hour.

    The running count is computed within each minute and then offset by the preceding minutes,
    so no task sorts more than the distinct timestamps of one service in one minute.
    """
    minute_window = Window.partitionBy(*_SERVICE_HOUR_KEYS, "minute").orderBy("instant")
    hour_window = Window.partitionBy(*_SERVICE_HOUR_KEYS).orderBy("minute")
    minute_peaks = (
        _concurrency_deltas(rides.filter(is_valid_trip()))
        .withColumn("minute", minute("instant"))
        .withColumn("level", F.sum("step").over(minute_window))
        .groupBy(*_SERVICE_HOUR_KEYS, "minute")
        .agg(F.sum("step").alias("step"), *_peak_aggregates())
    )
    level_offset = F.sum("step").over(hour_window) - col("step")
    return (
        minute_peaks.withColumn("level", level_offset + col("level"))
        .groupBy(*_SERVICE_HOUR_KEYS)
        .agg(*_peak_aggregates())
        .toDF(*_SERVICE_HOUR_KEYS, "active_trips", "peak_trips", "peak_at")
    )


def _concurrency_deltas(trips: DataFrame) -> DataFrame:
    """Compute trip starts (``entered``) and the net concurrency change (``step``) per timestamp.

    A trip emits a start event in every hour it overlaps, so hours can be processed independently.
    """
    start = col("started_at")
    end = col("completed_at")
    hour_start = col("hour_start")
    inclusive_end = end - interval(timedelta.resolution)
    hours = sequence(date_trunc("hour", start), inclusive_end, interval(_HOUR))
    start_event = struct(
        greatest(start, hour_start).alias("instant"), lit(1).alias("step")
    )
    end_event = struct(end.alias("instant"), lit(-1).alias("step"))
    return (
        trips.withColumn("hour_start", explode(hours))
        .select(*_SERVICE_HOUR_KEYS, inline(array(start_event, end_event)))
        .filter(col("instant") < hour_start + interval(_HOUR))
        .groupBy(*_SERVICE_HOUR_KEYS, "instant")
        .agg(F.sum("step").alias("step"), count_if(col("step") > 0).alias("entered"))
    )


def _peak_aggregates() -> list[Column]:
    """Return aggregates for trip starts, peak concurrency, and the earliest time of that peak."""
    return [
        F.sum("entered").alias("entered"),
        F.max("level").alias("level"),
        min_by("instant", struct(-col("level"), "instant")).alias("instant"),
    ]
