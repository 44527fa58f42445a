"""Ride analytics: point-in-time dimension enrichment and the request conversion funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, hour, isnotnull, lit

from rideflow.analytics.registrations import as_registered
from rideflow.functions.ride_terms import is_completed, ride_start_time
from rideflow.functions.times import micros_to_seconds, micros_between
from rideflow.operators.joins import lookup_join
from rideflow.operators.quantiles import exact_quantiles

# Maps each dimension's join key to {output column: source column}. vehicle_id comes from the
# driver dimension, so vehicles must be joined after drivers.
_DIMENSION_ATTRIBUTES = {
    "rider_id": {"rider_name": "name"},
    "driver_id": {
        "driver_name": "name",
        "driver_rating": "rating",
        "vehicle_id": "vehicle_id",
    },
    "vehicle_id": {"vehicle_type": "vehicle_type", "license_plate": "license_plate"},
    "service_id": {"service_name": "name", "service_type": "service_type"},
}


def facts_as_of(
    rides: DataFrame,
    riders: DataFrame,
    drivers: DataFrame,
    vehicles: DataFrame,
    services: DataFrame,
) -> DataFrame:
    """Enrich each ride with rider, driver, vehicle and service attributes as of its start time."""
    facts = rides.select(
        "ride_id",
        ride_start_time().alias("ride_at"),
        "rider_id",
        "driver_id",
        "service_id",
        "fare",
    )
    for key, registrations in zip(
        _DIMENSION_ATTRIBUTES, (riders, drivers, vehicles, services), strict=True
    ):
        attributes = {
            alias: col(column) for alias, column in _DIMENSION_ATTRIBUTES[key].items()
        }
        facts = as_registered(facts, registrations, key, "ride_at", **attributes)
    attribute_cols = [
        alias for mapping in _DIMENSION_ATTRIBUTES.values() for alias in mapping
    ]
    return facts.select("ride_id", "ride_at", *attribute_cols, "fare")


def funnel(rides: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute request-to-payment funnel counts and wait quantiles per service and hour of day."""
    group_keys = ["service_id", "request_hour"]
    requests = rides.dropna(subset="requested_at").select(
        "ride_id",
        "service_id",
        hour("requested_at").alias("request_hour"),
        micros_between("requested_at", "started_at").alias("wait"),
        (isnotnull("started_at") & is_completed()).alias("is_finished"),
    )
    paid_rides = payments.select("ride_id", lit(True).alias("is_paid")).distinct()
    stage_counts = (
        requests.join(paid_rides, "ride_id", "left")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("requested"),
            count("wait").alias("started"),
            count_if("is_finished").alias("completed"),
            count_if(col("is_finished") & col("is_paid")).alias("paid"),
        )
    )
    valid_waits = requests.filter(col("wait") >= 0)
    wait_quantiles = exact_quantiles(
        valid_waits, group_keys, "wait", {"median": 0.5, "p90": 0.9}
    )
    return lookup_join(
        stage_counts, wait_quantiles, group_keys, match_nulls=True
    ).select(
        *stage_counts.columns,
        micros_to_seconds("median").alias("median_wait_seconds"),
        micros_to_seconds("p90").alias("p90_wait_seconds"),
    )
