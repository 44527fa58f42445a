"""Service planning models: tariff regression, weekly demand forecast and pickup stand locations."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    try_divide,
    var_pop,
)

from rideflow.functions.geo import (
    ZONES_PER_DEGREE,
    coordinates,
    grid_cell,
    has_valid_coordinates,
)
from rideflow.functions.ride_terms import is_completed
from rideflow.functions.times import interval, time_slot
from rideflow.operators.kmeans import fit_centroids
from rideflow.operators.ranking import top_per_key
from rideflow.sources.scratch import checkpoint_and_aggregate

HOURS_PER_WEEK = 168

# Request count at which a service's weekly seasonality has the same weight as the global one.
SEASONALITY_PRIOR_REQUESTS = 5000

# Maximum distance from a stand to the centroid of its pickups, in degrees: about 200 metres.
STAND_TOLERANCE = 0.0019

_HOUR = timedelta(hours=1)


def fit_tariffs(rides: DataFrame, min_trips: int = 10) -> DataFrame:
    """Fit a least squares regression of fare on distance per service, in a single aggregation."""
    fare = col("fare")
    distance = col("distance_km")
    per_km_rate = regr_slope(fare, distance)
    residual_variance = var_pop(fare) - per_km_rate * covar_pop(fare, distance)
    return (
        rides.filter(
            is_completed() & isnotnull("service_id") & (fare > 0) & (distance > 0)
        )
        .groupBy("service_id")
        .agg(
            count("*").alias("trips"),
            regr_intercept(fare, distance).alias("base_fare"),
            per_km_rate.alias("per_km_rate"),
            sqrt(greatest(residual_variance, lit(0))).alias("rmse"),
            (F.min(distance) < F.max(distance)).alias("has_spread"),
        )
        .filter((col("trips") >= min_trips) & col("has_spread"))
        .drop("has_spread")
    )


def forecast_week(
    rides: DataFrame, start_date: date, training_weeks: int = 6
) -> DataFrame:
    """Return forecast and actual hourly requests per service for the week from ``start_date``.

    The forecast is the service's mean weekly volume over the preceding training weeks, distributed
    by hour-of-week seasonality. Seasonality is shrunk towards the global profile, so low-volume
    services mostly use that profile and high-volume services their own.
    """
    origin = lit(start_date).cast("timestamp")
    requested_at = col("requested_at")
    train_start, forecast_end = (
        origin + interval(timedelta(weeks=weeks)) for weeks in (-training_weeks, 1)
    )
    hour_of_week = pmod(
        time_slot(requested_at, _HOUR) - time_slot(origin, _HOUR), lit(HOURS_PER_WEEK)
    )
    hourly_counts, num_train_requests = checkpoint_and_aggregate(
        rides.filter(
            isnotnull("service_id")
            & (requested_at >= train_start)
            & (requested_at < forecast_end)
        )
        .groupBy("service_id", hour_of_week.alias("hour"))
        .agg(
            count_if(requested_at < origin).alias("seen"),
            count_if(requested_at >= origin).alias("actual_requests"),
        ),
        F.sum("seen"),
    )
    # Safe to broadcast: at most one row per hour of the week, regardless of data volume.
    global_share = try_divide(F.sum("seen"), lit(num_train_requests)).alias(
        "common_share"
    )
    global_seasonality = broadcast(hourly_counts.groupBy("hour").agg(global_share))
    service_hours = (
        hourly_counts.groupBy("service_id")
        .agg(F.sum("seen").alias("volume"))
        .filter(col("volume") > 0)
        .withColumn("hour", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
    )
    volume = col("volume")
    prior = SEASONALITY_PRIOR_REQUESTS
    smoothed_share = (col("seen") + prior * col("common_share")) / (volume + prior)
    return (
        service_hours.join(hourly_counts, ["service_id", "hour"], "left")
        .join(global_seasonality, "hour", "left")
        .fillna(0)
        .select(
            "service_id",
            (origin + col("hour") * interval(_HOUR)).alias("hour_start"),
            "actual_requests",
            (volume / training_weeks * smoothed_share).alias("forecast_requests"),
        )
    )


def locate_stands(rides: DataFrame, stands_per_service: int = 5) -> DataFrame:
    """Locate stands with k-means on each service's pickups, initialised from its busiest zones."""
    valid_rides = rides.filter(
        isnotnull("service_id") & has_valid_coordinates("pickup")
    )
    pickups = valid_rides.select("service_id", *coordinates("pickup")).toDF(
        "service_id", "y", "x"
    )
    y, x = ((cell + 0.5) / ZONES_PER_DEGREE for cell in grid_cell("pickup"))
    zone_counts = valid_rides.groupBy("service_id", y.alias("y"), x.alias("x")).count()
    top_zones = top_per_key(
        zone_counts,
        ["service_id"],
        [desc("count"), "y", "x"],
        stands_per_service,
        "rank",
    )
    return fit_centroids(
        pickups, top_zones, "service_id", stands_per_service, STAND_TOLERANCE
    ).select(
        "service_id",
        col("centre_no").alias("stand_no"),
        col("y").alias("latitude"),
        col("x").alias("longitude"),
        col("points").alias("pickups"),
        F.sum("points").over(Window.partitionBy("service_id")).alias("service_pickups"),
    )
