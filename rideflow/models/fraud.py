"""Compute anomaly scores for completed rides relative to their service's baseline.

There are no labels to train on, so each signal is a robust z-score: the distance from the service's
median, scaled by its interquartile range (IQR). Both statistics are robust to fraudulent outliers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_percentile,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
)

from rideflow.analytics.registrations import as_registered
from rideflow.functions.ride_terms import (
    has_failed_fix,
    is_completed,
    ride_start_time,
    route_km,
)
from rideflow.functions.times import seconds_between
from rideflow.operators.joins import lookup_join
from rideflow.quality.payments import aggregate_payments_per_ride

# Z-scores up to this threshold are treated as noise and do not contribute to the score.
DEVIATION_THRESHOLD = 2
# The combined excess over that threshold (L2 norm) at which a ride scores 0.5.
EVIDENCE_FOR_HALF_SCORE = 3
# Lower bound on a service's estimated standard deviation, even if it has very few rides.
MIN_SPREAD = 0.1
# Spread of the log of the amount paid that is attributable to tips.
TIP_SPREAD = 0.12
# Fixed z-scores assigned to rule violations.
ENDS_BEFORE_START_SIGNAL = 5
UNREGISTERED_DRIVER_SIGNAL = 3

# IQR of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def score_rides(rides: DataFrame, payments: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return each completed ride's ``score`` from 0 (normal) towards 1, signals and main signal.

    ``failed_fix`` flags rides with an endpoint at (0, 0), whose distance cannot be checked against
    a route.
    """
    id_cols = ("ride_id", "driver_id", "service_id")
    ratios = _log_ratios()
    ride_metrics = rides.filter(is_completed()).select(
        *id_cols,
        "fare",
        "distance_km",
        ride_start_time().alias("ride_at"),
        route_km().alias("route_km"),
        has_failed_fix().alias("failed_fix"),
        seconds_between("started_at", "completed_at").alias("seconds"),
    )
    service_quartiles = ride_metrics.groupBy("service_id").agg(
        *(
            approx_percentile(ratio, [0.25, 0.5, 0.75], 1000).alias(f"usual_{name}")
            for name, ratio in ratios.items()
        )
    )
    with_registration = as_registered(
        ride_metrics, drivers, "driver_id", "ride_at", is_registered=lit(True)
    )
    with_payments = with_registration.join(
        aggregate_payments_per_ride(payments), "ride_id", "left"
    )
    enriched = lookup_join(
        with_payments, service_quartiles, ["service_id"], match_nulls=True
    )

    signals = {
        name: _robust_z_score(ratio, col(f"usual_{name}"))
        for name, ratio in ratios.items()
    }
    signals |= _rule_signals()
    excess_cols = [
        greatest(signal - DEVIATION_THRESHOLD, lit(0.0)).alias(name)
        for name, signal in signals.items()
    ]
    evidence = sqrt(sum(col(name) ** 2 for name in signals))
    strongest_signal = greatest(
        *(
            struct(col(name).alias("excess"), lit(name).alias("name"))
            for name in signals
        )
    )
    return enriched.select(*id_cols, "failed_fix", *excess_cols).select(
        *id_cols,
        (evidence / (evidence + EVIDENCE_FOR_HALF_SCORE)).alias("score"),
        when(evidence > 0, strongest_signal["name"]).alias("main_signal"),
        *signals,
        "failed_fix",
    )


def _log_ratios() -> dict[str, Column]:
    """Return log ratios that are suspicious when high. Offsets keep short trips from dominating."""
    distance = col("distance_km")
    return {
        "fare_for_distance": log1p("fare") - log(distance + 2),
        "distance_for_route": log1p(distance) - log1p("route_km"),
        "distance_for_duration": log1p(distance) - log(col("seconds") + 60),
    }


def _rule_signals() -> dict[str, Column]:
    """Return rule-based signals, which need no service baseline, on the z-score scale."""
    is_unregistered = isnotnull("driver_id") & isnull("is_registered")
    return {
        "paid_above_fare": (log1p("paid") - log1p("fare")) / TIP_SPREAD,
        "ends_before_start": when(col("seconds") <= 0, ENDS_BEFORE_START_SIGNAL),
        "unregistered_driver": when(is_unregistered, UNREGISTERED_DRIVER_SIGNAL),
    }


def _robust_z_score(value: Column, quartiles: Column) -> Column:
    q1, median, q3 = (quartiles[i] for i in range(3))
    return (value - median) / greatest((q3 - q1) / _NORMAL_IQR, lit(MIN_SPREAD))
