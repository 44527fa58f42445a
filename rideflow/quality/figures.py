"""Measure how aggregating events into rides affects the accuracy of reported metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from rideflow.functions.numbers import total, zero_if_null
from rideflow.functions.ride_terms import is_completed, ride_date
from rideflow.operators.joins import KeySet
from rideflow.plans.copies import deduplicate_events
from rideflow.plans.merges import build_incoming_rides, compute_merged_rides
from rideflow.plans.ride_fold import PARTY_COLUMNS, event_order, aggregate_rides
from rideflow.plans.silver import RIDE_EVENTS


def find_party_conflicts(bronze: DataFrame) -> DataFrame:
    """Find rides whose events have conflicting rider, driver or service IDs, and the value kept.

    Aggregation keeps the first value, so after a reassignment the marts credit the original driver.
    """
    events = RIDE_EVENTS.from_latest(deduplicate_events(bronze)).dropna(
        subset="ride_id"
    )
    return (
        events.withColumn("order", event_order())
        .unpivot(["ride_id", "order"], list(PARTY_COLUMNS), "field_name", "value")
        .dropna(subset="value")
        .groupBy("ride_id", "field_name")
        .agg(
            min_by("value", "order").alias("kept_value"),
            max_by("value", "order").alias("last_value"),
            count("*").alias("events"),
            (F.min("value") != F.max("value")).alias("is_disputed"),
        )
        .filter("is_disputed")
        .drop("is_disputed")
    )


def compute_revenue_overstatement(bronze: DataFrame) -> DataFrame:
    """Split the daily mart's reported revenue into charged and quoted-only amounts per day.

    A ride's fare is the maximum across its events, so a quote counts as revenue if the ride was
    never completed or if the quote exceeds the final fare.
    """
    final_fare = F.max(when(col("event_type") == "trip_completed", col("fare")))
    rides = aggregate_rides(
        RIDE_EVENTS.from_latest(deduplicate_events(bronze)), charge=final_fare
    )
    charged_amount = zero_if_null(when(is_completed(), col("charge")))
    overstatement = zero_if_null("fare") - charged_amount
    return rides.groupBy(ride_date().alias("business_date")).agg(
        total("fare").alias("reported_revenue"),
        total(charged_amount).alias("charged_revenue"),
        total(when(~is_completed(), overstatement)).alias("quoted_on_unfinished"),
        total(when(is_completed(), overstatement)).alias("quoted_above_charge"),
        count_if(overstatement != 0).alias("rides_affected"),
    )


def preview_restatements(rides: DataFrame, bronze: DataFrame) -> DataFrame:
    """Preview how merging bronze events would restate previously reported dates.

    Returns one row per existing business date, including null, on which a ride would be added,
    removed, completed or repriced. Dates not yet present in ``rides`` are excluded.
    """
    merged = compute_merged_rides(rides, build_incoming_rides(bronze))
    metric_columns = ("requested_at", "started_at", "completed_at", "fare")

    def build_signed_entry(sign: int, prefix: str) -> Column:
        return struct(
            lit(sign).alias("sign"), *(prefix + column for column in metric_columns)
        )

    sign = col("sign")
    entries = array(
        when(isnotnull("stored"), build_signed_entry(-1, "stored.")),
        build_signed_entry(1, ""),
    )
    # Compute deltas per ride first so unchanged rides cancel out without floating-point error.
    ride_deltas = (
        merged.select("ride_id", inline(array_compact(entries)))
        .groupBy("ride_id", ride_date().alias("business_date"))
        .agg(
            F.sum(sign).alias("rides"),
            total(when(is_completed(), sign)).alias("completed"),
            total(sign * col("fare")).alias("revenue"),
        )
        .filter("rides != 0 OR completed != 0 OR revenue != 0")
    )
    delta_sums = (
        F.sum(name).alias(f"{name}_change")
        for name in ("rides", "completed", "revenue")
    )
    daily_deltas = ride_deltas.groupBy("business_date").agg(
        count("*").alias("rides_restated"), *delta_sums
    )
    return KeySet(
        rides.select(ride_date().alias("business_date")), "business_date"
    ).keep(daily_deltas)
