"""Reconcile payments against ride fares and detect duplicate charges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from rideflow.functions.numbers import total
from rideflow.functions.ride_terms import is_completed
from rideflow.functions.times import seconds_between
from rideflow.operators.joins import lookup_join
from rideflow.operators.ranking import greatest_per_key

# Amounts that differ by less than half a cent are treated as equal.
SETTLEMENT_TOLERANCE = 0.005

_CHARGE_KEYS = ("ride_id", "rider_id", "amount")


def aggregate_payments_per_ride(payments: DataFrame) -> DataFrame:
    """Count and sum payments per ride, using the latest event for each payment_id."""
    events = payments.select("payment_id", "event_ts", "event_id", "ride_id", "amount")
    return (
        greatest_per_key(events, ["payment_id"], ["event_ts", "event_id"])
        .groupBy("ride_id")
        .agg(count("*").alias("payment_count"), total("amount").alias("paid"))
    )


def reconcile(rides: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the fare, amount paid and settlement status for each completed or paid ride."""
    fare = col("fare")
    paid = col("paid")
    has_payment = col("payment_count") > 0
    # Null when the ride_id appears only in payments.
    is_finished = col("is_finished")
    status = (
        when(is_finished.isNull(), "unknown_ride")
        .when(~is_finished, "not_completed")
        .when(~has_payment, "unpaid")
        .when(fare.isNull(), "no_fare")
        .when(F.abs(paid - fare) < SETTLEMENT_TOLERANCE, "settled")
        .when(paid < fare, "underpaid")
        .otherwise("overpaid")
    )
    return (
        rides.select("ride_id", fare, is_completed().alias("is_finished"))
        .join(aggregate_payments_per_ride(payments), "ride_id", "full")
        .filter(is_finished | has_payment)
        .fillna(0, ["payment_count", "paid"])
        .select("ride_id", fare, "payment_count", paid, status.alias("status"))
    )


def find_duplicate_charges(payments: DataFrame) -> DataFrame:
    """Find payment events that duplicate an earlier charge with the same ride, rider and amount.

    ``kind`` is 'resent' if an earlier event has the same payment_id, otherwise 'charged_again'.
    First events are found by aggregating and joining, so a retry storm is never sorted in one task.
    """
    event = col("event")
    events = payments.dropna(subset=["amount", "event_ts"]).select(
        *_CHARGE_KEYS, "payment_id", struct("event_ts", "event_id").alias("event")
    )
    original_charges = (
        events.groupBy(*_CHARGE_KEYS)
        .agg(F.min(event).alias("original"), count("*").alias("events"))
        .filter(col("events") > 1)
    )
    candidates = lookup_join(events, original_charges, _CHARGE_KEYS, "inner")
    first_per_payment = candidates.groupBy(*_CHARGE_KEYS, "payment_id").agg(
        F.min(event).alias("first_of_payment")
    )
    duplicate_type = when(event == col("first_of_payment"), "charged_again").otherwise(
        "resent"
    )
    return (
        lookup_join(
            candidates, first_per_payment, [*_CHARGE_KEYS, "payment_id"], "inner"
        )
        .filter(event != col("original"))
        .select(
            "event.event_id",
            "payment_id",
            "ride_id",
            "amount",
            col("original.event_id").alias("original_event_id"),
            seconds_between("original.event_ts", "event.event_ts").alias(
                "seconds_later"
            ),
            duplicate_type.alias("kind"),
        )
    )
