"""Rider analytics: active rider counts, cohort retention, and identity resolution."""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    regexp_replace,
    sequence,
    to_date,
    translate,
    trim,
    when,
    xxhash64,
)

from rideflow.functions.numbers import zero_if_null
from rideflow.functions.ride_terms import is_completed
from rideflow.functions.times import month_start, week_start
from rideflow.operators.graphs import connected_components
from rideflow.operators.joins import lookup_join
from rideflow.sources.tables import TableSpec

DAILY_RIDERS = TableSpec(
    "gold", "daily_rider_sketches", "month", partial(month_start, "business_date")
)

# 2^14 HyperLogLog registers: at most 16 KB a day, for a standard error of 0.8%.
SKETCH_BITS = 14
ACTIVE_WINDOWS = (1, 7, 28)


def build_daily_sketches(rides: DataFrame) -> DataFrame:
    """Compute each day's request count and a mergeable HyperLogLog sketch of its riders."""
    # Hash the id first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("rider_id"), SKETCH_BITS)
    return (
        rides.dropna(subset=["requested_at", "rider_id"])
        .groupBy(to_date("requested_at").alias("business_date"))
        .agg(count("*").alias("ride_count"), sketch.alias("riders"))
    )


def estimate_active_riders(sketches: DataFrame) -> DataFrame:
    """Estimate distinct riders over the 1-, 7- and 28-day windows ending on each day."""
    age = col("age")

    def estimate_distinct(days: int) -> Column:
        merged_sketch = hll_union_agg(when(age < days, col("riders")))
        return hll_sketch_estimate(merged_sketch).alias(f"riders_{days}d")

    daily_ride_count = F.max(when(age == 0, col("ride_count")))
    return (
        sketches.withColumn(
            "age", explode(sequence(lit(0), lit(max(ACTIVE_WINDOWS) - 1)))
        )
        .groupBy(date_add("business_date", age).alias("business_date"))
        .agg(
            daily_ride_count.alias("ride_count"),
            *map(estimate_distinct, ACTIVE_WINDOWS),
        )
        .dropna(subset="ride_count")
    )


def cohort_retention(riders: DataFrame, rides: DataFrame) -> DataFrame:
    """Compute the share of riders who complete a ride each week, by week of first registration."""
    cohorts = (
        riders.dropna(subset="effective_at")
        .groupBy("rider_id")
        .agg(week_start(F.min("effective_at")).alias("cohort_week"))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    active_counts = (
        rides.filter(is_completed())
        .select("rider_id", week_start("completed_at").alias("week"))
        .distinct()
        .join(cohorts, "rider_id")
        .filter(col("week") >= col("cohort_week"))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_riders"))
    )
    cohort_sizes = cohorts.groupBy("cohort_week").agg(count("*").alias("cohort_size"))
    return active_counts.join(cohort_sizes, "cohort_week").select(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "active_riders",
        (col("active_riders") / col("cohort_size")).alias("retention"),
    )


def identity_clusters(riders: DataFrame) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared email or phone number."""
    components = connected_components(_shared_contact_edges(riders)).toDF(
        "rider_id", "cluster_id"
    )
    accounts = (
        riders.select("rider_id")
        .distinct()
        .join(components, "rider_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "rider_id"))
    )
    # Add 1 for each cluster's root account, which connected_components omits.
    return lookup_join(
        accounts, components.groupBy("cluster_id").count(), ["cluster_id"]
    ).select(
        "rider_id", "cluster_id", (zero_if_null("count") + 1).alias("cluster_size")
    )


def _shared_contact_edges(riders: DataFrame) -> DataFrame:
    """Build an edge from each account to the smallest rider id with the same email or phone.

    This avoids all-pairs growth: a placeholder phone on a million accounts yields a million edges.
    """
    normalized = riders.select(
        "rider_id",
        translate(trim("email"), ascii_uppercase, ascii_lowercase).alias("email"),
        regexp_replace("phone", "[^0-9]", "").alias("phone"),
    )
    contacts = normalized.unpivot(
        "rider_id", ["email", "phone"], "channel", "contact"
    ).filter(col("contact") != "")
    shared_contacts = (
        contacts.groupBy("channel", "contact")
        .agg(F.min("rider_id").alias("target"), F.max("rider_id").alias("greatest"))
        .filter(col("target") != col("greatest"))
    )
    edges = lookup_join(contacts, shared_contacts, ["channel", "contact"], "inner")
    return edges.select(col("rider_id").alias("source"), "target").distinct()
