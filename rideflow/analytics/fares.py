"""Fare analytics: distributions, validity periods, and demand around fare changes."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    struct,
    timestamp_seconds,
    try_divide,
    when,
)

from rideflow.functions.numbers import total, zero_if_null
from rideflow.functions.ride_terms import final_fare
from rideflow.functions.times import interval, time_slot, week_start
from rideflow.operators.asof import join_as_of
from rideflow.operators.joins import lookup_join
from rideflow.operators.ranking import greatest_per_key
from rideflow.operators.running import (
    over_preceding,
    over_following,
    running_aggregates,
)
from rideflow.sources.scratch import checkpoint

FARE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

COMPARISON_WINDOW = timedelta(hours=168)

# Start offsets of the two comparison windows, in window lengths from the fare change.
_BEFORE, _AFTER = -1, 0


def weekly_fare_quantiles(rides: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate fare quantiles per service and week using mergeable sketches of bounded size."""
    quantiles = approx_percentile(
        "fare", [*FARE_QUANTILES.values()], math.ceil(1 / rank_error)
    )
    return (
        rides.dropna(subset=["completed_at", "fare"])
        .groupBy("service_id", week_start("completed_at").alias("week_start"))
        .agg(
            count("*").alias("trips"),
            F.min("fare").alias("min_fare"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(FARE_QUANTILES)
            ),
            F.max("fare").alias("max_fare"),
        )
    )


def build_fare_periods(fare_changes: DataFrame, rides: DataFrame) -> DataFrame:
    """Build each fare's validity period, with metrics for the rides requested during it.

    ``chain_broken`` flags a missing change event: the old fare differs from the previous new fare.
    """
    timestamped_changes = fare_changes.dropna(subset="event_ts").select(
        "service_id", col("event_ts").alias("cut"), "event_id", "old_fare", "new_fare"
    )
    changes = checkpoint(
        greatest_per_key(timestamped_changes, ["service_id", "cut"], ["event_id"])
    )
    periods = running_aggregates(
        changes,
        ["service_id"],
        ["cut"],
        previous=over_preceding(F.max, struct("cut", "new_fare")),
        valid_to=over_following(F.min, col("cut")),
    )
    fare_mismatch = col("old_fare") != col("previous.new_fare")
    demand = _demand_per_interval(changes, rides, "service_id")
    return periods.join(demand, ["service_id", "cut"]).select(
        "service_id",
        col("cut").alias("valid_from"),
        "valid_to",
        col("new_fare").alias("base_fare"),
        coalesce(fare_mismatch, lit(False)).alias("chain_broken"),
        "rides_requested",
        "rides_completed",
        "revenue",
    )


def demand_around_changes(
    fare_changes: DataFrame, rides: DataFrame, window: timedelta = COMPARISON_WINDOW
) -> DataFrame:
    """Compute request counts and average fares in the windows before and after each fare change.

    Windows overlap, so a range join would duplicate rides. Instead, the timeline is split at every
    window boundary and each ride is counted once. The intervals are summed within window-length
    blocks, so each window is a suffix sum of one block plus a prefix sum of the next. Sums are
    never subtracted, so an extreme fare only affects the windows that contain it.
    """
    fare_ratio = try_divide("new_fare", "old_fare").alias("fare_ratio")
    timestamped_changes = fare_changes.dropna(subset="event_ts")
    changes = timestamped_changes.select(
        "event_id", "service_id", "event_ts", fare_ratio
    )
    side = col("side")
    boundaries = (
        changes.withColumn("side", explode(lit([-1, 0, 1])))
        .withColumn("cut", col("event_ts") + side * interval(window))
        .withColumn("block", _time_block_key("cut", window))
    )

    def sum_in_window(metric: str, offset: int) -> Column:
        suffix_sum = col(metric) + zero_if_null(f"later_{metric}")
        prefix_sum = col(f"earlier_{metric}")
        return total(
            when(side == offset, suffix_sum).when(side == offset + 1, prefix_sum)
        )

    def average_fare(offset: int) -> Column:
        return try_divide(
            sum_in_window("revenue", offset), sum_in_window("fares", offset)
        )

    return (
        lookup_join(
            boundaries,
            _demand_within_blocks(boundaries, rides, window),
            ["block", "cut"],
        )
        .groupBy(*changes.columns)
        .agg(
            sum_in_window("rides_requested", _BEFORE).alias("requests_before"),
            sum_in_window("rides_requested", _AFTER).alias("requests_after"),
            average_fare(_BEFORE).alias("average_fare_before"),
            average_fare(_AFTER).alias("average_fare_after"),
        )
    )


def _time_block_key(time_col: str, block_length: timedelta) -> Column:
    return concat_ws("@", "service_id", time_slot(time_col, block_length))


def _demand_within_blocks(
    boundaries: DataFrame, rides: DataFrame, block_length: timedelta
) -> DataFrame:
    """Compute demand from each ``cut`` to the next, with prefix and suffix sums per ``block``."""
    block_start = timestamp_seconds(
        time_slot("cut", block_length) * int(block_length.total_seconds())
    )
    cut_points = boundaries.select(
        "block", explode(array("cut", block_start)).alias("cut")
    ).distinct()
    rides_with_block = rides.withColumn(
        "block", _time_block_key("requested_at", block_length)
    )
    running_sums = {}
    for metric in ("rides_requested", "fares", "revenue"):
        running_sums[f"earlier_{metric}"] = over_preceding(F.sum, col(metric))
        running_sums[f"later_{metric}"] = over_following(F.sum, col(metric))
    demand = checkpoint(
        _demand_per_interval(checkpoint(cut_points), rides_with_block, "block")
    )
    return running_aggregates(demand, ["block"], ["cut"], **running_sums)


def _demand_per_interval(
    cut_points: DataFrame, rides: DataFrame, partition_key: str
) -> DataFrame:
    """Aggregate the rides requested between each distinct ``cut`` and the next in its partition."""
    requests = rides.dropna(subset=["service_id", "requested_at"]).select(
        partition_key, "requested_at", "completed_at", final_fare().alias("fare")
    )
    binned = join_as_of(
        requests, cut_points, partition_key, "requested_at", "cut", {"cut": col("cut")}
    )
    demand = binned.groupBy(partition_key, "cut").agg(
        count("*").alias("rides_requested"),
        count("completed_at").alias("rides_completed"),
        count("fare").alias("fares"),
        total("fare").alias("revenue"),
    )
    return (
        cut_points.select(partition_key, "cut")
        .join(demand, [partition_key, "cut"], "left")
        .fillna(0)
    )
