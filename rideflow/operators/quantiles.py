"""Exact quantiles for arbitrarily large groups.

Spark's ``percentile`` collects all of a group's values in one task. This module instead locates
each target rank by iteratively refining histograms, so only bucket counts are combined. Each rank
search is a row holding the range ``_low`` to ``_high`` and the ``_rank`` within that range. It is
resolved once the range narrows to a single value. Two passes over the data are usually enough.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log2,
    signum,
    when,
)

from rideflow.functions.numbers import integer_divide
from rideflow.operators.joins import lookup_join
from rideflow.sources.scratch import checkpoint_and_aggregate

MAX_SLICES = 2**18

# The initial histogram is log-scale, so at most 2 * 64 * 64 buckets cover the full bigint range.
_BUCKETS_PER_DOUBLING = 64

_IS_UNRESOLVED = "_low < _high"


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    max_slices: int = MAX_SLICES,
) -> DataFrame:
    """Compute exact quantiles of an integer column: one row per group, one column per quantile.

    Nulls are ignored and all-null groups are omitted. Quantile p is linearly interpolated at
    zero-based position p * (n - 1).
    """
    magnitude = floor(
        log2(F.abs(col(value_col).cast("double")) + 1) * _BUCKETS_PER_DOUBLING
    )
    values_df = df.dropna(subset=[value_col]).select(
        *keys,
        col(value_col).alias("_value"),
        (signum(value_col) * magnitude).cast("bigint").alias("_bucket"),
    )
    search_keys = [*keys, "_bucket", "_share", "_position", "_is_upper"]
    targets = _with_target_ranks(
        _histogram(values_df, keys, "_bucket"), keys, list(quantiles.values())
    )
    count_expr = count_if(expr(_IS_UNRESOLVED))
    searches, num_unresolved = checkpoint_and_aggregate(
        _select_rank_buckets(targets, search_keys), count_expr
    )
    while num_unresolved:
        refined_df = _refine_histogram(
            values_df, searches.filter(_IS_UNRESOLVED), keys, search_keys, max_slices
        )
        resolved_df = searches.filter("_low = _high")
        searches, num_unresolved = checkpoint_and_aggregate(
            resolved_df.union(refined_df), count_expr
        )
    return searches.groupBy(*keys).agg(
        *(
            _interpolate_quantile(probability).alias(name)
            for name, probability in quantiles.items()
        )
    )


def lower_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the lower median of a low-cardinality column for each group."""
    group_window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("_up_to", F.sum("count").over(group_window.orderBy(value_col)))
        .withColumn("_size", F.sum("count").over(group_window))
        .filter("2 * _up_to >= _size")
        .groupBy(*keys)
        .agg(F.min(value_col).alias(value_col))
    )


def _histogram(values_df: DataFrame, keys: Sequence[str], bucket_col: str) -> DataFrame:
    """Compute each bucket's count, min and max, plus the group's total count in lower buckets."""
    buckets = values_df.groupBy(*keys, bucket_col).agg(
        count("*").alias("_count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    cumulative_count = F.sum("_count").over(
        Window.partitionBy(*keys).orderBy(bucket_col)
    )
    return buckets.withColumn("_below", cumulative_count - col("_count"))


def _with_target_ranks(
    histogram: DataFrame, keys: Sequence[str], probabilities: list[float]
) -> DataFrame:
    """Pair every bucket with the floor and ceiling ranks of each quantile's position."""
    position = col("_position")
    return (
        histogram.withColumn("_size", F.sum("_count").over(Window.partitionBy(*keys)))
        .withColumn("_share", explode(lit(probabilities)))
        .withColumn("_position", col("_share") * (col("_size") - 1))
        .withColumn("_is_upper", explode(lit([False, True])))
        .withColumn(
            "_rank", when(col("_is_upper"), ceil(position)).otherwise(floor(position))
        )
    )


def _select_rank_buckets(histogram: DataFrame, search_keys: Sequence[str]) -> DataFrame:
    """Select the bucket containing each target rank and make the rank relative to that bucket."""
    return histogram.filter("_rank >= _below AND _rank < _below + _count").selectExpr(
        *search_keys, "_rank - _below AS _rank", "_count", "_low", "_high"
    )


def _refine_histogram(
    values_df: DataFrame,
    searches: DataFrame,
    keys: Sequence[str],
    search_keys: Sequence[str],
    max_slices: int,
) -> DataFrame:
    """Narrow each range to one of up to ``max_slices`` slices (one per value if the count fits)."""
    value = col("_value")
    low = col("_low")
    high = col("_high")
    in_range = value.between(low, high)
    join_keys = [*keys, "_bucket"]
    candidates = lookup_join(
        values_df, searches, join_keys, "inner", match_nulls=True, where=in_range
    )
    uniform_width = integer_divide(high - low, max_slices) + 1
    width = when(col("_count") <= max_slices, 1).otherwise(uniform_width)
    sliced_df = candidates.withColumn("_slice", integer_divide(value - low, width))
    return _select_rank_buckets(
        _histogram(sliced_df, [*search_keys, "_rank"], "_slice"), search_keys
    )


def _interpolate_quantile(probability: float) -> Column:
    matches_quantile = col("_share") == probability
    rank_value = when(matches_quantile, col("_low")).cast("double")
    fraction = F.max(when(matches_quantile, col("_position") % 1))
    return F.min(rank_value) + (F.max(rank_value) - F.min(rank_value)) * fraction
