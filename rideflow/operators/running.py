"""Ordered running aggregates over groups of any size, up to the entire table.

A window function processes each group in a single task. This module range-partitions the rows
into roughly equal partitions, regardless of skew, and scans each partition independently.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, desc, lit, spark_partition_id

from rideflow.sources.scratch import checkpoint


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of an expression over all preceding or following rows.

    To emulate ``lag`` or ``lead``, take the max or min of a struct whose leading fields are the
    ordering columns.
    """

    function: Callable[[str], Column]
    value: Column
    direction: Callable[[str], Column]


def over_preceding(agg_func: Callable[[str], Column], expr: Column) -> RunningAggregate:
    return RunningAggregate(agg_func, expr, asc)


def over_following(agg_func: Callable[[str], Column], expr: Column) -> RunningAggregate:
    return RunningAggregate(agg_func, expr, desc)


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over all preceding or following rows per key, or null if there are none.

    ``order`` must be unique within a key. Range partitioning samples the input, so ``df`` is
    evaluated twice: checkpoint it first if it is expensive to compute.

    The carry-over from other partitions is derived from one subtotal per key and partition, and
    prepended to each partition as a seed row.
    """

    def build_window_exprs(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> dict[str, Column]:
        def build_window(direction: Callable[[str], Column]):
            window = Window.partitionBy(*partition_cols).orderBy(
                desc("_is_seed"), *map(direction, order_cols)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        return {
            name: agg.function(name).over(build_window(agg.direction))
            for name, agg in aggregates.items()
        }

    # Checkpoint so that both reads below see the same sampled partition boundaries.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    input_exprs = {name: agg.value for name, agg in aggregates.items()}
    partitioned_df = partitioned_df.withColumns({**input_exprs, "_is_seed": lit(False)})
    seeds = (
        partitioned_df.groupBy(*keys, "_range")
        .agg(*(agg.function(name).alias(name) for name, agg in aggregates.items()))
        .withColumn("_is_seed", lit(True))
        .withColumns(build_window_exprs(keys, ["_range"]))
        .dropna(how="all", subset=list(aggregates))
    )
    return (
        partitioned_df.unionByName(seeds, allowMissingColumns=True)
        .withColumns(build_window_exprs([*keys, "_range"], order))
        .filter("NOT _is_seed")
        .drop("_range", "_is_seed")
    )
