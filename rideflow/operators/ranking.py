"""Select the top row or top N rows per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from rideflow.functions import ColumnOrName


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort lowest.

    Uses an aggregation instead of a window: with map-side partial aggregation, even a heavily
    skewed key shuffles only one row per task. ``aggregates`` are additional aggregate expressions
    computed over all rows of the key.
    """
    other_columns = [
        column for column in df.columns if column not in (*keys, *order, *aggregates)
    ]
    aggregated_df = df.groupBy(*keys).agg(
        F.max(struct(*order, *other_columns)).alias("_greatest"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return aggregated_df.select(*keys, "_greatest.*", *aggregates)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, numbered from 1 in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark also applies
    the limit before the shuffle, so each task shuffles at most ``limit`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)
