"""As-of join: match each row to the version of its key that was valid at the row's timestamp."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lead,
    lit,
    monotonically_increasing_id,
    struct,
)

from rideflow.operators.joins import KeySet, lookup_join
from rideflow.operators.ranking import greatest_per_key
from rideflow.operators.running import over_preceding, running_aggregates
from rideflow.sources.scratch import checkpoint

# Up to this many versions per key, comparing a row with every version is cheaper than sorting.
SHORT_HISTORY_THRESHOLD = 64


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    join_key: str,
    time_col: str,
    valid_from_col: str,
    values: Mapping[str, Column],
    *,
    tie: str | None = None,
    short_history: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add ``values`` computed from the version valid at each row's time, or nulls if there is none.

    The valid version has the latest ``valid_from_col`` at or before the row's ``time_col``, with
    ties broken by the greatest ``tie``. Every input row is returned exactly once.

    By default this is a range join on validity periods. For a key with a long history that would
    compare every row with every version, so those keys use a union and forward fill instead.
    """
    history = versions.dropna(subset=[join_key, valid_from_col]).select(
        join_key,
        col(valid_from_col).alias("_since"),
        col(tie or valid_from_col).alias("_tie"),
        struct(*(value.alias(name) for name, value in values.items())).alias(
            "_version"
        ),
    )
    version_counts = history.groupBy(join_key).count()
    long_history_keys = KeySet(
        version_counts.filter(col("count") > short_history), join_key
    )
    if long_history_keys.is_empty():
        return _join_on_validity_ranges(df, history, join_key, time_col)

    flagged = checkpoint(long_history_keys.mark(df, "_is_long"))
    needs_forward_fill = col("_is_long") & isnotnull(time_col)
    filled = _union_and_forward_fill(
        flagged.filter(needs_forward_fill).drop("_is_long"),
        long_history_keys.keep(history),
        join_key,
        time_col,
    )
    remaining = flagged.filter(~needs_forward_fill).drop("_is_long")
    return filled.union(
        _join_on_validity_ranges(
            remaining, long_history_keys.remove(history), join_key, time_col
        )
    )


def _join_on_validity_ranges(
    df: DataFrame, history: DataFrame, join_key: str, time_col: str
) -> DataFrame:
    next_valid_from = lead("_since").over(
        Window.partitionBy(join_key).orderBy("_since", "_tie")
    )
    event_time = col(time_col)
    valid_to = col("_until")
    is_valid = (col("_since") <= event_time) & (
        valid_to.isNull() | (event_time < valid_to)
    )
    joined = lookup_join(
        df, history.withColumn("_until", next_valid_from), [join_key], where=is_valid
    )
    return joined.selectExpr(*df.columns, "_version.*")


def _union_and_forward_fill(
    df: DataFrame, history: DataFrame, join_key: str, time_col: str
) -> DataFrame:
    # Version changes sort first at equal timestamps. Row ids only let large ties be partitioned.
    changes = greatest_per_key(history, [join_key, "_since"], ["_tie"]).select(
        join_key,
        col("_since").alias(time_col),
        lit(-1).alias("_turn"),
        struct("_since", "_version").alias("_change"),
    )
    numbered = df.withColumn("_turn", monotonically_increasing_id())
    timeline = running_aggregates(
        numbered.unionByName(changes, allowMissingColumns=True),
        [join_key],
        [time_col, "_turn"],
        _last=over_preceding(F.max, col("_change")),
    )
    return timeline.filter("_change IS NULL").selectExpr(
        *df.columns, "_last._version.*"
    )
