"""Skew-tolerant joins between large DataFrames and lookup tables with few rows per key."""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    isnotnull,
    lit,
    octet_length,
    struct,
    to_json,
)

from rideflow.functions.choices import all_of
from rideflow.functions.numbers import total
from rideflow.sources.scratch import checkpoint_and_aggregate

# Broadcast size threshold, and the memory overhead per key on top of its string length.
BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_KEY = 64

_MAX_SHUFFLE_PARTITIONS = 2**24


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    where: Column | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, without sending a hot key to a single task.

    Spark broadcasts the lookup table if it is small enough. Otherwise it shuffles both sides
    and splits skewed partitions. That skew join optimization requires both sides to come directly
    from a shuffle, which is not the case for a side just aggregated by the join key. Coalescing
    to more partitions than exist moves no data, but forces a shuffle of that side for the join.
    """
    key_aliases = {key: f"_other_{key}" for key in join_keys}
    right_df = lookup_df.withColumnsRenamed(key_aliases).coalesce(
        _MAX_SHUFFLE_PARTITIONS
    )
    key_pairs = [(col(key), col(alias)) for key, alias in key_aliases.items()]
    predicates = [
        left.eqNullSafe(right) if match_nulls else left == right
        for left, right in key_pairs
    ]
    condition = all_of(predicates if where is None else [*predicates, where])
    return df.join(right_df, condition, how).drop(*key_aliases.values())


def broadcast_if_small(
    df: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Checkpoint a join input and add a broadcast hint if its estimated size fits the threshold."""
    checkpointed_df, size_bytes = checkpoint_and_aggregate(
        df, total(octet_length(to_json(struct("*"))) + _BYTES_PER_KEY)
    )
    return (
        broadcast(checkpointed_df) if size_bytes <= broadcast_bytes else checkpointed_df
    )


class KeySet:
    """Distinct keys of a DataFrame, used to filter other DataFrames with null-safe joins.

    The keys are materialized and their size is estimated once, on first use. A small set is
    broadcast to avoid shuffling the DataFrame being filtered; a large one uses a shuffle join.
    Without this, Spark would only learn the size after shuffling both sides.
    """

    def __init__(
        self, df: DataFrame, *columns: str, broadcast_bytes: int = BROADCAST_BYTES
    ):
        self.columns = columns
        self._source = df
        self._broadcast_bytes = broadcast_bytes
        self._keys_and_size: tuple[DataFrame, int] | None = None
        self._first_use = threading.Lock()

    def is_empty(self) -> bool:
        _, size_bytes = self._measured()
        return size_bytes == 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return lookup_join(
            df, self._distinct(), self.columns, "left_semi", match_nulls=True
        )

    def remove(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        return lookup_join(
            df, self._distinct(), self.columns, "left_anti", match_nulls=True
        )

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is in the set."""
        flagged_keys = self._distinct().withColumn(flag_col, lit(True))
        joined_df = lookup_join(df, flagged_keys, self.columns, match_nulls=True)
        return joined_df.withColumn(flag_col, isnotnull(flag_col))

    def _distinct(self) -> DataFrame:
        keys_df, size_bytes = self._measured()
        if size_bytes == 0:
            return keys_df.limit(0)
        return broadcast(keys_df) if size_bytes <= self._broadcast_bytes else keys_df

    def _measured(self) -> tuple[DataFrame, int]:
        with self._first_use:
            if self._keys_and_size is None:
                size_expr = total(
                    octet_length(concat_ws("", *self.columns)) + _BYTES_PER_KEY
                )
                keys_df = self._source.select(*self.columns).distinct()
                self._keys_and_size = checkpoint_and_aggregate(keys_df, size_expr)
        return self._keys_and_size
