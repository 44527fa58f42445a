"""Bin-pack documents into shards using best-fit decreasing, without splitting any group.

Best fit is sequential, but groups of equal size are interchangeable. It therefore runs on the size
histogram and plans how many groups of each size go to each shard. Spark ranks the groups within
each size and joins them to that plan. The result is the same as packing the groups one by one.

Fewer than sqrt(2n) distinct sizes can add up to n bytes, which bounds the histogram: at 100 TB it
has 14 million rows in the worst case.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    desc,
    explode,
    floor,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    to_json,
    unhex,
)

from rideflow.llm import balanced_tree
from rideflow.operators.joins import lookup_join
from rideflow.operators.running import over_preceding, running_aggregates
from rideflow.sources.scratch import stored

# Per-document overhead in a shard: the ID and length fields.
HEADER_BYTES = 16

_RANKS_PER_JOIN_KEY = 256
_RUNS_PER_BATCH = 10_000


class ShardRun(NamedTuple):
    """Shard assignment for the equal-sized groups ranked ``first`` through ``last``."""

    group_size: int
    first: int
    last: int
    shard: int


def assign_shards(
    documents: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, and 0-based ``shard`` and ``slot``.

    Pass either ``capacity`` in bytes to use as few shards as best fit allows, or ``shards`` to
    balance across a fixed number. Rows with the same ``group`` key (the text by default) get
    adjacent slots in one shard. A group that exceeds the capacity gets its own shard.

    Null is a valid group key, and null text is treated as empty. Duplicate rows and rows with a
    null ID each get their own slot. Groups of equal size are assigned in hash order.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    content = coalesce(col("text"), lit("")).cast("binary")
    group_key = content if group is None else to_json(array(group))
    metadata = stored(
        documents.select(
            col("doc_id").cast("long"),
            (length(content).cast("long") + HEADER_BYTES).alias("size"),
            crc32(content).alias("text_crc32"),
            unhex(sha2(group_key, 256)).alias("group"),
            # A unique tiebreaker lets even duplicate rows be spread across tasks.
            monotonically_increasing_id().alias("row"),
        )
    )
    groups = stored(metadata.groupBy("group").agg(F.sum("size").alias("group_size")))
    assigned = stored(
        lookup_join(
            metadata, _assign_group_shards(groups, capacity, shards), ["group"], "inner"
        )
    )
    indexed = _with_row_index(
        assigned, "shard", ["group", "doc_id", "text_crc32", "row"], "slot"
    )
    return indexed.select("doc_id", "size", "text_crc32", "shard", "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write rows with ``shard`` and ``slot`` columns to a new directory, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in name order gives slot order.
    """
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def best_fit_decreasing(
    histogram: Iterable[tuple[int, int]], capacity: int, shards: int | None = None
) -> Iterator[ShardRun]:
    """Assign groups to shards from a (size, count) histogram sorted by descending size.

    The best-fit shard for a size remains the best fit until it is full, so it takes a whole run.
    Once the ``shards`` limit is reached, a group that fits nowhere goes to the least-loaded shard.
    """
    free_space_tree, num_open = None, 0
    for size, count in histogram:
        num_assigned = 0
        while num_assigned < count:
            best_fit = balanced_tree.ceiling_key(free_space_tree, (size, 0))
            if best_fit or num_open == shards:
                free_bytes, shard = best_fit or balanced_tree.max_key(free_space_tree)
                free_space_tree = balanced_tree.remove(
                    free_space_tree, (free_bytes, shard)
                )
            else:
                free_bytes = capacity
                shard = num_open
                num_open = num_open + 1
            run_length = min(count - num_assigned, max(free_bytes // size, 1))
            free_space_tree = balanced_tree.insert(
                free_space_tree, (free_bytes - run_length * size, shard)
            )
            yield ShardRun(size, num_assigned, num_assigned + run_length - 1, shard)
            num_assigned += run_length


def balanced_capacity(histogram: Sequence[tuple[int, int]], shards: int) -> int:
    """Return the capacity that splits bytes evenly after oversized groups get their own shards."""
    remaining_bytes = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * shards <= remaining_bytes or size * count == remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size * count
        shards = shards - count
    return -(-remaining_bytes // shards)


def _assign_group_shards(
    groups: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Assign each ``group`` to the ``shard`` of the run that contains its rank."""
    histogram = groups.groupBy("group_size").count()
    runs = stored(
        histogram.repartition(1)
        .sortWithinPartitions(desc("group_size"))
        .mapInArrow(
            partial(_plan_shard_runs, capacity=capacity, shards=shards),
            "group_size long, first long, last long, shard long",
        )
    )

    def bucketize(rank_col: str) -> Column:
        return floor(col(rank_col) / _RANKS_PER_JOIN_KEY)

    # Join on rank buckets to avoid skew on a common size and a cross product with all its runs.
    runs = runs.withColumn(
        "stretch", explode(sequence(bucketize("first"), bucketize("last")))
    )
    return (
        _with_row_index(groups, "group_size", ["group"], "rank")
        .withColumn("stretch", bucketize("rank"))
        .join(runs, ["group_size", "stretch"])
        .filter(col("rank").between(col("first"), col("last")))
        .select("group", col("shard").cast("int"))
    )


def _plan_shard_runs(
    batches: Iterable[pa.RecordBatch], *, capacity: int | None, shards: int | None
) -> Iterator[pa.RecordBatch]:
    histogram = [
        entry for batch in batches for entry in zip(*batch.to_pydict().values())
    ]
    runs = best_fit_decreasing(
        histogram, capacity or balanced_capacity(histogram, shards), shards
    )
    for run_batch in batched(runs, _RUNS_PER_BATCH):
        yield pa.record_batch(
            list(map(pa.array, zip(*run_batch))), names=ShardRun._fields
        )


def _with_row_index(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    indexed = running_aggregates(
        df, [key], order_by, **{output_col: over_preceding(F.sum, lit(1))}
    )
    return indexed.fillna(0, [output_col])
