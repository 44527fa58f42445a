"""Compute each connection's landing batch boundaries under the gateway's flush policy.

A batch is flushed when it is full or one interval after the previous flush. Each boundary
therefore depends on all earlier ones, and a single connection may carry most of the feed.
However, within an interval-sized time slot only the first flush can be time-triggered; the rest
are size-triggered. A slot is thus fully described by its message count and its first and last
batch's worth of timestamps. Only these summaries, one per slot regardless of volume, are processed
sequentially. The messages themselves are numbered and assigned to batches in parallel.
"""

from __future__ import annotations

import sys
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from rideflow.functions.json_values import is_json_object
from rideflow.functions.numbers import integer_divide
from rideflow.functions.times import micros, time_slot
from rideflow.operators.frames import evaluate_once
from rideflow.operators.joins import lookup_join
from rideflow.operators.running import (
    over_preceding,
    over_following,
    running_aggregates,
)
from rideflow.sources.scratch import checkpoint

# Pickle this module by value so executors can run the simulation without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The gateway's flush policy.
BATCH_SIZE = 100
FLUSH_INTERVAL_SECONDS = 60

_SLOT_KEYS = ("connection_id", "slot")

# Simulation output per slot: the first ``leading`` messages belong to batch ``batch_no``, with
# flush deadline ``due``. They are followed by full batches, then a remainder with deadline
# ``next_due``. Timestamps are in microseconds.
_BOUNDARY_COLUMNS = (*_SLOT_KEYS, "batch_no", "leading", "due", "next_due")


def compute_batch_boundaries(
    messages: DataFrame,
    size: int = BATCH_SIZE,
    interval_seconds: int = FLUSH_INTERVAL_SECONDS,
) -> DataFrame:
    """Return one row per batch with its flush time and reason. Only JSON objects are batched."""
    interval = timedelta(seconds=interval_seconds)
    arrivals = checkpoint(_assign_time_slots(messages, interval))
    batched_df = _assign_batches(
        arrivals, _compute_slot_boundaries(arrivals, size, interval), size
    )
    sort_key = struct("time", "message_id")
    is_full = count("*") == size
    flushed_at = when(is_full, F.max("time")).otherwise(F.max("due"))
    return batched_df.groupBy("connection_id", "batch_no").agg(
        count("*").alias("event_count"),
        F.min(sort_key)["message_id"].alias("first_message_id"),
        F.max(sort_key)["message_id"].alias("last_message_id"),
        timestamp_micros(flushed_at).alias("flushed_at"),
        when(is_full, "size").otherwise("time").alias("reason"),
    )


def _assign_time_slots(messages: DataFrame, interval: timedelta) -> DataFrame:
    """Assign each JSON object a slot and count that slot's messages ``ahead`` and ``behind``."""
    arrivals = (
        evaluate_once(messages, "is_object", is_json_object(col("raw_message")))
        .filter("is_object")
        .select(
            "connection_id",
            time_slot("received_at", interval).alias("slot"),
            unix_micros("received_at").alias("time"),
            "message_id",
        )
    )
    return running_aggregates(
        checkpoint(arrivals),
        _SLOT_KEYS,
        ["time", "message_id"],
        ahead=over_preceding(F.sum, lit(1)),
        behind=over_following(F.sum, lit(1)),
    ).fillna(0, ["ahead", "behind"])


def _compute_slot_boundaries(
    arrivals: DataFrame, size: int, interval: timedelta
) -> DataFrame:
    arrival_time = col("time")
    summaries = arrivals.groupBy(*_SLOT_KEYS).agg(
        count("*").alias("count"),
        sort_array(collect_list(when(col("ahead") < size, arrival_time))).alias("head"),
        sort_array(collect_list(when(col("behind") < size, arrival_time))).alias(
            "tail"
        ),
    )
    sorted_df = summaries.repartition("connection_id").sortWithinPartitions(*_SLOT_KEYS)
    simulate = partial(_simulate_flushes, size=size, interval=micros(interval))
    return sorted_df.mapInArrow(
        simulate, ", ".join(f"{column} bigint" for column in _BOUNDARY_COLUMNS)
    )


def _assign_batches(arrivals: DataFrame, boundaries: DataFrame, size: int) -> DataFrame:
    message_offset = col("ahead") - col("leading")
    is_leading = message_offset < 0
    batch_offset = when(is_leading, 0).otherwise(
        integer_divide(message_offset, size) + 1
    )
    deadline = when(is_leading, col("due")).otherwise(col("next_due"))
    return lookup_join(arrivals, boundaries, _SLOT_KEYS, "inner").withColumns(
        {"batch_no": col("batch_no") + batch_offset, "due": deadline}
    )


def _simulate_flushes(
    summaries: Iterable[pa.RecordBatch], size: int, interval: int
) -> Iterator[pa.RecordBatch]:
    slots = (slot for record_batch in summaries for slot in record_batch.to_pylist())
    boundaries = (
        boundary
        for _, connection_slots in groupby(slots, itemgetter("connection_id"))
        for boundary in _simulate_connection_flushes(connection_slots, size, interval)
    )
    for chunk in batched(boundaries, 10_000):
        columns = [pa.array(column, pa.int64()) for column in zip(*chunk, strict=True)]
        yield pa.record_batch(columns, names=list(_BOUNDARY_COLUMNS))


def _simulate_connection_flushes(
    slots: Iterable[dict], size: int, interval: int
) -> Iterator[tuple[int, ...]]:
    """Simulate one connection's flushes in slot order, yielding one boundary row per slot."""
    batch_no, num_buffered, deadline = 0, 0, None
    for slot in slots:
        head = slot["head"]
        tail = slot["tail"]
        num_messages = slot["count"]
        if deadline is None:
            deadline = head[0] + interval
        elif num_buffered and deadline <= head[0]:
            # The open batch from earlier slots timed out before this slot's first message.
            num_buffered, deadline = 0, deadline + interval
        if not num_buffered:
            batch_no += 1

        # After an idle period the deadline has passed, so the first message is flushed on arrival
        # as a single-message batch.
        deadline = next_deadline = max(deadline, head[0])
        num_leading = min(max(bisect_left(head, deadline), 1), size - num_buffered)
        num_buffered += num_leading
        if num_buffered == size:
            num_buffered = 0
            next_deadline = head[num_leading - 1] + interval
        elif deadline <= tail[-1]:
            num_buffered = 0
            next_deadline = deadline + interval

        num_full_batches, remainder = divmod(num_messages - num_leading, size)
        if num_full_batches:
            next_deadline = tail[-1 - remainder] + interval

        yield slot["connection_id"], slot[
            "slot"
        ], batch_no, num_leading, deadline, next_deadline
        batch_no += num_full_batches + (remainder > 0)
        num_buffered = num_buffered + remainder
        deadline = next_deadline
