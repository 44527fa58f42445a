"""Sort the messages of reply trees into reading order (preorder), at any tree depth or width.

A short thread is collected into one row, where its messages are sorted by their paths from the
root. A long thread gets the same order from a distributed Euler tour, which enters and exits every
message once. Each step's successor is derived from parent and sibling links alone. Pointer jumping
then counts the remaining steps, doubling the jump distance in every iteration (Tarjan and Vishkin,
"An Efficient Parallel Biconnectivity Algorithm", 1985). No step has two predecessors, so no join
has a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    get,
    inline,
    lit,
    shiftright,
    size,
    sort_array,
    stack,
    struct,
    transform,
    try_element_at,
    when,
)

from rideflow.functions.numbers import zero_if_null
from rideflow.operators.frames import union_all
from rideflow.operators.joins import lookup_join
from rideflow.operators.running import (
    over_preceding,
    over_following,
    running_aggregates,
)
from rideflow.sources.scratch import stored

SHORT_THREAD_THRESHOLD = 1000


def with_reading_order(
    messages: DataFrame, short_thread_threshold: int = SHORT_THREAD_THRESHOLD
) -> DataFrame:
    """Add zero-based ``position`` and ``depth``, and the parent's position as ``reply_to``.

    Each message has a ``thread`` and a ``key`` that is unique within it. Its parent is the message
    whose key equals its ``original`` (which must be a lower key), falling back to the previous
    message. The order is depth-first, with replies visited in key order.
    """
    thread_sizes = messages.groupBy("thread").count()
    long_threads = stored(
        thread_sizes.filter(col("count") > short_thread_threshold).select("thread")
    )
    if long_threads.isEmpty():
        return _order_by_paths(messages)
    short_df, long_df = (
        lookup_join(messages, long_threads, ["thread"], how) for how in ("anti", "semi")
    )
    return _order_by_paths(short_df).unionByName(_order_by_euler_tour(long_df))


def _order_by_paths(messages: DataFrame) -> DataFrame:
    def append_path(paths: Column, original: Column) -> Column:
        parent_index = (
            coalesce(array_position("keys", original).cast("int"), size(paths)) - 1
        )
        path = array_append(coalesce(get(paths, parent_index), array()), size(paths))
        return array_append(paths, path)

    message = struct("key", *messages.drop("thread", "key").columns)
    paths = aggregate(
        "messages.original", array().cast("array<array<int>>"), append_path
    )

    def build_ordered_message(path: Column, position: Column) -> Column:
        reply_to = array_position("numbers", try_element_at(path, lit(-2))) - 1
        return (
            get("messages", element_at(path, -1))
            .withField("position", position.cast("long"))
            .withField("depth", size(path).cast("long") - 1)
            .withField("reply_to", reply_to)
        )

    return (
        messages.groupBy("thread")
        .agg(sort_array(collect_list(message)).alias("messages"))
        .withColumn("keys", col("messages.key"))
        .withColumn("paths", sort_array(paths))
        .withColumn("numbers", transform("paths", lambda path: element_at(path, -1)))
        .select("thread", inline(transform("paths", build_ordered_message)))
    )


def _order_by_euler_tour(messages: DataFrame) -> DataFrame:
    replies = stored(_with_parents(messages))
    steps = stored(_build_euler_tour(replies))
    (max_thread_size,) = steps.agg(F.max("size")).first()
    finished_steps, jump_distance = [], 1
    while jump_distance < 2 * max_thread_size:
        is_finished = 2 * col("size") <= jump_distance
        finished_steps.append(steps.filter(is_finished))
        steps = stored(_jump_pointers(steps.filter(~is_finished)))
        jump_distance = 2 * jump_distance
    positions = (
        union_all([*finished_steps, steps])
        .filter(col("step") % 2 == 0)
        .select(
            "thread",
            shiftright("step", 1).alias("number"),
            (col("size") - col("entries")).alias("position"),
            (col("exits") - col("entries")).alias("depth"),
        )
    )
    parent_positions = positions.selectExpr(
        "thread", "number AS parent", "position AS reply_to"
    )
    ordered = lookup_join(
        replies.join(positions, ["thread", "number"]),
        parent_positions,
        ["thread", "parent"],
    )
    return ordered.drop("number", "size", "parent")


def _with_parents(messages: DataFrame) -> DataFrame:
    """Add each message's ``number`` in its thread, its ``parent`` number and the thread ``size``."""
    one, number = lit(1), zero_if_null("number")
    counts = {"number": over_preceding(F.sum, one), "size": over_following(F.sum, one)}
    numbered = stored(
        running_aggregates(messages, ["thread"], ["key"], **counts).withColumns(
            {"number": number, "size": number + 1 + zero_if_null("size")}
        )
    )
    parent_lookup = numbered.selectExpr("thread", "key AS original", "number AS parent")
    parent = coalesce("parent", when(number > 0, number - 1))
    return lookup_join(numbered, parent_lookup, ["thread", "original"]).withColumn(
        "parent", parent
    )


def _build_euler_tour(messages: DataFrame) -> DataFrame:
    """Return each ``step`` and its successor ``next``. Step 2n enters message n; 2n + 1 exits it."""

    def entry_step(number_col: str) -> Column:
        return 2 * col(number_col)

    def exit_step(number_col: str) -> Column:
        return 2 * col(number_col) + 1

    number = col("number")
    siblings = stored(
        running_aggregates(
            messages.select("thread", "size", "number", "parent"),
            ["thread", "parent"],
            ["number"],
            elder=over_preceding(F.max, number),
            younger=over_following(F.min, number),
        )
    )
    first_children = siblings.filter("elder IS NULL")
    first_children = first_children.selectExpr(
        "thread", "parent AS number", "number AS child"
    )
    entry_link = [
        entry_step("number"),
        coalesce(entry_step("child"), exit_step("number")),
    ]
    exit_link = [
        exit_step("number"),
        coalesce(entry_step("younger"), exit_step("parent")),
    ]
    return (
        siblings.join(first_children, ["thread", "number"], "left")
        .select(
            "thread",
            "size",
            stack(lit(2), *entry_link, *exit_link).alias("step", "next"),
        )
        .withColumns({"entries": 1 - col("step") % 2, "exits": col("step") % 2})
    )


def _jump_pointers(steps: DataFrame) -> DataFrame:
    """Add the successor's counts to each unfinished step and advance its ``next`` pointer."""
    successors = steps.selectExpr(
        "thread", "step AS next", "struct(next, entries, exits) AS ahead"
    )
    totals = {name: col(name) + col(f"ahead.{name}") for name in ("entries", "exits")}
    advanced = steps.join(successors, ["thread", "next"]).withColumns(totals)
    advanced = advanced.withColumn("next", col("ahead.next")).drop("ahead")
    return steps.filter("next IS NULL").unionByName(advanced)
