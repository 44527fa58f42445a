"""Two-dimensional k-means (Lloyd's algorithm), fitted for many groups in parallel.

Points and centroids have a group key column, ``y`` and ``x``. A group's sum of squared errors
never increases between iterations, so the final error is at most that of the initial centroids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_list,
    count_if,
    expr,
    get,
    hypot,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from rideflow.operators.joins import lookup_join
from rideflow.sources.scratch import IterationState


def fit_centroids(
    points: DataFrame,
    initial_centroids: DataFrame,
    key: str,
    max_k: int,
    tolerance: float,
) -> DataFrame:
    """Update each group's centroids until all are within ``tolerance`` of their cluster means.

    A group must have at most ``max_k`` initial centroids. Returns the centroids, numbered in
    (y, x) order, with the cluster size in ``points``. Ties go to the lower-numbered centroid.

    Each iteration is one lookup join and one partial aggregation, so a large group is distributed
    across many tasks. Converged groups are excluded from later iterations.
    """
    state = IterationState()
    centroids = sort_array(collect_list(struct("y", "x")))
    initial_groups = state.advance(
        initial_centroids.groupBy(key).agg(centroids.alias("centres"))
    )
    groups = state.advance(_compute_cluster_stats(points, initial_groups, key, max_k))
    has_converged = col("largest_move") <= tolerance
    while not groups.filter(~has_converged).isEmpty():
        active_groups = groups.filter(~has_converged).select(
            key, sort_array("means").alias("centres")
        )
        updated_groups = _compute_cluster_stats(points, active_groups, key, max_k)
        groups = state.advance(groups.filter(has_converged).unionByName(updated_groups))
    return groups.select(key, "sizes", posexplode("centres")).selectExpr(
        key, "pos + 1 AS centre_no", "col.*", "sizes[pos] AS points"
    )


def _assign_nearest_centroid(
    points: DataFrame, groups: DataFrame, key: str, max_k: int
) -> DataFrame:
    """Assign each point the index of the nearest centroid in its group's ``centres`` array."""
    y, x = col("y"), col("x")
    centroids = [get("centres", i) for i in range(max_k)]
    squared_distances = array(
        *(F.pow(y - c["y"], 2) + F.pow(x - c["x"], 2) for c in centroids)
    )
    return (
        lookup_join(points, groups, [key], "inner")
        .withColumn("squares", squared_distances)
        .selectExpr(
            key, "y", "x", "array_position(squares, array_min(squares)) - 1 AS nearest"
        )
    )


def _compute_cluster_stats(
    points: DataFrame, groups: DataFrame, key: str, max_k: int
) -> DataFrame:
    """Return each group's centroids, cluster sizes, cluster means and largest centroid shift."""
    cluster_masks = [col("nearest") == i for i in range(max_k)]
    y, x = col("y"), col("x")
    means = (
        struct(avg(when(is_member, y)).alias("y"), avg(when(is_member, x)).alias("x"))
        for is_member in cluster_masks
    )
    cluster_stats = (
        _assign_nearest_centroid(points, groups, key, max_k)
        .groupBy(key)
        .agg(
            array(*map(count_if, cluster_masks)).alias("sizes"),
            array(*means).alias("means"),
        )
    )
    # An empty cluster keeps its current centroid.
    new_centroids = expr(
        "transform(centres, (centre, n) -> if(sizes[n] > 0, means[n], centre))"
    )
    shifts = zip_with(
        "centres", "means", lambda a, b: hypot(a["y"] - b["y"], a["x"] - b["x"])
    )
    return (
        groups.join(cluster_stats, key)
        .withColumn("means", new_centroids)
        .withColumn("largest_move", array_max(shifts))
    )
