"""Connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count

from rideflow.operators.joins import lookup_join
from rideflow.sources.scratch import IterationState, checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with the smallest node ID in its ``component``.

    The smallest node of each component is omitted from the result. Uses the alternating
    large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014), in which high-degree nodes are only ever aggregated or looked up.
    """
    edges = edges.filter("source != target")
    links = edges.selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS parent"
    )
    state = IterationState()
    links = state.advance(links)
    while not _is_star_forest(links):
        links = state.advance(_small_star(checkpoint(_large_star(links))))
    return links.withColumnRenamed("parent", "component")


def _min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(links: DataFrame) -> DataFrame:
    """Apply the large-star step: link each node to its parent's minimum parent."""
    grandparents = _min_parents(links).withColumnRenamed("node", "parent")
    joined_df = lookup_join(links, grandparents, ["parent"])
    return joined_df.select(
        "node", coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Apply the small-star step: link each node and its other parents to its minimum parent."""
    return (
        lookup_join(links, _min_parents(links), ["node"], "inner")
        .selectExpr("if(parent = least, node, parent) AS node", "least AS parent")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has degree 1."""
    return (
        links.selectExpr("stack(2, node, true, parent, false) AS (node, has_parent)")
        .groupBy("node")
        .agg(bool_or("has_parent").alias("has_parent"), count("*").alias("links"))
        .filter("has_parent AND links > 1")
        .isEmpty()
    )
