"""Multi-source shortest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit, struct

from rideflow.operators.joins import lookup_join
from rideflow.sources.scratch import IterationState, stored


def shortest_paths(edges: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Return the shortest path ``length`` and hop count (``legs``) for each reachable ``node``.

    Ties are broken by fewest hops. Each edge's ``length`` must be a non-negative integer. Each
    iteration relaxes only the outgoing edges of nodes whose label improved in the previous one.
    """
    edges = stored(edges.selectExpr("source AS node", "target", "length AS step"))
    labels = source_nodes.selectExpr(
        "node", "0L AS length", "0L AS legs", "true AS is_new"
    )
    state, improved = IterationState(), True
    while improved:
        frontier_edges = lookup_join(edges, labels.filter("is_new"), ["node"], "inner")
        labels, improved = state.advance_and_measure(
            labels.withColumn("is_new", lit(False))
            .union(
                frontier_edges.selectExpr("target", "length + step", "legs + 1", "true")
            )
            .groupBy("node")
            .agg(F.min(struct("length", "legs", "is_new")).alias("best"))
            .select("node", "best.*"),
            count_if("is_new"),
        )
    return labels.drop("is_new")
