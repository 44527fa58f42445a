"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from rideflow.functions.numbers import total
from rideflow.operators.joins import broadcast_if_small, lookup_join
from rideflow.sources.scratch import IterationState, stored

# Chain iterations in one plan, since materializing the scores costs more than propagating them.
_STEPS_PER_PASS = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from distinct edges with a ``weight``.

    Teleportation and dangling nodes both distribute rank uniformly. The scores are therefore
    proportional to the solution of ``x = 1 + damping * inflow(x)``, and a final normalization
    accounts for both.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    damped_weight = (damping * col("weight") / col("outgoing")).alias("share")
    transitions = lookup_join(edges, out_weights, ["source"]).withColumnRenamed(
        "source", "node"
    )
    transitions = broadcast_if_small(
        transitions.select("node", "target", damped_weight)
    )
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    base_scores = stored(nodes.withColumn("score", lit(1.0)))

    state = IterationState()
    scores = base_scores
    score_sum = 0.0
    while True:
        for _ in range(_STEPS_PER_PASS):
            inflow = lookup_join(transitions, scores, ["node"], "inner").selectExpr(
                "target", "share * score"
            )
            scores = (
                base_scores.union(inflow)
                .groupBy("node")
                .agg(F.sum("score").alias("score"))
            )
        previous_sum = score_sum
        scores, score_sum = state.advance_and_measure(scores, total("score"))
        # Scores never decrease, so the increase in their sum equals the L1 norm of the change.
        if score_sum - previous_sum <= tolerance * score_sum:
            return scores.withColumn("score", col("score") / score_sum)
