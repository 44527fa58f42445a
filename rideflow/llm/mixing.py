"""Mix sources to target weights using full epochs plus a weighted sample for the remainder.

Sampling follows Efraimidis and Spirakis ("Weighted Random Sampling with a Reservoir", 2006): each
document gets an exponential random key divided by its quality, and documents are selected in key
order until the source's budget is reached. Everything runs in the JVM, and no single task has to
process an entire source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    log,
    regexp_count,
    try_divide,
    when,
)

from rideflow.functions.numbers import finite_or_null, total
from rideflow.llm.corpus import sanitized_text, uniform_hash
from rideflow.operators.joins import broadcast_if_small, lookup_join
from rideflow.operators.running import (
    over_preceding,
    over_following,
    running_aggregates,
)
from rideflow.sources.scratch import checkpoint, checkpoint_and_aggregate, stored


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))


def prose_ratio(text: Column) -> Column:
    """Score quality as the fraction of letters and whitespace, penalizing markup and noise."""
    non_prose_count = regexp_count(text, lit(r"[^\p{L}\p{M}\s]"))
    return 1 - try_divide(non_prose_count, length(text))


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, sorted with nulls last."""
    sources = checkpoint(
        documents.select("source", isnull("source").alias("is_null")).distinct()
    )
    ranked = running_aggregates(
        sources, [], ["is_null", "source"], rank=over_preceding(F.sum, lit(1))
    )
    cycle_index = (coalesce("rank", lit(0)) % len(cycle)).cast("int")
    return ranked.select("source", get(lit(list(cycle)), cycle_index).alias("weight"))


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget: float | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document the mix includes. Requires a ``source`` column.

    ``budget`` uses the same unit as ``size`` (words by default) and defaults to the corpus size.
    It is allocated to sources by ``weight``, capped at ``max_epochs`` times their ``source_size``,
    with any excess redistributed to the others. Documents are never split, so the sum of ``taken``
    is within half a document of the source's ``target``. The result is deterministic per seed.

    Null is treated as a regular source, and sources without a positive weight get no budget. A
    null text or size counts as 0. Rows without a positive ``quality`` are sampled last. Duplicate
    rows are each counted, and rows that share an id, including null, get the same random value.
    """
    size = word_count(sanitized_text()) if size is None else size
    quality = prose_ratio(sanitized_text()) if quality is None else quality
    doc_stats = stored(
        documents.select(
            col("doc_id").cast("long"),
            "source",
            greatest(size.cast("long"), lit(0)).alias("size"),
            quality.cast("double").alias("quality"),
        )
    )
    targets = broadcast_if_small(
        _source_targets(doc_stats, weights, budget, max_epochs)
    )

    exp_variate = -log(uniform_hash(lit(seed), "doc_id"))
    sampling_key = coalesce(
        exp_variate / _positive_or_null("quality"), lit(float("inf"))
    )
    ranked = running_aggregates(
        doc_stats.withColumns({"key": sampling_key, "wait": exp_variate}),
        ["source"],
        ["key", "wait", "size"],
        ahead=over_preceding(F.sum, col("size")),
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - epochs * col("source_size")
    is_sampled = coalesce("ahead", lit(0)) + col("size") / 2 < remainder
    copies = epochs + is_sampled.cast("long")
    return lookup_join(ranked, targets, ["source"], "inner", match_nulls=True).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "source",
    )


def _source_targets(
    doc_stats: DataFrame, weights: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Compute ``source_size`` and ``target`` for each ``source`` using water-filling.

    Sources reach their caps in order of size per unit weight. Each source gives a candidate level
    by assuming all earlier sources are capped and the rest share the remaining budget. The true
    level is the maximum of these candidates.
    """
    weights = weights.groupBy("source").agg(
        F.max(_positive_or_null("weight")).alias("weight")
    )
    sizes = doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources, corpus_size = checkpoint_and_aggregate(
        lookup_join(sizes, weights, ["source"], match_nulls=True), total("source_size")
    )
    cap = col("source_size") * max_epochs
    candidates = running_aggregates(
        sources.dropna(subset="weight").withColumn("reach", cap / col("weight")),
        [],
        ["reach", "source"],
        spent=over_preceding(F.sum, cap),
        sharing=over_following(F.sum, col("weight")),
    ).fillna(0, ["spent", "sharing"])
    remaining = lit(corpus_size if budget is None else budget) - col("spent")
    (level,) = candidates.agg(
        F.max(remaining / (col("weight") + col("sharing")))
    ).first()
    allocation = coalesce("weight", lit(0.0)) * max(level or 0.0, 0.0)
    return sources.select(
        "source", "source_size", least(allocation, cap).alias("target")
    )


def _positive_or_null(column: str) -> Column:
    value = finite_or_null(col(column).cast("double"))
    return when(value > 0, value)
