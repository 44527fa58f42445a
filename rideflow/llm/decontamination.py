"""Detect benchmark items in documents, even if their numbers, names and units were changed.

Documents and items are converted to templates and joined on the hashes of their sliding windows.
A match counts only if it fills the item's slots consistently. Everything runs in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    isnotnull,
    least,
    lit,
    lower,
    max_by,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from rideflow.llm.corpus import select_id_and_text, sanitized_text
from rideflow.llm.templates import template_spans, template_windows
from rideflow.operators.joins import KeySet, broadcast_if_small, lookup_join
from rideflow.sources.scratch import stored

# Fits the window hashes of a few hundred thousand items. Above this, all windows are shuffled.
_MAX_KEY_BROADCAST_BYTES = 2**29


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a document contains a benchmark item."""

    # Number of consecutive words that must match the item's template.
    window: int = 8
    # Minimum fraction of the item's words that matching windows must cover.
    min_coverage: float = 0.5
    # Covering this many words overrides min_coverage. 13 is the usual contamination threshold.
    enough_words: int = 13
    # How close to one-to-one the mapping from item values to document values must be.
    min_consistency: float = 0.8
    # Minimum item length in words; anything shorter is ignored as a common phrase.
    # Items shorter than the window must match in full.
    shortest_item: int = 5


def find_benchmark_leaks(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` where the document contains the item.

    ``coverage`` is the fraction of the item that matched. ``changed_slots`` is the number of
    replaced values, so 0 means an unmodified copy. Case, spacing and punctuation are ignored.

    Where an item is mostly numbers, names and units, replaced values match only if the whole
    template does, including all fixed words. An item with no fixed words matches only its own
    values.

    Null or empty texts and items shorter than ``rule.shortest_item`` never match. Documents that
    share an id, including null, are evaluated together. Items that share an id are matched
    separately and reported once.
    """
    items = _item_windows(benchmark, rule)
    (widths,) = items.agg(collect_set("item.width")).first()
    windows = template_windows(
        select_id_and_text(documents), *sorted(widths or [rule.window])
    )
    items = items.join(
        items.groupBy("item").agg(_covered_word_count().alias("item_size")), "item"
    )
    # The join keys can still be broadcast when the full benchmark windows are too large.
    keys = KeySet(items, "key", broadcast_bytes=_MAX_KEY_BROADCAST_BYTES)
    hits = lookup_join(keys.keep(windows), broadcast_if_small(items), ["key"], "inner")

    # Inserting or deleting a word shifts later offsets, so one copy may have several alignments.
    alignments = _align_hits(hits).filter(col("consistency") >= rule.min_consistency)
    window_matches = (
        alignments.withColumn("item_start", explode("item_starts"))
        .groupBy("doc_id", "item", "item_size")
        .agg(_covered_word_count().alias("covered"), F.max("changed").alias("changed"))
        .withColumn("coverage", col("covered") / col("item_size"))
    )
    is_leak = (col("coverage") >= rule.min_coverage) | (
        col("covered") >= rule.enough_words
    )
    full_matches = _match_whole_items(
        select_id_and_text(documents), _slot_heavy_items(benchmark, rule), rule
    )
    match_score = struct("coverage", -col("changed"))
    return (
        window_matches.filter(is_leak)
        .select("doc_id", "item.item_id", "coverage", "changed")
        .unionByName(full_matches)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("coverage").alias("coverage"),
            max_by("changed", match_score).alias("changed_slots"),
        )
    )


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's ``contaminated`` flag, leaked ``items`` count and highest-coverage item.

    Edge cases are handled as in :func:`find_benchmark_leaks`. Duplicate rows are preserved.
    """
    sort_key = struct(-col("coverage"), "item_id", "coverage", "changed_slots")
    leaks = find_benchmark_leaks(documents, benchmark, rule).groupBy("doc_id")
    leaks = leaks.agg(count("*").alias("items"), F.min(sort_key).alias("worst"))
    doc_ids = select_id_and_text(documents).select("doc_id")
    return lookup_join(doc_ids, leaks, ["doc_id"], match_nulls=True).select(
        "doc_id",
        isnotnull("items").alias("contaminated"),
        coalesce("items", lit(0)).alias("items"),
        "worst.item_id",
        coalesce("worst.coverage", lit(0.0)).alias("coverage"),
        "worst.changed_slots",
    )


def _case_variants(benchmark: DataFrame) -> DataFrame:
    """Return the original and lowercase ``text`` of each ``item``.

    The lowercase variant is needed because names cannot be detected in a single-case copy.
    """
    variants = array_distinct(array(sanitized_text(), lower(sanitized_text())))
    item = struct("item_id", xxhash64(sanitized_text()).alias("text_hash"))
    return benchmark.select(item.alias("item"), explode(variants).alias("text"))


def _full_windows(items: DataFrame, rule: LeakRule) -> DataFrame:
    """Return windows of ``rule.window`` words, or a single whole-item window for shorter items."""
    windows = template_windows(
        items, *range(rule.shortest_item, rule.window), rule.window
    )
    return windows.filter(col("is_whole") | (col("width") == rule.window))


def _item_windows(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the distinct windows of each item, keeping the first occurrence."""
    occurrence = struct(
        col("start").alias("item_start"), col("values").alias("item_values")
    )
    return stored(
        _full_windows(_case_variants(benchmark), rule)
        .withColumn("item", col("item").withField("width", col("width")))
        .groupBy("item", "key")
        .agg(F.min(occurrence).alias("first"))
        .select("item", "key", "first.*")
    )


def _slot_heavy_items(benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    """Return the full ``shape`` and ``item_values`` of items that have a slot-heavy window.

    Each item is looked up by its ``anchor``, the window with the most fixed words.
    """
    items = _case_variants(benchmark).withColumn("spelling", xxhash64("text"))
    anchor = struct("fixed_words", "start", "width", "shape", "text_size")
    anchors = (
        _full_windows(items.select("spelling", "text"), rule)
        .groupBy("spelling")
        .agg(
            F.max(anchor).alias("anchor"),
            bool_or("is_slot_heavy").alias("is_slot_heavy"),
        )
        .filter(col("is_slot_heavy") & (col("anchor.fixed_words") > 0))
    )
    full_span = struct(lit(1).alias("start"), col("anchor.text_size").alias("width"))
    items = template_spans(
        items.join(anchors, "spelling").withColumn("spans", array(full_span))
    )
    return stored(
        items.selectExpr("item.item_id", "anchor", "shape", "values AS item_values")
    )


def _match_whole_items(texts: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    """Find documents that match an item's full shape with consistent slot values.

    Items can be any length, so only the spans around anchor matches are hashed.
    """
    (widths,) = items.agg(collect_set("anchor.width")).first()
    # Avoid rescanning the documents when there are no items to match.
    texts = texts if widths else texts.limit(0)
    windows = template_windows(texts, *sorted(widths or [rule.window]))
    anchors = items.selectExpr(
        "anchor.shape", "anchor.start - 1 AS lead", "anchor.text_size"
    )
    hits = lookup_join(
        windows.select("doc_id", "start", "shape"),
        broadcast_if_small(anchors.distinct()),
        ["shape"],
        "inner",
    )
    span = expr("struct(start - lead AS start, text_size AS width)")
    spans = broadcast_if_small(
        hits.groupBy("doc_id").agg(collect_set(span).alias("spans"))
    )
    candidates = template_spans(
        lookup_join(texts, spans, ["doc_id"], "inner", match_nulls=True)
    )
    matches = lookup_join(candidates, items, ["shape"], "inner")
    bindings = array_distinct(arrays_zip("item_values", "values"))
    return (
        _with_consistency(matches.withColumn("bindings", bindings))
        .filter(col("consistency") >= rule.min_consistency)
        .select("doc_id", "item_id", lit(1.0).alias("coverage"), "changed")
    )


def _align_hits(hits: DataFrame) -> DataFrame:
    """Group hits by document, item and word offset, and score each group's slot consistency."""
    bindings = arrays_zip("item_values", "values")
    offset = col("start") - col("item_start")
    alignments = hits.groupBy(
        "doc_id", "item", "item_size", offset.alias("offset")
    ).agg(
        collect_set("item_start").alias("item_starts"),
        array_distinct(flatten(collect_set(bindings))).alias("bindings"),
    )
    return _with_consistency(alignments)


def _with_consistency(alignments: DataFrame) -> DataFrame:
    """Add ``consistency`` and ``changed`` from the (item value, document value) ``bindings``.

    ``consistency`` is 1 for a one-to-one mapping and decreases as values are bound to more than
    one value on the other side.
    """
    counts = (
        size(array_distinct(f"bindings.{side}")) for side in ("item_values", "values")
    )
    changed = F.filter(
        "bindings", lambda binding: binding["item_values"] != binding["values"]
    )
    return alignments.withColumns(
        {
            "consistency": coalesce(
                try_divide(least(*counts), size("bindings")), lit(1)
            ),
            "changed": size(changed),
        }
    )


def _covered_word_count() -> Column:
    """Return an aggregate that counts the item words covered by the windows at ``item_start``."""
    width = col("item.width")
    spans = transform(
        collect_set("item_start"), lambda pos: sequence(pos, pos + width - 1)
    )
    return size(array_distinct(flatten(spans)))
