"""Group near duplicates by SimHash, using a Gray-code-ordered index to find every match.

Distinct fingerprints are bucketed so that any two within the Hamming distance threshold share a
bucket. Each bucket is sorted by Gray rank and split into bounded-size pages, the top level of the
index. Spark prunes page pairs by their shared bit patterns, and tasks search each page's subtree
and the remaining pairs. This spreads a skewed bucket across many tasks without missing a match.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
)

from rideflow.llm.corpus import Batches, map_texts, split_batch
from rideflow.llm.gray_index import TreeLevel, find_component_roots
from rideflow.operators.graphs import connected_components
from rideflow.operators.joins import lookup_join
from rideflow.sources.scratch import stored

_BITS = 64
_HASH_SEED = 42

# Target number of fingerprints per bucket, assuming a uniform distribution.
_TARGET_BUCKET_SIZE = 2048
_FINGERPRINT_BATCH_SIZE = 2**16

# Pages are keyed by their first rank. A root is the first member of a component within the page.
_PAGE_SCHEMA = """
    deal int, bucket long, rank long, mask long, pattern long,
    members array<long>, roots array<long>"""


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 8192,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (lowest connected ID).

    Fingerprints match if their Hamming distance is at most ``max_distance``. Null and blank texts
    have fingerprint zero, which matches like any other. Duplicate rows are preserved. Rows with a
    null ID are grouped as usual; a component of only such rows has a null ``component_id``.
    """
    doc_fingerprints = stored(compute_fingerprints(documents, shingle_words))
    fingerprints = stored(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = find_fingerprint_links(fingerprints, max_distance, page_size)
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")

    def with_component(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, components, ["fingerprint"])
        return joined.withColumn("component", coalesce("component", "fingerprint"))

    min_doc_id = F.min("first_id").alias("component_id")
    component_ids = with_component(fingerprints).groupBy("component").agg(min_doc_id)
    labelled = lookup_join(
        with_component(doc_fingerprints), component_ids, ["component"], "inner"
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def compute_fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, the bitwise majority of its shingle hashes.

    Text is lowercased (ASCII only) and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """

    def hash_texts(texts: pa.StringArray) -> list[tuple[int]]:
        return [
            (_simhash(text, shingle_words),)
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    return map_texts(documents, hash_texts, "fingerprint long")


def find_fingerprint_links(
    fingerprints: DataFrame, max_distance: int, page_size: int = 8192
) -> DataFrame:
    """Return edges (``source``, ``target``) between the given distinct fingerprints.

    The edges produce the same connected components as the full set of matching pairs.
    """
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {_BITS // 2 - 1}")
    masks = bucket_masks(fingerprints.count(), max_distance)
    bucket_keys = array(
        *(col("fingerprint").bitwiseAND(lit(mask).cast("long")) for mask in masks)
    )
    sort_cols = ["deal", "bucket", "rank"]
    pages = stored(
        with_gray_rank(fingerprints)
        .select("fingerprint", "rank", posexplode(bucket_keys).alias("deal", "bucket"))
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(_build_pages, page_size=page_size, max_distance=max_distance),
            _PAGE_SCHEMA,
        )
    )
    intra_page_edges = pages.select(inline(arrays_zip("members", "roots"))).filter(
        "members != roots"
    )
    cross_page_edges = _candidate_page_pairs(pages, max_distance).mapInArrow(
        partial(_link_pages, max_distance=max_distance), "source long, target long"
    )
    return cross_page_edges.union(intra_page_edges)


def with_gray_rank(df: DataFrame) -> DataFrame:
    """Add ``rank``, a sort key for the position of ``fingerprint`` in the reflected Gray code."""
    df = df.withColumn("rank", col("fingerprint"))
    rank = col("rank")
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn("rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift)))
    return df.withColumn("rank", rank.bitwiseXOR(-(2 ** (_BITS - 1))))


def bucket_masks(count: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that fingerprints within ``max_distance`` agree on at least one.

    With ``max_distance + n`` blocks of bits, at least n blocks must match. A larger n replicates
    each fingerprint into more, smaller buckets; the matches found are the same for any n.
    """
    matching_blocks = 1
    while count > _TARGET_BUCKET_SIZE << (
        _BITS * matching_blocks // (max_distance + matching_blocks)
    ):
        matching_blocks += 1
    bits = np.left_shift(1, np.arange(_BITS, dtype=np.int64))
    block_masks = [
        int(block.sum())
        for block in np.array_split(bits, max_distance + matching_blocks)
    ]
    return [sum(subset) for subset in combinations(block_masks, matching_blocks)]


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _FINGERPRINT_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _FINGERPRINT_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _build_pages(batches: Batches, *, page_size: int, max_distance: int) -> Batches:
    """Split sorted fingerprints into pages and find the connected components within each."""
    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        is_page_start = np.arange(len(batch)) % page_size == 0
        for key in (batch["deal"].to_numpy(), batch["bucket"].to_numpy()):
            is_page_start[1:] |= key[1:] != key[:-1]
        pages = TreeLevel(values, np.flatnonzero(is_page_start))
        roots = values[
            find_component_roots(values.view(np.uint64), pages.starts, max_distance)
        ]
        split_by_page = partial(
            pa.ListArray.from_arrays, np.append(pages.starts, len(batch))
        )
        yield (
            batch.select(["deal", "bucket", "rank"])
            .take(pages.starts)
            .append_column("mask", pa.array(pages.mask))
            .append_column("pattern", pa.array(pages.pattern))
            .append_column("members", split_by_page(values))
            .append_column("roots", split_by_page(roots))
        )


def _candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return members and roots for each page pair in a bucket whose bit patterns allow a match."""
    headers = pages.select("deal", "bucket", "rank", "mask", "pattern")
    other_headers = headers.toDF(
        "deal", "bucket", "other_rank", "other_mask", "other_pattern"
    )
    min_distance = expr("bit_count((pattern ^ other_pattern) & mask & other_mask)")
    pairs = headers.join(other_headers, ["deal", "bucket"])
    pairs = pairs.filter(
        (col("rank") < col("other_rank")) & (min_distance <= max_distance)
    )
    contents = pages.select("deal", "rank", struct("members", "roots").alias("page"))
    return (
        pairs.join(contents, ["deal", "rank"])
        .join(contents.toDF("deal", "other_rank", "other_page"), ["deal", "other_rank"])
        .select(array("page", "other_page").alias("pair"))
        .select("pair.members", "pair.roots")
    )


def _link_pages(batches: Batches, *, max_distance: int) -> Batches:
    """Yield edges between component roots whose members match across a page pair."""
    for batch in batches:
        sizes = pc.list_value_length(pc.list_element(batch["members"], 0))
        for pairs in split_batch(batch, sizes, _FINGERPRINT_BATCH_SIZE):
            pages = pairs["members"].flatten()
            labels = pairs["roots"].flatten().flatten()
            values = pages.flatten().to_numpy().view(np.uint64)
            labels = labels.to_numpy()
            starts = pages.offsets.to_numpy()[:-1] - pages.offsets[0].as_py()
            _, first_idx, inverse = np.unique(
                labels, return_index=True, return_inverse=True
            )
            left = np.arange(0, len(pages), 2)
            roots = find_component_roots(
                values, starts, max_distance, (left, left + 1), first_idx[inverse]
            )
            merged_idx = first_idx[roots[first_idx] != first_idx]
            yield pa.record_batch(
                {"source": labels[merged_idx], "target": labels[roots[merged_idx]]}
            )
