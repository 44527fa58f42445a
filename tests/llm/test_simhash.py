import random
import re

import numpy as np
import pytest
import xxhash

from rideflow.llm import queries
from rideflow.llm.gray_index import find_component_roots
from rideflow.llm.simhash import (
    bucket_masks,
    find_fingerprint_links,
    find_near_duplicates,
    with_gray_rank,
)
from tests.llm.support import make_corpus, documents, edge_case_rows, generate_text
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    read_table_rows,
    collect_sorted_values,
)


def simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(adjacency: np.ndarray) -> list[int]:
    labels = np.arange(len(adjacency))
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


def brute_force_components(fingerprints: list[int], distance: int = 4) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    return reference_components(np.bitwise_count(values[:, None] ^ values) <= distance)


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct fingerprints that form chains and dense clusters.

    Each step flips 1 to 7 bits to cover both sides of the Hamming distance threshold.
    """
    rng = random.Random(count)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        base = rng.choice(
            [
                fingerprints[0],
                fingerprints[-1],
                rng.choice(fingerprints),
                rng.getrandbits(64),
            ]
        )
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    return list(dict.fromkeys(fingerprints))


def make_signed_fingerprints(spark, fingerprints: list[int]):
    values = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return make_df(
        spark, "fingerprint bigint", [{"fingerprint": value} for value in values]
    )


def test_ranks_follow_gray_code_order(spark):
    codes = [rank ^ rank >> 1 for rank in sorted(generate_clustered_fingerprints(200))]
    ranked = collect_sorted_values(
        with_gray_rank(make_signed_fingerprints(spark, codes)), "rank", "fingerprint"
    )
    assert [code % 2**64 for _, code in ranked] == codes


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_index_components_match_brute_force_within_each_run(distance):
    fingerprints = generate_clustered_fingerprints(900)
    roots = find_component_roots(
        np.array(fingerprints, np.uint64), np.array([0, 1, 600]), distance
    )
    runs = [(0, fingerprints[:1]), (1, fingerprints[1:600]), (600, fingerprints[600:])]
    assert roots.tolist() == [
        start + n for start, run in runs for n in brute_force_components(run, distance)
    ]


@pytest.mark.parametrize("count", [0, 10**9, 10**11])
def test_close_fingerprints_share_a_bucket_at_any_corpus_size(count):
    masks = bucket_masks(count, 4)
    rng = random.Random(0)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize("page_size", [3, 8192])
def test_splitting_large_buckets_into_pages_preserves_components(spark, page_size):
    fingerprints = generate_clustered_fingerprints(700)
    adjacency = np.eye(len(fingerprints), dtype=bool)
    for edge in find_fingerprint_links(
        make_signed_fingerprints(spark, fingerprints), 4, page_size
    ).collect():
        src, dst = (fingerprints.index(endpoint % 2**64) for endpoint in edge)
        adjacency[src, dst] = adjacency[dst, src] = True
    assert reference_components(adjacency) == brute_force_components(fingerprints)


def test_handles_edge_case_rows(spark):
    rows = [
        *edge_case_rows(),
        (6, f"{generate_text(100_000, 'long').upper()} more", ""),
    ]
    actual = collect_rows(find_near_duplicates(make_corpus(spark, rows)))
    expected = [
        {"doc_id": doc_id, "fingerprint": simhash(text), "component_id": component}
        for (doc_id, text, _), component in zip(
            rows, [0, 0, 0, 3, 4, 4, None, 5, 3], strict=True
        )
    ]
    assert_same_rows(
        [r | {"fingerprint": r["fingerprint"] % 2**64} for r in actual], expected
    )
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_components_match_brute_force(spark, sample):
    rows = sorted(read_table_rows(sample, "documents"), key=lambda row: row["doc_id"])
    fingerprints = [simhash(row["text"]) for row in rows]
    expected = [
        {
            "doc_id": row["doc_id"],
            "fingerprint": f"{fingerprint:016x}",
            "component_id": rows[root]["doc_id"],
        }
        for row, fingerprint, root in zip(
            rows, fingerprints, brute_force_components(fingerprints), strict=True
        )
    ]
    assert_same_rows(queries.simhash_groups(spark, sample), expected)
