import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from rideflow.llm import balanced_tree, queries
from rideflow.llm.sharding import (
    assign_shards,
    best_fit_decreasing,
    balanced_capacity,
    write_shards,
)
from tests.llm.support import make_corpus, documents, edge_case_rows
from tests.support import collect_rows, read_table_rows


def reference_shard_loads(sizes: list[int], capacity: int) -> list[int]:
    loads = []
    for size in sorted(sizes, reverse=True):
        candidates = [
            shard for shard, load in enumerate(loads) if load + size <= capacity
        ]
        if candidates:
            loads[max(candidates, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return loads


def planned_shard_loads(
    sizes: list[int], capacity: int | None, shards: int | None = None
) -> list[int]:
    histogram = sorted(Counter(sizes).items(), reverse=True)
    loads = Counter()
    for run in best_fit_decreasing(
        histogram, capacity or balanced_capacity(histogram, shards), shards
    ):
        loads[run.shard] += run.group_size * (run.last - run.first + 1)
    return [loads[shard] for shard in range(len(loads))]


def validate_shard_loads(assignments: list[dict]) -> list[int]:
    shards = defaultdict(list)
    for row in assignments:
        shards[row["shard"]].append(row)
    for rows in shards.values():
        assert sorted(row["slot"] for row in rows) == list(range(len(rows)))
    return [sum(row["size"] for row in shards[shard]) for shard in range(len(shards))]


def test_tree_stays_ordered_and_balanced():
    tree, keys = None, list(range(0, 2000, 2))
    for key in keys:
        tree = balanced_tree.insert(tree, key)
    for key in random.Random(0).sample(keys, 900):
        tree = balanced_tree.remove(tree, key)
        keys.remove(key)
        assert balanced_tree.ceiling_key(tree, key) == next(
            (k for k in keys if k > key), None
        )
        assert tree.height <= 1.45 * len(keys).bit_length()
    assert balanced_tree.max_key(tree) == keys[-1]


@pytest.mark.parametrize("seed", range(20))
def test_histogram_packing_matches_per_group_packing(seed):
    sizes = random.Random(seed).choices([*range(1, 70), 100, 130], k=300)
    assert planned_shard_loads(sizes, 100) == reference_shard_loads(sizes, 100)


@pytest.mark.parametrize(
    ("sizes", "loads"),
    [
        ([10] * 9, [20, 20, 20, 30]),
        ([500, *[1] * 30], [500, 10, 10, 10]),
        ([7, 7], [7, 7]),
    ],
)
def test_fixed_shard_count_balances_loads_except_for_oversized_groups(sizes, loads):
    assert planned_shard_loads(sizes, None, shards=4) == loads


def test_groups_are_not_split_and_loads_match_reference_best_fit(spark):
    rng = random.Random(0)
    texts = [f"{n:04}" for n in range(700)] + ["hot"] * 400
    texts += ["x" * rng.randrange(2000) for _ in range(100)]
    assignments = collect_rows(assign_shards(documents(spark, texts), capacity=3000))
    sizes = [(len(text) + 16) * copies for text, copies in Counter(texts).items()]
    assert validate_shard_loads(assignments) == reference_shard_loads(sizes, 3000)
    assert len({(texts[row["doc_id"]], row["shard"]) for row in assignments}) == len(
        sizes
    )


def test_assigns_slot_to_every_edge_case_row(spark):
    corpus_df = make_corpus(spark, edge_case_rows())
    assignments = collect_rows(
        assign_shards(corpus_df, shards=2, group=corpus_df.source)
    )
    encoded = [
        (doc_id, (text or "").encode(), source)
        for doc_id, text, source in edge_case_rows()
    ]
    expected = [
        (i, len(text) + 16, zlib.crc32(text), int(s != "b")) for i, text, s in encoded
    ]
    assert Counter(tuple(row.values())[:4] for row in assignments) == Counter(expected)
    assert len(validate_shard_loads(assignments)) == 2


def test_handles_empty_corpus_and_requires_capacity_or_shard_count(spark):
    assert assign_shards(documents(spark, []), shards=3).isEmpty()
    with pytest.raises(ValueError, match="either"):
        assign_shards(documents(spark, []))


def test_sample_is_packed_evenly_and_written_in_slot_order(spark, sample, tmp_path):
    manifest_df = queries.balanced_shards(spark, sample)
    assignments = collect_rows(manifest_df)
    loads = validate_shard_loads(assignments)
    assert len(assignments) == len(read_table_rows(sample, "documents"))
    assert len(loads) == 40 and max(loads) < 1.02 * min(loads)
    write_shards(manifest_df, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=39/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(sum(row["shard"] == 39 for row in assignments)))
