import random
from collections import defaultdict

import pytest

from rideflow.llm import queries
from rideflow.llm.exact_dedup import find_exact_duplicates
from rideflow.llm.patricia import PatriciaTrie, encode_key
from rideflow.plain_sql import statement
from tests.llm.support import make_corpus, documents, edge_case_rows
from tests.support import assert_same_rows, run_duckdb_sql, collect_sorted_values


def generate_similar_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "shared " * 5 + "".join(rng.choices("ab", k=rng.randrange(7)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("budget", [0, 5000, 10**9])
def test_trie_preserves_all_keys_and_spills_whole_subtrees(budget):
    texts, trie, terminals = (
        [b"", *map(str.encode, generate_similar_texts(500))],
        PatriciaTrie(),
        [],
    )
    for i, text in enumerate(texts):
        trie.insert(encode_key(text), -i, 1, member=i)
        for prefix, spilled in trie.spill(budget):
            terminals += (spilled := list(spilled))
            assert all(terminal.key.startswith(prefix) for terminal in spilled)
            assert not any(
                terminal.key.startswith(prefix) for terminal in trie.terminals()
            )
        in_memory = list(trie.terminals())
        assert len({terminal.key for terminal in in_memory}) == len(in_memory)
        assert (
            len(in_memory) == 1
            or sum(terminal.weight for terminal in in_memory) <= budget
        )
    terminals += trie.terminals()
    assert sorted((n, t.content) for t in terminals for n in t.members) == list(
        enumerate(texts)
    )
    assert all(
        (t.smallest, t.copies) == (-max(t.members), len(t.members)) for t in terminals
    )


@pytest.mark.parametrize(
    "settings_", [{"trie_bytes": 3000}, {"digest": lambda _: b"all texts collide"}]
)
def test_deduplication_is_exact_when_tries_spill_or_hashes_collide(spark, settings_):
    texts = generate_similar_texts(400) + ["hot"] * 200
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text].append(doc_id)
    result_df = find_exact_duplicates(documents(spark, texts), **settings_)
    expected = [
        (n, ids_by_text[text][0], len(ids_by_text[text]))
        for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_values(result_df, "doc_id", "owner_id", "group_size") == expected
    )


def test_case_folding_is_ascii_only_and_keep_largest_selects_max_id(spark):
    rows = [(-(2**63), "Äb"), (2**63 - 1, "ÄB"), (0, "äb"), (None, "äB")]
    result_df = find_exact_duplicates(
        make_corpus(spark, rows), fold_case=True, keep_largest=True
    )
    assert (
        collect_sorted_values(result_df, "owner_id", "group_size")
        == [(0, 2)] * 2 + [(2**63 - 1, 2)] * 2
    )


def test_handles_edge_case_rows(spark):
    result_df = find_exact_duplicates(make_corpus(spark, edge_case_rows()))
    assert collect_sorted_values(result_df, "doc_id", "owner_id", "group_size") == [
        (None, None, 1),
        *((0, 0, 2), (1, 0, 2), (2, 2, 1), (3, 3, 1), (4, 4, 2), (4, 4, 2), (5, 5, 1)),
    ]
    assert find_exact_duplicates(documents(spark, [])).isEmpty()


def test_sample_matches_reference_sql(spark, sample):
    expected = run_duckdb_sql(sample, statement("exact_duplicates"))
    assert_same_rows(queries.exact_duplicates(spark, sample), expected)
