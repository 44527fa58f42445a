from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from rideflow.llm import queries
from rideflow.llm.mixing import mix_sources
from tests.llm.support import make_corpus, edge_case_rows, generate_text
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    read_table_rows,
    collect_sorted_values,
)


def make_weights(spark, **weights):
    rows = [{"source": source, "weight": weight} for source, weight in weights.items()]
    return make_df(spark, "source string, weight double", rows)


def reference_target_sizes(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: n % 3 + 1 for n, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped = [
            source
            for source, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


def assert_matches_weights(actual: list[dict], input_rows: list[tuple]) -> None:
    word_counts = [
        (doc_id, source, len((text or "").encode().split()))
        for doc_id, text, source in input_rows
    ]
    assert Counter((r["doc_id"], r["source"], r["size"]) for r in actual) == Counter(
        word_counts
    )
    sizes = {
        source: sum(n for _, s, n in word_counts if s == source)
        for _, source, _ in word_counts
    }
    for source, target in reference_target_sizes(sizes).items():
        source_rows = [row for row in actual if row["source"] == source]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert source_rows[0]["target"] == pytest.approx(target)
        assert (
            abs(sum(r["taken"] for r in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2
        )
        copies = [row["copies"] for row in source_rows]
        assert max(copies) <= min(min(copies) + 1, 3)


@pytest.mark.usefixtures("inside_the_jvm")
def test_sample_meets_target_sizes(spark, sample):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in read_table_rows(sample, "documents")
    ]
    assert_matches_weights(collect_rows(queries.source_mix(spark, sample)), rows)


def test_handles_edge_case_rows_and_cascading_epoch_caps(spark):
    rows = [
        *edge_case_rows(),
        (6, None, "empty"),
        (7, generate_text(9000), "Z"),
        (8, generate_text(30_000), "é"),
    ]
    assert_matches_weights(
        collect_rows(queries.weighted_mix(make_corpus(spark, rows))), rows
    )


def test_sampling_is_quality_weighted_and_deterministic(spark):
    corpus_df = make_corpus(spark, [(n, "word", "a") for n in range(6000)])
    quality = when(col("doc_id") % 3 == 0, 4).when(col("doc_id") % 3 == 1, 1)
    first, second = (
        collect_rows(
            mix_sources(df, make_weights(spark, a=1), budget=6500, quality=quality)
        )
        for df in (corpus_df, corpus_df.repartition(7))
    )
    upsampled_counts = Counter(row["doc_id"] % 3 for row in first if row["copies"] == 2)
    assert upsampled_counts.total() == 500 and upsampled_counts[2] == 0
    assert upsampled_counts[0] / upsampled_counts[1] == pytest.approx(3.7, rel=0.25)
    assert_same_rows(first, second)


def test_source_without_positive_weight_is_not_sampled(spark):
    corpus_df = make_corpus(
        spark, [(n, "two words", source) for n, source in enumerate("abcd")]
    )
    mixed_df = mix_sources(
        corpus_df, make_weights(spark, a=1, b=0, c=None), max_epochs=2
    )
    assert collect_sorted_values(mixed_df, "source", "taken") == [
        ("a", 4),
        ("b", 0),
        ("c", 0),
        ("d", 0),
    ]


def test_empty_corpus_returns_empty_mix(spark):
    assert queries.weighted_mix(make_corpus(spark, [])).isEmpty()
