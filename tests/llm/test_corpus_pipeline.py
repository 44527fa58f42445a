"""Test the pipeline stages on a synthetic corpus with one targeted case each, plus edge cases."""

from collections import Counter

import pytest

import corpus_pipeline
from rideflow.sources.scratch import stored
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    make_corpus,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_rows, write_parquet_file

BENCHMARK_ITEM = generate_text(30, "item")
TOXIC, NEAR_COPY, LEAK = 6, 7, 8
CLEAN_DOC_IDS = range(100, 200)


def text(doc_id: int) -> str:
    return generate_text(80, doc_id) + " grumblewort snarkface" * (doc_id % 5 == 0)


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        {"doc_id": n, "text": text(n), "source": "abc"[n % 3]} for n in CLEAN_DOC_IDS
    ]
    labels = [{"doc_id": n, "toxic": int(n % 5 == 0)} for n in CLEAN_DOC_IDS]
    write_parquet_file(data_dir / "documents.parquet", DOCUMENT_SCHEMA, rows)
    write_parquet_file(
        data_dir / "labels.parquet", "doc_id bigint, toxic bigint", labels
    )
    write_parquet_file(
        data_dir / "benchmark.parquet",
        "item_id bigint, text string",
        [{"text": BENCHMARK_ITEM}],
    )
    return str(data_dir)


@pytest.fixture
def docs(spark):
    cases = [
        (TOXIC, text(5), "a"),
        (NEAR_COPY, f"{generate_text(100_000, 'long')} and more", "a"),
        (LEAK, f"{generate_text(50, 'leak')} {BENCHMARK_ITEM}", "a"),
    ]
    return stored(make_corpus(spark, [*edge_case_rows(), *cases]))


def count_doc_ids(rows) -> Counter:
    return Counter(row["doc_id"] for row in collect_rows(rows))


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.drop_toxic, [TOXIC]),
        (corpus_pipeline.drop_near_duplicates, [1, 2, 4, NEAR_COPY]),
        (corpus_pipeline.drop_contaminated, [LEAK]),
    ],
)
def test_filter_stage_drops_only_expected_documents(
    spark, planted, docs, stage, dropped
):
    filtered_df = stage(spark, docs, planted)
    assert filtered_df.dtypes == docs.dtypes
    assert count_doc_ids(filtered_df) + Counter(dropped) == count_doc_ids(docs)


def test_mix_upsamples_small_sources_and_shard_preserves_duplicates(
    spark, planted, docs
):
    mixed_df = stored(
        corpus_pipeline.mix(spark, docs.filter(f"NOT doc_id <=> {NEAR_COPY}"), planted)
    )
    assert mixed_df.dtypes == docs.dtypes
    assert count_doc_ids(mixed_df) >= Counter({3: 1, 4: 6, None: 3, LEAK: 3})
    sharded_rows = collect_rows(corpus_pipeline.shard(spark, mixed_df, planted))
    assert count_doc_ids(sharded_rows) == count_doc_ids(mixed_df)
    assert len({(row["shard"], row["slot"]) for row in sharded_rows}) == len(
        sharded_rows
    )
    assert all(
        row["size"] == len((row["text"] or "").encode()) + 16 for row in sharded_rows
    )
    assert set(CONFLICTING_COLUMNS) < sharded_rows[0].keys()


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_empty_output(spark, planted, stage):
    assert stage(spark, make_corpus(spark, []), planted).isEmpty()
