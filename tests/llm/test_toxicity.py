"""Tests for toxicity scoring. Nonsense words are used in place of real insults."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from rideflow.llm import queries
from rideflow.llm.block_max import BlockMaxIndex
from rideflow.llm.terms import term_counts
from rideflow.llm.toxicity import (
    Neighbour,
    fit_toxicity_model,
    weighted_toxic_vote,
    score_toxicity,
)
from tests.llm.support import make_corpus, documents, edge_case_rows, generate_text
from tests.support import make_df, collect_rows, read_table_rows

INSULTS = ("grumblewort", "Snarkface", "zzyxdolt")


def text(number: int) -> str:
    insults = random.Random(number).choices(INSULTS, k=2) if number % 5 == 0 else []
    return " ".join([generate_text(40 + number % 60, number), *insults])


def make_labels(spark, rows):
    return make_df(
        spark,
        "doc_id bigint, toxic bigint",
        [{"doc_id": n, "toxic": y} for n, y in rows],
    )


@pytest.fixture(scope="module")
def model(spark):
    labels = [
        *((n, int(n % 5 == 0)) for n in range(300)),
        (None, 1),
        (1, None),
        (0, 0),
        (999, 1),
    ]
    corpus_df = documents(spark, [*map(text, range(400)), None, ""])
    return fit_toxicity_model(
        corpus_df, make_labels(spark, [*labels, (400, 0), (401, 0)]), max_examples=250
    )


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_index_top_k_matches_brute_force(block_size):
    rng = random.Random(block_size)

    def generate_vector() -> dict[str, float]:
        terms = rng.sample("abcdefghijkl", rng.randrange(5))
        return {term: rng.choice([0.25, 0.5, 1.0]) for term in terms}

    vectors = [generate_vector() for _ in range(300)]
    index = BlockMaxIndex(vectors, block_size)
    for query in [generate_vector() | {"unknown": 1.0} for _ in range(100)]:
        scores = [
            sum(w * vector.get(term, 0) for term, w in query.items())
            for vector in vectors
        ]
        top_k = sorted(enumerate(scores), key=lambda hit: -hit[1])[:7]
        assert index.nearest(query, 7) == [hit for hit in top_k if hit[1]]


def test_term_counts_include_unicode_words_and_stems():
    texts = pa.array(["“ÉCLAIRS”, éclair! a-b", "", " ... "])
    counts = term_counts(texts, pa.array(["éclai*", "éclair", "b"]))
    assert counts == [{"éclai*": 2, "éclair": 1, "b": 1, "": 2}, {}, {}]


def test_closer_neighbours_have_higher_vote_weight():
    one_near = Neighbour(1, 0.9, 1.0, 1)
    two_far = Neighbour(2, 0.3, 0.0, 2)
    assert weighted_toxic_vote([one_near, two_far]) == pytest.approx(2 / 3)
    assert weighted_toxic_vote([]) == 0


def test_document_frequencies_come_from_all_documents(model):
    doc_frequency = sum("zzyxdolt" in text(number) for number in range(400))
    assert model.electorate.idf["zzyxd*"] == pytest.approx(
        math.log(402 / doc_frequency)
    )


def test_suffixed_insults_score_the_same_as_base_form(spark, model):
    variants = [
        f"{generate_text(60)} grumblewort{suffix} snarkface{suffix}"
        for suffix in ("", "s", "ish")
    ]
    (score,) = {
        row.score for row in score_toxicity(documents(spark, variants), model).collect()
    }
    assert score > 0.9


def test_distinguishes_insult_from_benign_word_with_same_stem(spark):
    def make_text(number: int) -> str:
        return f"{generate_text(50, number)} {('grumblewort', 'grumbling', '', '', '')[number % 5]}"

    labels_df = make_labels(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    model = fit_toxicity_model(documents(spark, map(make_text, range(300))), labels_df)
    scored_df = score_toxicity(documents(spark, map(make_text, (1000, 1001))), model)
    toxic, benign = scored_df.orderBy("doc_id").collect()
    assert toxic.score > 0.9 and benign.score < 0.1


def test_evidence_includes_insult_that_only_cooccurs_with_stronger_terms(spark):
    def make_text(number: int) -> str:
        insults = {0: [*INSULTS, "blorp"], 5: INSULTS}.get(number % 10, [])
        return " ".join([generate_text(50, number), *insults])

    labels_df = make_labels(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    model = fit_toxicity_model(documents(spark, map(make_text, range(300))), labels_df)
    (row,) = score_toxicity(documents(spark, [make_text(1000)]), model).collect()
    assert row.terms == ["blorp*", "grumb*", "snark*", "zzyxd*"]
    assert row.score > 0.9


def test_unseen_texts_are_scored_with_evidence(spark, model):
    scored_df = score_toxicity(
        make_corpus(spark, [(n, text(n)) for n in range(1000, 1100)]), model
    )
    for row in scored_df.collect():
        is_toxic = row.doc_id % 5 == 0
        assert row.score > 0.9 if is_toxic else row.score < 0.1
        assert bool(row.terms) == is_toxic == (row.neighbours[0].doc_id % 5 == 0)
        assert sum(neighbour.votes for neighbour in row.neighbours) == 15


def test_handles_edge_case_rows_and_insults_at_end_of_long_text(spark, model):
    rows = [*edge_case_rows(), (6, " ".join([generate_text(100_000), *INSULTS * 500]))]
    actual = collect_rows(score_toxicity(make_corpus(spark, rows), model))
    assert len(actual) == len(rows) and all(0 <= row["score"] <= 1 for row in actual)
    assert [row["doc_id"] for row in actual if row["score"] > 0.1] == [6]
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize("count", [0, 20])
def test_score_equals_smoothed_prior_without_toxic_examples(spark, count):
    corpus_df = documents(spark, map(text, range(count)))
    model = fit_toxicity_model(
        corpus_df, make_labels(spark, [(n, 0) for n in range(count)])
    )
    (row,) = score_toxicity(documents(spark, [text(0)]), model).collect()
    assert row.score == pytest.approx(1 / (count + 2))


def test_precision_recall_and_calibration_on_held_out_documents(spark, data_root):
    dataset = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_table_rows(dataset, "labels")}
    scored_pdf = queries.document_toxicity(spark, dataset).where("held_out").toPandas()
    scored_pdf = scored_pdf.assign(toxic=scored_pdf.doc_id.map(labels)).dropna(
        subset="toxic"
    )
    assert scored_pdf.toxic[scored_pdf.predicted == 1].mean() >= 0.95
    assert scored_pdf.predicted[scored_pdf.toxic == 1].mean() >= 0.8
    assert scored_pdf.score.mean() == pytest.approx(scored_pdf.toxic.mean(), abs=0.02)
    assert np.mean((scored_pdf.score - scored_pdf.toxic) ** 2) < 0.03
