"""Tests for secret scanning. All keys and passwords are fake."""

import hashlib
import random
import re
import string

import pytest

from rideflow.llm import queries
from rideflow.llm.corpus import read_corpus
from rideflow.llm.secret_scan import (
    fit_randomness_model,
    find_secret_spans,
    build_training_samples,
)
from tests.llm.support import make_corpus, documents, edge_case_rows, generate_text
from tests.support import assert_same_rows, make_df, collect_rows, read_table_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def known_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(df, model) -> list[list[tuple]]:
    rows = sorted(
        find_secret_spans(df, model).collect(), key=lambda row: row.doc_id or 0
    )
    return [[(span.kind, span.start, span.end) for span in row.spans] for row in rows]


@pytest.fixture(scope="module")
def model(spark, sample):
    return fit_randomness_model(
        build_training_samples(read_corpus(spark, sample).filter("doc_id % 2 = 0"))
    )


def test_known_patterns_handle_boundary_cases(spark, model):
    texts = [
        '😀 PassWord\' : "hunter22" token=short api_key=a.b/c+d apikey:______',
        "token=token=abcdef, to\u212aen=abcdef, \u017fecret=abcdef, secret=abcdeü, secret\t=abcdef",
        f"AKIA{'A' * 15} AKIA{'A' * 16} {'a' * 23} {'a' * 24} secret={'ab' * 12}",
    ]
    all_spans = collect_spans(documents(spark, texts), model)
    pattern_spans = [
        [span for span in spans if span[0] != "random"] for spans in all_spans
    ]
    assert pattern_spans == list(map(known_spans, texts))
    assert list(map(len, pattern_spans)) == [3, 1, 4]


def test_distinguishes_unseen_keys_from_unseen_identifiers(spark, sample, model):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    keys = ["".join(rng.choices(rng.choice(alphabets), k=24)) for _ in range(300)]
    held_out_text = " ".join(
        row["text"] for row in read_table_rows(sample, "documents") if row["doc_id"] % 2
    )
    words = re.findall(r"\b[a-z]{5,}\b", held_out_text)
    identifiers = [rng.choice("_-/").join(rng.sample(words, 3)) for _ in range(300)]
    identifiers += ["".join(rng.choices(string.digits, k=16)) for _ in range(50)]
    is_flagged = list(
        map(bool, collect_spans(documents(spark, keys + identifiers), model))
    )
    assert sum(is_flagged[: len(keys)]) >= 0.98 * len(keys)
    assert sum(is_flagged[len(keys) :]) <= 0.01 * len(identifiers)


def test_handles_edge_case_rows_and_key_at_end_of_long_text(spark, model):
    key = "q8ZrT2xVb7NwK4mPj9Lc"
    long_text = generate_text(100_000)
    rows = [*edge_case_rows(), (6, f"{long_text} {key}"), (7, f"token={key}")]
    assert collect_spans(make_corpus(spark, rows), model) == [
        *[[]] * len(edge_case_rows()),
        [("random", len(long_text) + 1, len(long_text) + 21)],
        [("assign", 0, 26)],
    ]
    assert collect_spans(documents(spark, []), model) == []


def test_randomness_score_is_zero_without_valid_training_samples(spark):
    incomplete_df = make_df(
        spark, "text string, is_random boolean", [{"text": "a"}, {"is_random": True}]
    )
    for samples_df in (incomplete_df, build_training_samples(documents(spark, []))):
        assert fit_randomness_model(samples_df).bits("q8ZrT2xVb7NwK4mPj9Lc") == 0


def test_sample_matches_reference_regexes(spark, sample):
    expected = []
    for row in read_table_rows(sample, "documents"):
        spans = known_spans(row["text"])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans)
            for kind, *_ in SECRET_PATTERNS
        }
        digest = hashlib.sha256(serialized.encode()).hexdigest()
        expected.append({"doc_id": row["doc_id"], "base_sha256": digest} | counts)
    assert sum(row["n_assign"] for row in expected)
    assert_same_rows(collect_rows(queries.secret_findings(spark, sample)), expected)
