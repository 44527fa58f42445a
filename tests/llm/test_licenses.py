"""Tests for license notice detection. The misspellings are intentional test data."""

import random
import re

import pytest

from rideflow.llm import queries
from rideflow.llm.licenses import COMMON_NOTICES, Notice, find_license_notices
from tests.llm.support import make_corpus, documents, edge_case_rows, generate_text
from tests.support import assert_same_rows, read_table_rows, collect_sorted_values


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for i, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (source_char != target_char),
                )
            )
    return row[-1]


def collect_notices(df, *notices) -> list[list]:
    rows = find_license_notices(df, *notices).collect()
    return [row.notices for row in sorted(rows, key=lambda row: row.doc_id or 0)]


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Under the GNU  Generel\nPublic Licence; CC-BY-SA, cc by cc by. Submit license now"
    (notices,) = collect_notices(documents(spark, [text]))
    assert [(n.label, n.edits, n.word, text[n.start : n.end]) for n in notices] == [
        ("gpl", 2, 3, "GNU  Generel\nPublic Licence"),
        ("cc-by", 0, 7, "CC-BY"),
        ("cc-by-sa", 0, 7, "CC-BY-SA"),
        ("cc-by", 0, 10, "cc by"),
        ("cc-by", 0, 12, "cc by"),
    ]


def test_seed_search_matches_brute_force(spark):
    notice = Notice("mozilla public license", "mpl", 2)
    rng = random.Random(0)
    texts = []
    for _ in range(400):
        text = notice.phrase
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", " ", "é", "l"])
                + text[pos + rng.randrange(2) :]
            )
        texts.append(
            rng.choice(["", "a ", "see the "]) + text + rng.choice(["", " e", " too"])
        )

    def min_edit_distance(text: str) -> int:
        words = text.split()
        ngrams = (
            words[start:end] for end in range(len(words) + 1) for start in range(end)
        )
        return min(
            3, *(edit_distance(" ".join(ngram), notice.phrase) for ngram in ngrams)
        )

    actual = collect_notices(documents(spark, texts), [notice])
    assert [min([3, *(n.edits for n in notices)]) for notices in actual] == list(
        map(min_edit_distance, texts)
    )


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    result_df = find_license_notices(
        make_corpus(
            spark, [*edge_case_rows(), (6, f"{generate_text(100_000)} MIT license")]
        )
    )
    assert collect_sorted_values(
        result_df.selectExpr("*", "notices.word"), "doc_id", "n_words", "word"
    ) == [
        *((None, 30, []), (0, 0, []), (1, 0, []), (2, 0, []), (3, 100_000, [])),
        *((4, 30, []), (4, 30, []), (5, 3, []), (6, 100_002, [100_000])),
    ]
    assert collect_notices(documents(spark, [])) == []


def test_rejects_notice_with_fewer_characters_than_seeds(spark):
    with pytest.raises(ValueError, match="cannot take"):
        find_license_notices(documents(spark, []), [Notice("cc", "cc", 2)])


def test_sample_matches_exact_phrase_search(spark, sample):
    expected = []
    phrases = {notice.label: notice.phrase.split() for notice in COMMON_NOTICES}
    for row in read_table_rows(sample, "documents"):
        lowered = row["text"].encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        labels_by_position = {
            pos: label
            for label, phrase in phrases.items()
            for pos, word in enumerate(words)
            if word == phrase[0] and words[pos : pos + len(phrase)] == phrase
        }
        expected.append(
            {
                "doc_id": row["doc_id"],
                "n_words": len(words),
                "n_base": len(labels_by_position),
                "first_word": min(labels_by_position, default=None),
                "last_word": max(labels_by_position, default=None),
                "base_labels": ",".join(sorted(set(labels_by_position.values()))),
            }
        )
    assert_same_rows(queries.license_findings(spark, sample), expected)
