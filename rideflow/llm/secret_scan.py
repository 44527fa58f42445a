"""Detect credentials in text using known patterns and a character-level randomness model.

Two character-level Markov models are trained, one on random strings and one on ordinary words and
identifiers. Every long token is scored by the log-likelihood ratio between them. Spark counts the
transitions; model size depends only on the alphabet, and scanning requires no shuffle.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    crc32,
    elt,
    initcap,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    struct,
    translate,
    unhex,
    upper,
)

from rideflow.llm.corpus import (
    Batches,
    bounded_sample,
    select_id_and_text,
    map_slices,
    map_texts,
)

RANDOM_KIND = "random"

# Known secret formats: kind -> (regex, minimum length of its last capture group).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Symbol 0 represents any character outside the alphabet, and the padding before a token.
_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_BYTE_TO_SYMBOL = np.array([_ALPHABET.find(chr(byte)) + 1 for byte in range(256)])
_TRIGRAM_SHAPE = (len(_ALPHABET) + 1,) * 3

# Number of observations at which a context has the same weight as its lower-order prior.
_PRIOR_STRENGTH = 32

# Probability of a uniformly random character. Caps the effect of one unusual spelling on a score.
_NOISE = 0.02


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of random to ordinary text, in bits, for each character trigram."""

    log_ratios: np.ndarray

    def bits(self, token: str) -> float:
        return float(self.log_ratios.take(_transition_indices([token])).sum())


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit the model on all labelled samples (``text``, ``is_random``), dropping rows with nulls.

    A class with no samples is modelled as uniform. If both are empty, no token scores as random.
    """
    labelled = samples.select("text", col("is_random").cast("boolean")).dropna()
    transitions = map_slices(labelled, _count_transitions, "cell long, count long")
    transitions = (
        transitions.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros((2, *_TRIGRAM_SHAPE))
    counts.put(transitions["cell"].to_numpy(), transitions["count"].to_numpy())
    ordinary_probs, random_probs = map(_smoothed_probabilities, counts)
    return RandomnessModel(np.log2(random_probs / ordinary_probs).astype(np.float32))


def build_training_samples(documents: DataFrame, max_documents: int = 500) -> DataFrame:
    """Generate labelled samples from a corpus, so that training needs no real credentials.

    Negative samples are numbers and words from up to ``max_documents`` documents, both as plain
    text and in common identifier styles. Positive samples are hashes in common key encodings.
    """
    texts = select_id_and_text(documents)
    sampled_ids = bounded_sample(texts.select("doc_id"), "doc_id", max_documents)
    phrases = regexp_extract_all(
        "text", lit(r"\b[A-Za-z]+\b(?:\W+[A-Za-z]+\b){0,2}"), 0
    )
    seeds = (
        texts.join(broadcast(sampled_ids), "doc_id", "left_semi")
        .select("doc_id", posexplode(phrases).alias("place", "phrase"))
        .withColumn("hash", sha2(concat_ws(" ", "doc_id", "place", "phrase"), 256))
    )
    phrase = regexp_replace("phrase", r"\W+", " ")
    position = col("place")
    samples = [
        (phrase, False),
        (_round_robin(position, _identifier_styles(phrase, crc32("hash"))), False),
        (_round_robin(position, _key_encodings(col("hash"))), True),
    ]
    labelled = (
        struct(text.alias("text"), lit(y).alias("is_random")) for text, y in samples
    )
    return seeds.select(inline(array(*labelled)))


def find_secret_spans(
    documents: DataFrame,
    model: RandomnessModel,
    *,
    min_length: int = 16,
    min_bits_per_character: float = 1.0,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``, ordered by start offset and kind.

    A span has a ``kind``, ``start`` and ``end`` offsets in code points, and a log-likelihood ratio
    in ``bits``. Known patterns are always reported, and assignment spans include the keyword. The
    model adds ``random`` tokens of at least ``min_length`` that no known-pattern span contains.

    Null and empty texts have no spans. Each row is scanned independently, including duplicates
    and rows with a null ID.
    """
    patterns = SECRET_PATTERNS | {
        RANDOM_KIND: (f"([{_ALPHABET}]{{{min_length},}})", min_length)
    }

    def scan_texts(texts: pa.StringArray) -> list[tuple]:
        spans = [[] for _ in range(len(texts))]
        for kind, (pattern, min_value_length) in patterns.items():
            for row, text in _prefilter_texts(texts, pattern):
                matches = _find_pattern_spans(
                    text, kind, pattern, min_value_length, model
                )
                if kind == RANDOM_KIND:
                    matches = _filter_new_random_tokens(
                        matches, spans[row], min_bits_per_character
                    )
                spans[row] = sorted(
                    [*spans[row], *matches], key=lambda span: span["start"]
                )
        return [(row_spans,) for row_spans in spans]

    schema = "spans array<struct<kind string, start long, end long, bits double>>"
    return map_texts(documents, scan_texts, schema)


def _prefilter_texts(texts: pa.StringArray, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (index, text) for matching texts. Arrow filters them much faster than Python can."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, texts[row].as_py()


def _find_pattern_spans(
    text: str, kind: str, pattern: str, min_value_length: int, model: RandomnessModel
) -> Iterator[dict]:
    for match in re.finditer(pattern, text, re.ASCII):
        if len(value := match[match.lastindex]) >= min_value_length:
            yield dict(
                kind=kind, start=match.start(), end=match.end(), bits=model.bits(value)
            )


def _filter_new_random_tokens(
    tokens: Iterable[dict], known_spans: list[dict], min_rate: float
) -> Iterator[dict]:
    """Yield random-looking tokens that no known span contains. Inputs must be sorted by start."""
    pending_spans, max_end = known_spans[::-1], 0
    for token in tokens:
        while pending_spans and pending_spans[-1]["start"] <= token["start"]:
            max_end = max(max_end, pending_spans.pop()["end"])
        if token["end"] > max_end and token["bits"] >= min_rate * (
            token["end"] - token["start"]
        ):
            yield token


def _transition_indices(tokens: Iterable[str]) -> np.ndarray:
    """Return the flat trigram index of each token character, given the two preceding ones."""
    symbols = _BYTE_TO_SYMBOL[
        np.frombuffer("  ".join(["", *tokens]).encode(), np.uint8)
    ]
    first = symbols[:-2]
    second = symbols[1:-1]
    third = symbols[2:]
    return np.ravel_multi_index((first * (second > 0), second, third), _TRIGRAM_SHAPE)[
        third > 0
    ]


def _count_transitions(batches: Batches) -> Batches:
    counts = np.zeros((2, np.prod(_TRIGRAM_SHAPE)), np.int64)
    for batch in batches:
        for label, label_counts in zip((False, True), counts):
            tokens = batch["text"].filter(pc.equal(batch["is_random"], label))
            label_counts += np.bincount(
                _transition_indices(tokens.to_pylist()), minlength=len(label_counts)
            )
    indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": indices, "count": counts.take(indices)})


def _smoothed_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return trigram transition probabilities, smoothed with bigram and unigram estimates."""
    probs = 1 / len(_ALPHABET)
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        context_counts = ngram_counts.sum(axis=-1, keepdims=True)
        probs = (ngram_counts + _PRIOR_STRENGTH * probs) / (
            context_counts + _PRIOR_STRENGTH
        )
    return (1 - _NOISE) * probs + _NOISE / len(_ALPHABET)


def _identifier_styles(phrase: Column, number: Column) -> list[Column]:
    def join_words(words: Column, separator: str) -> Column:
        return replace(words, lit(" "), lit(separator))

    return [
        *(join_words(lower(phrase), separator) for separator in ("_", "-", "/", "")),
        join_words(initcap(phrase), ""),
        join_words(upper(phrase), "_"),
        concat_ws("_", join_words(phrase, "_"), number % 2100),
        concat_ws("-", number, number % 100),
    ]


def _key_encodings(hex_digits: Column) -> list[Column]:
    base64 = F.base64(unhex(hex_digits))
    base62 = translate(base64, "+/", "")
    return [
        hex_digits,
        upper(hex_digits),
        base64,
        translate(base64, "+/", "-_"),
        base62,
        upper(base62),
        lower(base62),
    ]


def _round_robin(position: Column, choices: list[Column]) -> Column:
    return elt(position % len(choices) + 1, *choices)
