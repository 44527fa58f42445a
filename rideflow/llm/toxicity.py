"""Score texts for toxicity with a k-nearest-neighbours classifier over labelled examples.

Texts are compared by exact cosine similarity of their TF-IDF vectors. Abusive words are a small
fraction of a text, so over the full vocabulary the nearest example would just share its topic. The
vocabulary is therefore selected by association with the label (Yang and Pedersen, "A Comparative
Study on Feature Selection in Text Categorization", 1997), and all other terms share one
out-of-vocabulary dimension. Votes are calibrated to probabilities with Platt scaling, fitted on
examples held out from both feature selection and the index.

Model size is bounded by its parameters, and scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    greatest,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from rideflow.llm.block_max import BlockMaxIndex
from rideflow.llm.corpus import bounded_sample, select_id_and_text, map_texts
from rideflow.llm.terms import OOV_TERM, document_frequencies, stem_term, term_counts
from rideflow.sources.scratch import stored

_NUM_FOLDS = 5

# Minimum toxicity z-scores for a term to become a candidate, and to be selected for the
# vocabulary.
_CANDIDATE_LEAN, _SELECTED_LEAN = 3.0, 4.5

# Added to every inverse document frequency, so that a term in every document keeps some weight.
_IDF_FLOOR = 1.0

# Added to every distance, so that an identical example does not get an infinite weight.
_DISTANCE_FLOOR = 0.1

UnitVector = tuple[tuple[str, float], ...]


class Example(NamedTuple):
    doc_id: int
    is_toxic: bool
    counts: Mapping[str, int]


class Neighbour(NamedTuple):
    """A group of examples with the same vector, with their lowest id and toxic fraction."""

    doc_id: int
    similarity: float
    toxic_share: float
    votes: int


class NeighbourIndex:
    """Nearest-neighbour index of labelled examples, with one entry per distinct vector."""

    def __init__(
        self, examples: Sequence[Example], idf: Mapping[str, float], num_neighbours: int
    ):
        self.idf = dict(idf)
        self._neighbours = num_neighbours
        examples_by_vector = defaultdict(list)
        for example in examples:
            examples_by_vector[self.vector(example.counts)].append(example)
        # Put vectors with the same top-weighted terms in the same blocks to keep block bounds tight.
        vectors = sorted(
            examples_by_vector,
            key=lambda vector: sorted(vector, key=lambda entry: -entry[1]),
        )
        self._index = BlockMaxIndex(list(map(dict, vectors)))
        self._entries = [
            (min(e.doc_id for e in group), sum(e.is_toxic for e in group), len(group))
            for group in map(examples_by_vector.get, vectors)
        ]

    def vector(self, counts: Mapping[str, int]) -> UnitVector:
        term_frequencies = Counter()
        for term, count in counts.items():
            term_frequencies[term if term in self.idf else OOV_TERM] += count
        weights = {
            term: (1 + math.log(count)) * (self.idf.get(term, 0.0) + _IDF_FLOOR)
            for term, count in sorted(term_frequencies.items())
        }
        norm = math.hypot(*weights.values())
        return tuple((term, weight / norm) for term, weight in weights.items())

    def nearest(self, vector: UnitVector) -> list[Neighbour]:
        neighbours, remaining_votes = [], self._neighbours
        for entry_index, similarity in self._index.nearest(
            dict(vector), self._neighbours
        ):
            doc_id, num_toxic, num_examples = self._entries[entry_index]
            if votes := min(num_examples, remaining_votes):
                neighbours.append(
                    Neighbour(
                        doc_id, min(similarity, 1.0), num_toxic / num_examples, votes
                    )
                )
            remaining_votes -= votes
        return neighbours


@dataclass(frozen=True)
class ToxicityModel:
    electorate: NeighbourIndex
    slope: float
    intercept: float

    def probability(self, neighbours: Sequence[Neighbour]) -> float:
        return float(
            _logistic(self.slope * weighted_toxic_vote(neighbours) + self.intercept)
        )


def weighted_toxic_vote(neighbours: Sequence[Neighbour]) -> float:
    """Return the fraction of toxic votes, weighted by inverse cosine distance."""
    weights = [n.votes / (1 - n.similarity + _DISTANCE_FLOOR) for n in neighbours]
    return sum(w * n.toxic_share for w, n in zip(weights, neighbours)) / (
        sum(weights) or 1
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 20_000,
    num_neighbours: int = 15,
) -> ToxicityModel:
    """Fit the model on at most ``max_examples`` of the labels (``doc_id``, ``toxic``).

    The vocabulary is selected from the ``max_terms`` terms with the highest toxicity z-scores in
    those examples. Document frequencies are counted over all documents. Labels with a null or no
    matching document are dropped, and a document with conflicting labels counts as toxic. Without
    toxic examples all scores are low.
    """
    corpus = select_id_and_text(documents)
    examples = _collect_examples(
        _sample_labelled_texts(corpus, labels, max_examples), max_terms
    )
    # Sort by label so that the round-robin folds are stratified, regardless of document ids.
    examples.sort(key=lambda example: example.is_toxic)
    folds = [
        (
            [e for i, e in enumerate(examples) if i % _NUM_FOLDS != fold],
            examples[fold::_NUM_FOLDS],
        )
        for fold in range(_NUM_FOLDS)
    ]
    vocabulary = _select_vocabulary(examples)
    fold_vocabularies = [_select_vocabulary(train) for train, _ in folds]
    idf = _compute_idf(corpus, sorted(vocabulary.union(*fold_vocabularies)))

    def build_index(train: Sequence[Example], terms: set[str]) -> NeighbourIndex:
        return NeighbourIndex(
            train, {term: idf[term] for term in sorted(terms)}, num_neighbours
        )

    votes, true_labels = [], []
    for (train, holdout), terms in zip(folds, fold_vocabularies):
        index = build_index(train, terms)
        find_nearest = cache(index.nearest)
        votes += [
            weighted_toxic_vote(find_nearest(index.vector(example.counts)))
            for example in holdout
        ]
        true_labels += [example.is_toxic for example in holdout]
    coefficients = _calibrate(np.array(votes), np.array(true_labels, bool))
    return ToxicityModel(build_index(examples, vocabulary), *coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score`` from 0 to 1, with its in-vocabulary ``terms`` and
    nearest ``neighbours`` to explain the score.

    The score depends only on the text, so duplicate rows and rows with a null id are scored like
    any other. Null and empty texts have no neighbours, and score the same as a text with no toxic
    neighbours. Ties in similarity are broken deterministically.
    """
    index = model.electorate
    vocabulary = pa.array(list(index.idf), pa.string())

    def score_batch(texts: pa.StringArray) -> list[tuple]:
        @cache
        def score_vector(vector: UnitVector) -> tuple:
            neighbours = index.nearest(vector)
            terms = [term for term, _ in vector if term != OOV_TERM]
            return model.probability(neighbours), terms, neighbours

        return [
            score_vector(index.vector(counts))
            for counts in term_counts(texts, vocabulary)
        ]

    neighbour_schema = "doc_id long, similarity double, toxic_share double, votes int"
    output_schema = f"score double, terms array<string>, neighbours array<struct<{neighbour_schema}>>"
    return map_texts(documents, score_batch, output_schema)


def _sample_labelled_texts(
    corpus: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Return a deduplicated sample of labelled texts, with ``mark`` true for the toxic ones.

    Exact and near duplicates usually share the MinHash of their five-word shingles. If kept, they
    would make every rare word in a heavily duplicated text look predictive.
    """
    doc_labels = labels.select(
        "doc_id", col("toxic").cast("boolean").alias("mark")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("mark").alias("mark"))
    shingle_starts = sequence(lit(1), greatest(size("words") - 4, lit(1)))
    minhash = array_min(
        transform(shingle_starts, lambda start: xxhash64(F.slice("words", start, 5)))
    )
    return stored(
        corpus.join(broadcast(bounded_sample(doc_labels, "doc_id", limit)), "doc_id")
        .withColumn("words", split("text", r"\s+"))
        .groupBy(minhash, "mark")
        .agg(F.min(struct("doc_id", "text")).alias("first"))
        .select("first.*", "mark")
    )


def _collect_examples(texts: DataFrame, max_terms: int) -> list[Example]:
    """Collect the labelled texts to the driver as counts of candidate vocabulary terms."""
    labels = dict(texts.select("doc_id", "mark").collect())
    z_score = _toxicity_z_score(
        col("marked"), col("documents"), sum(labels.values()), len(labels)
    )
    top_terms = document_frequencies(texts).filter(z_score >= _CANDIDATE_LEAN)
    top_terms = top_terms.orderBy(z_score.desc(), "term").limit(max_terms)
    candidates = pa.array([row.term for row in top_terms.collect()], pa.string())

    def count_candidate_terms(texts: pa.StringArray) -> list[tuple]:
        return [(counts,) for counts in term_counts(texts, candidates)]

    count_rows = map_texts(
        texts, count_candidate_terms, "counts map<string, long>"
    ).collect()
    count_rows.sort(key=lambda row: (row.doc_id, sorted(row.counts.items())))
    return [Example(doc_id, labels[doc_id], counts) for doc_id, counts in count_rows]


def _toxicity_z_score(toxic_doc_freq, doc_freq, num_toxic: int, num_examples: int):
    """Return the z-score of a term's toxic document count against the count expected by chance.

    The document frequencies can be numbers or columns.
    """
    base_rate = (num_toxic + 1) / (num_examples + 2)
    return (toxic_doc_freq - doc_freq * base_rate) / (
        doc_freq * base_rate * (1 - base_rate)
    ) ** 0.5


def _select_vocabulary(examples: Sequence[Example]) -> set[str]:
    toxic = [example for example in examples if example.is_toxic]
    toxic_doc_freqs, doc_freqs = (
        Counter(t for e in group for t in e.counts) for group in (toxic, examples)
    )
    z_scores = {
        t: _toxicity_z_score(count, doc_freqs[t], len(toxic), len(examples))
        for t, count in toxic_doc_freqs.items()
    }
    selected = {term for term, z_score in z_scores.items() if z_score >= _SELECTED_LEAN}

    # A word no more predictive than its stem would only separate texts that use other inflections.
    def is_redundant(term: str) -> bool:
        stem = stem_term(term)
        return stem != term and stem in selected and z_scores[stem] >= z_scores[term]

    return {term for term in selected - {OOV_TERM} if not is_redundant(term)}


def _compute_idf(corpus: DataFrame, terms: Sequence[str]) -> dict[str, float]:
    num_documents = corpus.count()
    doc_freqs = document_frequencies(
        corpus.withColumn("mark", lit(False)), terms
    ).collect()
    return {row.term: math.log(num_documents / row.documents) for row in doc_freqs}


def _calibrate(votes: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept. Smoothed targets make it suit small samples too."""
    num_toxic = is_toxic.sum()
    num_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = _logistic(inputs @ coefficients)
        hessian = (inputs.T * fitted * (1 - fitted)) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - fitted))
    return float(coefficients[0]), float(coefficients[1])


def _logistic(value):
    return (1 + np.tanh(value / 2)) / 2
