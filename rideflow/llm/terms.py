"""Extract terms from texts and compute term and document frequencies.

A term is a lowercase word or a stem: the first five letters of a word followed by ``*``. Stems
group the inflected forms of a word in a language-independent way.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rideflow.llm.corpus import Batches, map_slices

# Placeholder for all out-of-vocabulary terms.
OOV_TERM = ""

_STEM_LENGTH = 5


def stem_term(term: str) -> str:
    """Return the term's stem, or the term itself if it is too short or already a stem."""
    return f"{term[:_STEM_LENGTH]}*" if len(term) >= _STEM_LENGTH else term


def term_counts(
    texts: pa.StringArray, vocabulary: pa.StringArray
) -> list[dict[str, int]]:
    """Return term counts for each text, with out-of-vocabulary terms counted under ``OOV_TERM``."""
    occurrences = _term_occurrences(texts)
    term_ids = pc.index_in(occurrences["term"], value_set=vocabulary)
    term_freqs = _count_by(
        occurrences.set_column(1, "number", term_ids), "row", "number"
    )
    terms = vocabulary.take(term_freqs["number"]).fill_null(OOV_TERM).to_pylist()
    counts = [{} for _ in range(len(texts))]
    for row, term, count in zip(
        term_freqs["row"].to_pylist(), terms, term_freqs["count"].to_pylist()
    ):
        counts[row][term] = count
    return counts


def document_frequencies(
    texts: DataFrame, vocabulary: Sequence[str] | None = None
) -> DataFrame:
    """Count the ``documents`` that contain each ``term``, and how many of those are ``marked``.

    The input needs a ``text`` column and a boolean ``mark`` column. Each batch is pre-aggregated
    before the shuffle, so common terms do not cause skew.
    """

    def count_documents(batches: Batches) -> Batches:
        for batch in batches:
            occurrences = _term_occurrences(batch["text"])
            if vocabulary is not None:
                occurrences = occurrences.filter(
                    pc.is_in(occurrences["term"], pa.array(vocabulary, pa.string()))
                )
            doc_terms = _count_by(occurrences, "row", "term")
            marks = batch["mark"].take(doc_terms["row"])
            yield from _count_by(
                doc_terms.append_column("mark", marks), "term", "mark"
            ).to_batches()

    partial_counts = map_slices(
        texts.select("text", "mark"),
        count_documents,
        "term string, mark boolean, count long",
    )
    return partial_counts.groupBy("term").agg(
        F.sum("count").alias("documents"),
        F.sum(when(col("mark"), col("count")).otherwise(0)).alias("marked"),
    )


def _term_occurrences(texts: pa.StringArray) -> pa.Table:
    """Return one record per term occurrence, with the ``row`` index of its source text."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\s]+", " "
    )
    word_lists = pc.ascii_split_whitespace(normalized)
    words = pa.table(
        {"row": pc.list_parent_indices(word_lists), "term": word_lists.flatten()}
    )
    word_lengths = pc.utf8_length(words["term"])
    long_words = words.filter(pc.greater_equal(word_lengths, _STEM_LENGTH))
    stems = pc.utf8_replace_slice(long_words["term"], _STEM_LENGTH, 2**31 - 1, "*")
    return pa.concat_tables(
        [
            words.filter(pc.greater(word_lengths, 0)),
            long_words.set_column(1, "term", stems),
        ]
    )


def _count_by(table: pa.Table, *keys: str) -> pa.Table:
    counts = table.group_by(keys, use_threads=False).aggregate([([], "count_all")])
    return counts.rename_columns({"count_all": "count"})
