"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = """
    size key row group shard slot score fingerprint component count copies words start item id
    kind mark rank weight quality target digest spans terms notices host path rule verdict features
    thread number level position
""".split()


def generate_text(num_words: int, seed: int | str = 0) -> str:
    """Generate pronounceable words, with no long n-grams shared between different seeds."""
    rng = random.Random(seed)
    syllables = [c + v for c in "bdfklmnprstv" for v in "aeiou"]
    return " ".join("".join(rng.choices(syllables, k=2)) for _ in range(num_words))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a corpus from the texts, with sequential document IDs starting at 0."""
    return make_corpus(spark, enumerate(texts))


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition corpus with conflicting columns from (id, text[, source]) tuples."""
    rows = make_df(
        spark,
        DOCUMENT_SCHEMA,
        (dict(zip(("doc_id", "text", "source"), row)) for row in rows),
    )
    return with_conflicting_columns(rows.repartition(3))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long text, a duplicate and a null ID."""
    duplicate_row = (4, generate_text(30, "repeated"), "a")
    return [
        (0, None, None),
        (1, "", "a"),
        (2, " \t\n", "b"),
        (3, generate_text(100_000, "long"), "b"),
        duplicate_row,
        duplicate_row,
        (None, generate_text(30, "anonymous"), None),
        (5, "Ünï 😀 ÇA", "a"),
    ]
