"""Corpus table reader and helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rideflow.datasets import table_path
from rideflow.functions import ColumnOrName
from rideflow.session import configure

# Target bytes of text a task processes at a time. A single document may exceed this.
_SLICE_BYTES = 2**20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterable[pa.RecordBatch]


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return configure(spark).read.parquet(table_path(data_dir, table))


def sanitized_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), sanitized_text().alias("text"))


def uniform_hash(*cols: ColumnOrName) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*cols), 12) + 0.5) / 2**52


def bounded_sample(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows, selecting those with the lowest key hashes.

    Rows very unlikely to be selected are filtered first, so that each task does not have to send
    ``limit`` rows.
    """
    key_hash = uniform_hash(key)
    candidates = df.where(key_hash < (2 * limit + 100) / max(df.count(), 1))
    return candidates.orderBy(key_hash, *df.columns).limit(limit)


def split_batch(
    batch: pa.RecordBatch, sizes: pa.Array, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose total size, excluding the first row, is under ``limit``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes.to_numpy()) // limit)) + 1
    for start, stop in pairwise([0, *boundaries, len(batch)]):
        yield batch[start:stop]


def map_slices(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each partition, streaming slices of about a megabyte of ``text``.

    Spark's default batches are much larger and would be copied several times in off-heap memory,
    so this also lowers the Arrow batch size unless it is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, _SLICE_BYTES)

    def iter_slices(batches: Batches) -> Batches:
        for batch in batches:
            yield from split_batch(
                batch, pc.binary_length(batch["text"]).fill_null(0), 2 * _SLICE_BYTES
            )

    return df.mapInArrow(lambda batches: func(iter_slices(batches)), schema)


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.StringArray], Sequence[tuple]],
    columns_ddl: str,
) -> DataFrame:
    """Return each row's ``doc_id`` and the columns that ``func`` computes from its text."""
    schema = StructType.fromDDL(f"doc_id long, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Batches) -> Batches:
        for batch in batches:
            results = pa.array(func(batch["text"]), pa.struct(list(arrow_schema)[1:]))
            yield pa.record_batch(
                [batch["doc_id"], *results.flatten()], schema=arrow_schema
            )

    return map_slices(select_id_and_text(documents), process_batches, schema)
