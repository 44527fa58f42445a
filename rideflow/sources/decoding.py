"""Decode landed Parquet files that have unknown schemas and may be corrupt.

A writer that infers its schema per batch stores all-digit IDs as integers, all-null columns as the
null type, and any key added by a producer as an extra column. Spark's reader needs one schema for
all files, so each file is instead decoded once with Arrow inside a task.
"""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Row lineage columns. Unlike a file's other columns, these are not part of the event payload.
_LINEAGE_TYPES = {
    "source_file": pa.string(),
    "row_no": pa.int64(),
    "message_id": pa.int64(),
}


def decode_parquet_rows(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Decode (name, content) pairs into rows tagged with ``file`` and a row index, ``place``.

    Each row has any lineage columns from the file, the requested columns as strings, and a
    ``raw_payload``, which is rebuilt from the non-lineage columns if absent. Missing columns are
    null. A file that cannot be fully read yields a single row with a null ``place``.
    """
    string_fields = dict.fromkeys([*columns, "raw_payload"], pa.string())
    schema = pa.schema(
        {"file": pa.string(), "place": pa.int64()} | _LINEAGE_TYPES | string_fields
    )
    return files_df.mapInArrow(
        partial(_decode_files, schema=schema), from_arrow_schema(schema)
    )


def _decode_files(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_name, content in zip(*batch.columns, strict=True):
            try:
                parquet_file = pq.ParquetFile(pa.BufferReader(content.as_buffer()))
                table = _conformed(
                    parquet_file.read(use_threads=False), file_name, schema
                )
            except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError):
                table = pa.Table.from_pylist([{"file": file_name.as_py()}], schema)
            yield from table.to_batches(max_chunksize=10_000)


def _conformed(table: pa.Table, file_name: pa.Scalar, schema: pa.Schema) -> pa.Table:
    columns = {field.name: _column(table, field) for field in schema}
    payloads = columns["raw_payload"]
    if payloads.null_count:
        rebuilt_payloads = map(
            _serialize_payload, table.filter(payloads.is_null()).to_pylist()
        )
        payloads = pc.replace_with_mask(
            payloads, payloads.is_null(), pa.array(rebuilt_payloads)
        )
    metadata_columns = {
        "file": pa.repeat(file_name, len(table)),
        "place": range(len(table)),
    }
    return pa.table(columns | metadata_columns | {"raw_payload": payloads}, schema)


def _column(table: pa.Table, field: pa.Field) -> pa.Array:
    if field.name not in table.column_names or field.name in ("file", "place"):
        return pa.nulls(len(table), field.type)
    values = table[field.name].combine_chunks()
    if pa.types.is_nested(values.type):
        json_strings = (
            None if v is None else json.dumps(v, default=str)
            for v in values.to_pylist()
        )
        values = pa.array(json_strings, pa.string())
    return values.cast(field.type)


def _serialize_payload(row: dict) -> str:
    def has_value(value) -> bool:
        return math.isfinite(value) if isinstance(value, float) else value is not None

    fields = {
        key: value
        for key, value in row.items()
        if key not in _LINEAGE_TYPES and has_value(value)
    }
    return json.dumps(fields, default=str, ensure_ascii=False, separators=(",", ":"))
