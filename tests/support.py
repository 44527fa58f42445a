"""Shared test data builders and assertion helpers. All people and events are synthetic."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from rideflow.event_schema import EVENT_TYPES
from rideflow.sources.catalog import FileTable
from rideflow.sources.files import FileSystem
from rideflow.sources.schemas import SCHEMAS

BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_DEFAULT_VALUES = {
    "rating": 4.5,
    "distance_km": 3.0,
    "fare": 10.0,
    "amount": 10.0,
    "old_fare": 2.0,
    "new_fare": 2.5,
    "pickup": {"latitude": 41.3, "longitude": -31.6, "address": "1 Test Quay"},
    "dropoff": {"latitude": 41.4, "longitude": -31.7},
}


def timestamp_at(**offset: float) -> datetime:
    return BASE_TIME + timedelta(**offset)


def event(
    event_type: str, event_id: str = "e1", when: datetime = BASE_TIME, **fields
) -> dict:
    """Build a valid event of the given type, with optional field overrides."""
    (required,) = (spec.required for spec in EVENT_TYPES if spec.name == event_type)
    defaults = _DEFAULT_VALUES | {
        "started_at": when.isoformat(),
        "completed_at": when.isoformat(),
    }
    envelope = {
        "event_id": event_id,
        "event_type": event_type,
        "event_ts": when.isoformat(),
    }
    return (
        envelope
        | {field: defaults.get(field, f"{field}-1") for field in required}
        | fields
    )


def bronze_row(payload: dict, **columns) -> dict:
    event_ts = datetime.fromisoformat(payload["event_ts"])
    return {
        "event_id": payload["event_id"],
        "event_type": payload["event_type"],
        "event_ts": event_ts,
        "raw_payload": json.dumps(payload),
        "source_file": "events_0.parquet",
        "run_id": "run-0",
        "ingested_at": timestamp_at(days=30),
        "event_date": event_ts.date(),
    } | columns


def landed_rows(source_file: str, *payloads: dict | str) -> list[dict]:
    raw_payloads = [
        item if isinstance(item, str) else json.dumps(item) for item in payloads
    ]
    return [
        {"source_file": source_file, "row_no": row_no, "raw_payload": raw_payload}
        for row_no, raw_payload in enumerate(raw_payloads)
    ]


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. `schema` is a DDL string or a table name; missing columns are null."""
    columns = (column.split() for column in SCHEMAS.get(schema, schema).split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema((n, _ARROW_TYPES[t]) for n, t in columns)
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_parquet_file(path: Path, schema: str, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return run_duckdb_sql(data_dir, f"FROM {table}")


def run_duckdb_sql(data_dir: str, sql: str) -> list[dict]:
    """Run DuckDB SQL against a dataset, reading NaN and infinite values as null."""
    with duckdb.connect() as conn:
        conn.sql("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = conn.read_parquet(str(path))
            select_exprs = (
                (
                    f"if(isfinite({col}), {col}, NULL) AS {col}"
                    if dtype == "DOUBLE"
                    else f'"{col}"'
                )
                for col, dtype in zip(
                    source.columns, map(str, source.types), strict=True
                )
            )
            source.project(", ".join(select_exprs)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table().to_pylist()


def collect_rows(rows: DataFrame | Sequence[dict], *columns: str) -> list[dict]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow().to_pylist()
    return (
        [{column: row[column] for column in columns} for row in rows]
        if columns
        else list(rows)
    )


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return the sorted values of one column, or sorted tuples of several, with nulls first."""
    records = sorted(
        (tuple(row.values()) for row in collect_rows(df, *columns)), key=_sort_key
    )
    return records if len(columns) > 1 else [value for (value,) in records]


def assert_same_rows(
    actual: DataFrame | Sequence[dict], expected: DataFrame | Sequence[dict]
):
    """Assert rows match on the expected columns, in any order, with a float tolerance of 1e-9."""
    expected = collect_rows(expected)
    first_row = expected[0] if expected else {}
    columns = sorted(
        first_row, key=lambda c: any(isinstance(row[c], float) for row in expected)
    )
    actual_rows, expected_rows = (
        sorted(
            (tuple(row[column] for column in columns) for row in rows), key=_sort_key
        )
        for rows in (collect_rows(actual), expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert all(map(_values_equal, left, right)), f"{columns}: {left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def parse_strict_json(text: str | None):
    """Parse strict JSON. Return the ValueError class, rather than raising, on invalid input."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return ValueError


def to_local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


class SimulatedCrash(BaseException):
    """Simulates a killed process. Extends BaseException to bypass `except Exception` handlers."""


@contextmanager
def stopped_at(
    path_part: str,
    method: str = "create_text",
    stop: type[BaseException] = SimulatedCrash,
) -> Iterator[None]:
    """Inject a failure just before a matching file is published and assert the block raises."""
    original = getattr(FileSystem, method)

    def fail_on_matching_path(self, *args):
        if path_part in args[-1 if method == "move" else 0]:
            raise stop(f"stopped at {path_part}")
        return original(self, *args)

    with mock.patch.object(FileSystem, method, fail_on_matching_path):
        with pytest.raises(BaseException, match="stopped at"):
            yield


@contextmanager
def stopped_inside(table_name: str, method: str, rows_written: int) -> Iterator[None]:
    """Inject a crash after a partial append or overwrite and assert the block raises."""
    original = getattr(FileTable, method)

    def crash_after_partial_write(self, df, *args):
        if not self.name.endswith(table_name):
            return original(self, df, *args)
        original(self, df.limit(rows_written), *args)
        raise SimulatedCrash(f"stopped inside {table_name}")

    with mock.patch.object(FileTable, method, crash_after_partial_write), pytest.raises(
        SimulatedCrash
    ):
        yield


def list_data_files(table) -> list[Path]:
    return sorted(to_local_path(table.path).rglob("part-*"))


# Only Exception subclasses propagate from a micro-batch callback to Spark; others hang the query.
inject_stream_failure = partial(stopped_at, stop=OSError)


def _sort_key(values: tuple) -> list:
    return [
        (v is not None, float(f"{v:.7g}") if isinstance(v, float) else v)
        for v in values
    ]


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
