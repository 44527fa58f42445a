"""Write raw feed messages to landing files, quarantining those that are not JSON objects."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    concat_ws,
    date_format,
    instr,
    json_object_keys,
    lit,
    overlay,
    size,
    to_date,
    when,
)

from rideflow.event_schema import ALL_FIELDS, FieldKind, get_field_kind
from rideflow.functions.json_values import is_json, is_json_object, sort_json_keys
from rideflow.operators.payloads import parse_payload_fields, sent, typed
from rideflow.session import run_concurrently
from rideflow.sources.dead_letters import INVALID_JSON
from rideflow.sources.delivery import write_and_publish_files
from rideflow.sources.journal import Batch
from rideflow.sources.lake import Lake
from rideflow.streaming.runner import Continuously, run_stream

# Quarantine reasons. Alerts match on these exact strings.
NOT_JSON = "invalid JSON"
NOT_AN_OBJECT = "websocket message must be a JSON object"

# Format of received_at when it is used as the default for a missing event_ts.
DEFAULT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

# About 20 MB of Parquet, small enough for one task to decode in full.
EVENTS_PER_FILE = 200_000


def fill_defaults(messages: DataFrame) -> DataFrame:
    """Add ``raw_payload``, defaulting event_id to a new UUID and event_ts to the receipt time.

    Only missing keys are filled, as flagged by ``id_defaulted`` and ``ts_defaulted``; explicit
    nulls and blanks are preserved. A message that is not a single JSON object remains invalid.
    Generated IDs are nondeterministic, so materialize the result before reusing it.
    """
    defaults = {
        "id_defaulted": ("event_id", F.uuid()),
        "ts_defaulted": ("event_ts", date_format("received_at", DEFAULT_TIME_FORMAT)),
    }
    flags = {flag: ~array_contains("_keys", key) for flag, (key, _) in defaults.items()}
    default_members = [
        when(col(flag), concat(lit(f'"{key}":"'), value, lit('"')))
        for flag, (key, value) in defaults.items()
    ]
    # A trailing empty string adds a comma before the message's existing members.
    defaults_fragment = concat_ws(",", *default_members, when(size("_keys") > 0, ""))
    insert_position = instr("raw_message", "{") + 1
    return (
        messages.withColumn("_keys", json_object_keys("raw_message"))
        .withColumns(flags)
        .withColumn(
            "raw_payload", overlay("raw_message", defaults_fragment, insert_position, 0)
        )
        .drop("_keys")
    )


def normalize(messages: DataFrame) -> DataFrame:
    """Fill defaults and sort keys. ``raw_payload`` is null unless the message is a JSON object."""
    return fill_defaults(messages).withColumn(
        "raw_payload", sort_json_keys(col("raw_payload"))
    )


def flatten(normalized: DataFrame) -> DataFrame:
    """Flatten payloads to one column per event field: numbers as doubles, the rest as strings."""
    field_columns = [
        (
            typed(field) if get_field_kind(field) is FieldKind.NUMBER else sent(field)
        ).alias(field)
        for field in ALL_FIELDS
    ]
    return parse_payload_fields(normalized.dropna(subset="raw_payload")).select(
        "message_id",
        "connection_id",
        "received_at",
        "id_defaulted",
        *field_columns,
        "raw_payload",
    )


def build_invalid_json_dead_letters(messages: DataFrame) -> DataFrame:
    """Return a dead letter for each message that is not a single JSON object."""
    raw_message = col("raw_message")
    return messages.filter(~is_json_object(raw_message)).select(
        "message_id",
        "raw_message",
        when(is_json(raw_message), NOT_AN_OBJECT).otherwise(NOT_JSON).alias("error"),
        col("received_at").alias("failed_at"),
        to_date("received_at").alias("failed_date"),
    )


def write_to_landing(
    lake: Lake, events: DataFrame, events_per_file: int, batch: Batch | None = None
) -> None:
    """Write events to the pending folder, with file names that sort by flush time."""
    # A partitioned write opens files lazily, so a task without rows writes no empty file.
    writer = (
        events.withColumn("flush", lit(0)).write.format("parquet").partitionBy("flush")
    )
    writer = writer.option("maxRecordsPerFile", events_per_file)
    write_and_publish_files(lake.spark, writer, lake.pending, _batch_file_name, batch)


def ingest(
    lake: Lake,
    messages: DataFrame,
    events_per_file: int = EVENTS_PER_FILE,
    schedule: Continuously | None = None,
) -> None:
    """Write each message in a stream exactly once, to a pending file or to quarantine.

    Messages are flushed at the end of each scheduled interval and when the job stops, in files of
    at most ``events_per_file`` events. Reaching that size does not trigger an early flush.
    """

    def write_batch(normalized: DataFrame, batch: Batch) -> None:
        dead_letters = build_invalid_json_dead_letters(
            normalized.filter("raw_payload IS NULL")
        )
        writes = [
            lambda: write_to_landing(lake, flatten(normalized), events_per_file, batch),
            lambda: INVALID_JSON.append(lake, dead_letters, batch),
        ]
        run_concurrently(lake.spark, writes)

    run_stream(lake, "ingest", normalize(messages), write_batch, schedule)


def _batch_file_name() -> str:
    return f"events_{datetime.now(UTC):%Y%m%dT%H%M%S%f}_{uuid.uuid4().hex}.parquet"
