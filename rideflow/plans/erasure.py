"""Process rider erasure requests by removing PII from all lakehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    collect_set,
    explode,
    json_object_keys,
    length,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    substring,
    when,
)

from rideflow.functions.json_values import is_blank, drop_json_keys
from rideflow.operators.days import distinct_days
from rideflow.operators.frames import empty_dataframe, union_all
from rideflow.operators.joins import KeySet
from rideflow.operators.payloads import is_object, parse_payload_fields, sent
from rideflow.plans.ride_fold import LOCATION_COLUMNS
from rideflow.session import run_concurrently
from rideflow.sources.dead_letters import QUARANTINES
from rideflow.sources.lake import Lake
from rideflow.sources.tables import Table
from rideflow.streaming.following import INBOX_PREFIX

logger = logging.getLogger(__name__)

_CONTACT_FIELDS = ("name", "email", "phone")
PII_KEYS = (*_CONTACT_FIELDS, "pickup", "dropoff")
PII_COLUMNS = (*_CONTACT_FIELDS, *LOCATION_COLUMNS)

_ID_COLUMNS = ("rider_id", "ride_id")
_TEXT_COLUMNS = ("raw_payload", "raw_message")


def erase_riders(lake: Lake, requests_df: DataFrame) -> None:
    """Erase PII from rows with a requested ``rider_id`` and rows that share their ``ride_id``.

    PII keys are dropped from payloads, and PII columns are set to null in other tables. A payload
    that is not a JSON object is emptied if it contains a requested ID anywhere. IDs are retained,
    so retrying an interrupted erasure finds the same rows. Only partitions with changed rows are
    rewritten.

    Landed files and staging data orphaned by killed jobs are not modified; the latter is logged.
    """
    quarantines = (quarantine.view(lake) for quarantine in QUARANTINES)
    tables = [
        table.recovered() for table in (*lake.tables(), *quarantines) if table.exists()
    ]
    for table in tables:
        if table.spec.name.startswith(INBOX_PREFIX) and table.progress.days:
            raise RuntimeError(
                f"a stream has yet to read {table.name}; let it finish first"
            )
    tables = [
        table
        for table in tables
        if {*_ID_COLUMNS, *_TEXT_COLUMNS} & {*table.read().columns}
    ]
    valid_requests_df = requests_df.filter(~is_blank(col("rider_id")))
    riders = KeySet(valid_requests_df, "rider_id")
    # Safe to collect: IDs totaling n bytes have fewer than sqrt(2n) distinct lengths.
    (id_lengths,) = valid_requests_df.agg(collect_set(octet_length("rider_id"))).first()

    ids = [_with_ids(table.read()).select(*_ID_COLUMNS) for table in tables]
    ids = union_all(
        [empty_dataframe(lake.spark, "rider_id string, ride_id string"), *ids]
    )
    rides = KeySet(riders.keep(ids).filter(~is_blank(col("ride_id"))), "ride_id")
    run_concurrently(
        lake.spark, [partial(_erase, t, riders, rides, id_lengths) for t in tables]
    )
    for folder in (folder for table in tables for folder in table.leftovers()):
        logger.warning(
            "%s was left by a stopped job and may hold erased fields", folder
        )


def erasure_report(table_name: str, df: DataFrame) -> DataFrame:
    """Report the number of PII fields remaining in each row of a table as ``personal_fields``."""
    if "raw_payload" in df.columns:
        df, pii_fields = parse_payload_fields(df, PII_KEYS), map(sent, PII_KEYS)
    else:
        pii_fields = (col(column) for column in PII_COLUMNS if column in df.columns)
        df = df.withColumn("raw_payload", lit(None).cast("string"))
    return df.select(
        lit(table_name).alias("table_name"),
        col("event_id" if "event_id" in df.columns else "ride_id").alias("record_id"),
        "source_file",
        "raw_payload",
        col("raw_payload").eqNullSafe("").alias("payload_empty"),
        sum(field.isNotNull().cast("int") for field in pii_fields).alias(
            "personal_fields"
        ),
    )


def _text_column(df: DataFrame) -> str | None:
    return next((column for column in _TEXT_COLUMNS if column in df.columns), None)


def _with_ids(df: DataFrame) -> DataFrame:
    """Pack each record into a ``row`` struct, alongside its ID columns and any ``raw_payload``."""
    row = struct("*").alias("row")
    if text_column := _text_column(df):
        parsed_df = parse_payload_fields(
            df.select(row, col(text_column).alias("raw_payload")), _ID_COLUMNS
        )
        return parsed_df.withColumns({name: sent(name) for name in _ID_COLUMNS})
    ids = (
        col(name) if name in df.columns else lit(None).cast("string")
        for name in _ID_COLUMNS
    )
    return df.select(row, *ids).toDF("row", *_ID_COLUMNS)


def _erase(
    table: Table, riders: KeySet, rides: KeySet, id_lengths: Sequence[int]
) -> None:
    flagged_df = rides.mark(riders.mark(_with_ids(table.read()), "is_rider"), "is_ride")
    matches_request = col("is_rider") | col("is_ride")
    if text_column := _text_column(table.read()):
        payload = col("raw_payload")
        malformed_digests = _find_malformed_payloads_with_ids(
            _with_ids(table.read()), riders, id_lengths
        )
        flagged_df = malformed_digests.mark(
            flagged_df.withColumn("digest", _hash_if_malformed()), "is_named"
        )
        has_pii = arrays_overlap(json_object_keys(payload), lit(list(PII_KEYS)))
        redacted_payload = when(
            matches_request & has_pii, drop_json_keys(payload, PII_KEYS)
        )
        updates = {
            text_column: redacted_payload.when(col("is_named"), "").otherwise(payload)
        }
    else:
        pii_columns = (
            column for column in PII_COLUMNS if column in table.read().columns
        )
        updates = {
            column: when(~matches_request, col("row")[column]) for column in pii_columns
        }

    redacted_row = col("row")
    is_changed = lit(False)
    for column, value in updates.items():
        redacted_row = redacted_row.withField(column, value)
        is_changed |= ~value.eqNullSafe(col("row")[column])
    if days := distinct_days(
        flagged_df.filter(is_changed).select("row.*"), table.entry.day()
    ):
        redacted_df = (
            flagged_df.select(redacted_row.alias("row"))
            .select("row.*")
            .filter(table.entry.is_on(days))
        )
        table.draft(redacted_df, days, is_upkeep=True).publish()


def _hash_if_malformed() -> Column:
    return when(~is_object(), sha2("raw_payload", 256))


def _find_malformed_payloads_with_ids(
    df: DataFrame, riders: KeySet, id_lengths: Sequence[int]
) -> KeySet:
    """Return the ``digest`` of each non-JSON-object payload whose bytes contain a requested ID."""
    max_start = length("bytes") - col("length") + 1
    substrings_df = (
        df.filter(~is_object())
        .withColumns(
            {"digest": _hash_if_malformed(), "bytes": col("raw_payload").cast("binary")}
        )
        .withColumn("length", explode(lit(list(id_lengths)).cast("array<int>")))
        .withColumn("start", explode(when(max_start > 0, sequence(lit(1), max_start))))
        .select(
            "digest",
            substring("bytes", "start", "length").cast("string").alias("rider_id"),
        )
    )
    return KeySet(riders.keep(substrings_df), "digest")
