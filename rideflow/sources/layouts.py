"""Detect and normalize landed file layouts: flat columns, a JSON payload, or both."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    json_object_keys,
    size,
    struct,
    to_json,
    when,
)

from rideflow.event_schema import ALL_FIELDS, COMMON_FIELDS, FieldKind, get_field_kind
from rideflow.functions.numbers import finite_or_null
from rideflow.operators.joins import lookup_join


def with_payload(landed_df: DataFrame) -> DataFrame:
    """Fill null ``raw_payload`` values by serializing the row's flat columns to JSON.

    Flat columns other than the common fields are dropped, since the payload now covers them.
    """
    flat_fields = tuple(field for field in ALL_FIELDS if field in landed_df.columns)
    filled_df = landed_df.withColumn(
        "raw_payload", coalesce("raw_payload", _as_json(flat_fields))
    )
    fields_to_drop = [field for field in flat_fields if field not in COMMON_FIELDS]
    return filled_df.drop(*fields_to_drop)


def rebuild_payloads(landed_df: DataFrame) -> DataFrame:
    """Return the rebuilt payload, field names and field count for rows with no ``raw_payload``."""
    return (
        with_payload(landed_df.filter("raw_payload IS NULL"))
        .withColumn("fields", json_object_keys("raw_payload"))
        .select(
            "source_file",
            "row_no",
            "raw_payload",
            array_join("fields", ",").alias("field_names"),
            size("fields").alias("field_count"),
        )
    )


def detect_file_layouts(landed_df: DataFrame) -> DataFrame:
    """Classify each file as 'columns' (flat columns only), 'payload' (JSON only) or 'full' (both)."""
    has_flat_value = coalesce(
        *(col(field).cast("string") for field in ALL_FIELDS)
    ).isNotNull()
    layout = (
        when(count("raw_payload") == 0, "columns")
        .when(bool_or(has_flat_value), "full")
        .otherwise("payload")
    )
    return landed_df.groupBy("source_file").agg(layout.alias("layout"))


def with_layout(landed_df: DataFrame) -> DataFrame:
    return lookup_join(landed_df, detect_file_layouts(landed_df), ["source_file"])


@cache
def _as_json(fields: tuple[str, ...]) -> Column:
    values = (
        (
            finite_or_null(col(field)).alias(field)
            if get_field_kind(field) is FieldKind.NUMBER
            else field
        )
        for field in fields
    )
    return to_json(struct(*values), {"ignoreNullFields": "true"})
