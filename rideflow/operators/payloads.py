"""Extract event fields from JSON payloads as raw strings and typed values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, struct

from rideflow.event_schema import ALL_FIELDS, LOCATION_PARTS, FieldKind, get_field_kind
from rideflow.functions.json_values import (
    as_number,
    as_timestamp,
    is_blank,
    object_fields,
    parse_object,
)
from rideflow.operators.frames import evaluate_once


def parse_payload_fields(
    df: DataFrame, fields: Sequence[str] = ALL_FIELDS
) -> DataFrame:
    """Parse ``raw_payload`` once and add the columns read by ``sent``, ``typed`` and ``missing``.

    Spark prunes any of these columns that are unused.
    """
    parsed_df = df.withColumn("_parsed", parse_object(col("raw_payload"), fields))
    fields_to_cast = [
        field for field in fields if get_field_kind(field) is not FieldKind.TEXT
    ]
    location_fields = [
        field for field in fields if get_field_kind(field) is FieldKind.LOCATION
    ]
    return (
        evaluate_once(parsed_df, "sent", object_fields(col("_parsed")))
        .select("*", *map(_missing_flag, fields), *map(_cast_field, fields_to_cast))
        .withColumns(
            {f"typed_{field}": _location_parts(field) for field in location_fields}
        )
        .drop("_parsed")
    )


def is_object() -> Column:
    """Return whether the payload is a single JSON object. If not, all its fields are null."""
    return isnotnull("sent")


@cache
def sent(field: str) -> Column:
    """Return the raw field as text: strings unquoted, other values as compact JSON."""
    return col(f"sent.{field}")


@cache
def typed(field: str) -> Column:
    """Return the field cast according to its ``FieldKind``, or null if the cast fails."""
    return (
        sent(field)
        if get_field_kind(field) is FieldKind.TEXT
        else col(f"typed_{field}")
    )


@cache
def missing(field: str) -> Column:
    """Return whether the field is absent, null or blank."""
    return col(f"missing_{field}")


@cache
def _missing_flag(field: str) -> Column:
    return is_blank(sent(field)).alias(f"missing_{field}")


@cache
def _cast_field(field: str) -> Column:
    match get_field_kind(field):
        case FieldKind.NUMBER:
            value = as_number(sent(field))
        case FieldKind.TIMESTAMP:
            value = as_timestamp(sent(field))
        case _:
            # A location is a JSON object or a JSON-encoded string. Both read the same as text.
            value = parse_object(sent(field), LOCATION_PARTS)
    return value.alias(f"typed_{field}")


@cache
def _location_parts(field: str) -> Column:
    location = object_fields(typed(field))
    return struct(
        as_number(location["latitude"]).alias("latitude"),
        as_number(location["longitude"]).alias("longitude"),
        location["address"].alias("address"),
    )
