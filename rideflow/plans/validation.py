"""Validate events against the event schema with one generated expression and no Python UDF."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from rideflow.event_schema import (
    COMMON_FIELDS,
    EVENT_TYPES,
    UPPER_LIMITS,
    EventType,
    FieldKind,
    get_field_kind,
)
from rideflow.functions.choices import Case, case_when, map_labels
from rideflow.functions.geo import is_valid_coordinate
from rideflow.functions.json_values import is_json
from rideflow.operators.frames import evaluate_once
from rideflow.operators.payloads import (
    is_object,
    missing,
    parse_payload_fields,
    sent,
    typed,
)
from rideflow.sources.layouts import with_payload

# Rejection reasons. Dashboards and alerts match on these exact strings.
NO_ERROR = ""
EMPTY = "raw_payload is empty"
INVALID_JSON = "raw_payload is invalid JSON"
NOT_AN_OBJECT = "event must be a JSON object"
MISSING_COMMON = "missing required common field: {field}"
UNSUPPORTED_TYPE = "unsupported event_type: "
MISSING_REQUIRED = "missing required field for {event_type}: {field}"
MALFORMED = {
    FieldKind.NUMBER: "{field} must be numeric",
    FieldKind.TIMESTAMP: "{field} must be an ISO timestamp",
    FieldKind.LOCATION: "{field} must contain latitude and longitude",
}
NEGATIVE = "{field} must be non-negative"
OUTSIDE_LIMITS = "{field} must be between 0 and {limit}"


def validate_payloads(df: DataFrame) -> DataFrame:
    """Parse ``raw_payload`` with ``parse_payload_fields`` and add validation result columns.

    ``error_reason`` reports the first failed rule. For a valid event it is '', ``is_valid``
    is true and ``target_table`` names the event's silver table.
    """
    validated = evaluate_once(
        parse_payload_fields(df), "error_reason", _first_validation_error()
    )
    is_valid = col("error_reason") == NO_ERROR
    destination = when(is_valid, target_table(sent("event_type")))
    return validated.withColumns({"is_valid": is_valid, "target_table": destination})


def validate_landed_rows(landed: DataFrame) -> DataFrame:
    return validate_payloads(with_payload(landed))


def target_table(event_type: Column) -> Column:
    """Return the silver table name for an event type, or null if the type is unknown."""
    return map_labels(
        event_type,
        {event_spec.name: event_spec.target_table for event_spec in EVENT_TYPES},
    )


def is_malformed(field: str) -> Column:
    """Check whether a field is invalid for its expected type. Assumes the field is present."""
    value = typed(field)
    if get_field_kind(field) is FieldKind.LOCATION:
        return ~is_valid_coordinate(value["latitude"], value["longitude"])
    return value.isNull()


def is_out_of_range(field: str) -> Column:
    """Check whether a well-formed number is outside its allowed range."""
    number = typed(field)
    return (
        ~number.between(0, UPPER_LIMITS[field]) if field in UPPER_LIMITS else number < 0
    )


@cache
def _first_validation_error() -> Column:
    payload = col("raw_payload")
    event_type = sent("event_type")
    parse_error = (
        when(payload.isNull() | (payload == ""), EMPTY)
        .when(is_json(payload), NOT_AN_OBJECT)
        .otherwise(INVALID_JSON)
    )
    rules = [(~is_object(), parse_error)]
    rules += [
        (missing(field), MISSING_COMMON.format(field=field)) for field in COMMON_FIELDS
    ]
    for event_spec in EVENT_TYPES:
        rules.append(
            (event_type == event_spec.name, case_when(_rules_for(event_spec), NO_ERROR))
        )
    return case_when(rules, otherwise=concat(lit(UNSUPPORTED_TYPE), event_type))


def _rules_for(event_spec: EventType) -> Iterator[Case]:
    """Yield an event type's rules in order: event timestamp, missing fields, then invalid values."""
    yield from _value_rules("event_ts")
    for field in event_spec.required:
        yield missing(field), MISSING_REQUIRED.format(
            event_type=event_spec.name, field=field
        )
    for field in event_spec.required:
        yield from _value_rules(field)


def _value_rules(field: str) -> Iterator[Case]:
    field_kind = get_field_kind(field)
    if field_kind in MALFORMED:
        yield is_malformed(field), MALFORMED[field_kind].format(field=field)
    if field_kind is FieldKind.NUMBER:
        reason = OUTSIDE_LIMITS if field in UPPER_LIMITS else NEGATIVE
        yield is_out_of_range(field), reason.format(
            field=field, limit=UPPER_LIMITS.get(field)
        )
