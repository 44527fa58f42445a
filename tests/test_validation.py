"""Tests for event validation rules and their precedence. Invalid payloads are synthetic."""

import json

import pytest
from pyspark.sql.functions import col

from rideflow.event_schema import ALL_FIELDS, COMMON_FIELDS, EVENT_TYPES
from rideflow.functions.json_values import (
    as_number,
    as_timestamp,
    is_json,
    is_json_object,
)
from rideflow.operators.payloads import is_object, parse_payload_fields
from rideflow.plans import queries
from rideflow.plans.validation import validate_payloads
from tests.awkward_data import MALFORMED_JSON_TEXTS, mutate_json
from tests.support import (
    timestamp_at,
    event,
    make_df,
    collect_rows,
    parse_strict_json,
    read_table_rows,
)


def run_validation(spark, *payloads) -> list[dict]:
    texts = [json.dumps(p) if isinstance(p, dict) else p for p in payloads]
    df = make_df(spark, "raw_payload string", [{"raw_payload": text} for text in texts])
    return collect_rows(
        validate_payloads(df).select("is_valid", "error_reason", "target_table")
    )


def evaluate_column_function(spark, column_fn, texts) -> list:
    df = make_df(spark, "text string", [{"text": text} for text in texts])
    return [
        row["result"]
        for row in collect_rows(df.withColumn("result", column_fn(col("text"))))
    ]


def without_field(payload: dict, field: str) -> dict:
    return {key: value for key, value in payload.items() if key != field}


def test_landing_columns_cover_all_required_fields():
    required_fields = {
        field for event_type in EVENT_TYPES for field in event_type.required
    }
    assert sorted(ALL_FIELDS) == sorted({*COMMON_FIELDS, *required_fields})


def test_valid_events_are_routed_to_their_target_tables(spark):
    assert run_validation(
        spark, *(event(event_type.name) for event_type in EVENT_TYPES)
    ) == [
        {"is_valid": True, "error_reason": "", "target_table": event_type.target_table}
        for event_type in EVENT_TYPES
    ]


def test_error_reason_includes_missing_required_field(spark):
    cases = [
        (event_type.name, field)
        for event_type in EVENT_TYPES
        for field in event_type.required
    ]
    results = run_validation(
        spark, *(without_field(event(event_type), field) for event_type, field in cases)
    )
    assert [result["error_reason"] for result in results] == [
        f"missing required field for {event_type}: {field}"
        for event_type, field in cases
    ]
    assert not any(result["is_valid"] or result["target_table"] for result in results)


def test_error_reason_reports_first_failed_rule(spark):
    invalid_location = {"latitude": 200, "longitude": 0}
    cases = [
        (None, "raw_payload is empty"),
        ("", "raw_payload is empty"),
        (" ", "raw_payload is invalid JSON"),
        ("[1]", "event must be a JSON object"),
        ({}, "missing required common field: event_id"),
        (
            event("new_rider") | {"event_type": " "},
            "missing required common field: event_type",
        ),
        ({"event_id": 0, "event_type": "x"}, "missing required common field: event_ts"),
        (
            {"event_id": 0, "event_type": 17, "event_ts": "soon"},
            "unsupported event_type: 17",
        ),
        (
            event("new_rider", event_ts="2025-02-30", name=""),
            "event_ts must be an ISO timestamp",
        ),
        (
            event("trip_completed", distance_km="far", completed_at=None),
            "missing required field for trip_completed: completed_at",
        ),
        (
            event("trip_completed", distance_km=-1, fare="x"),
            "distance_km must be non-negative",
        ),
        (event("trip_completed", fare=True, completed_at="x"), "fare must be numeric"),
        (event("new_driver", rating=-1), "rating must be between 0 and 5"),
        (event("new_driver", rating="5.1"), "rating must be between 0 and 5"),
        (
            event("ride_started", started_at=1743429809),
            "started_at must be an ISO timestamp",
        ),
        (
            event("ride_requested", dropoff=invalid_location),
            "dropoff must contain latitude and longitude",
        ),
        (event("new_driver", rating="5"), ""),
        (event("new_vehicle", type=False, model=0, license_plate={}), ""),
        (
            event(
                "ride_requested",
                fare="unchecked",
                pickup='{"latitude":90,"longitude":"180"}',
            ),
            "",
        ),
    ]
    results = run_validation(spark, *(payload for payload, _ in cases))
    assert [result["error_reason"] for result in results] == [
        reason for _, reason in cases
    ]


def test_duplicate_json_key_uses_last_value(spark):
    valid_json = json.dumps(event("new_rider"))
    null_first, null_last = run_validation(
        spark, '{"name": null, ' + valid_json[1:], valid_json[:-1] + ', "name": null}'
    )
    assert null_first["is_valid"] and not null_last["is_valid"]


def test_as_number_accepts_only_finite_decimals(spark):
    valid = {"1": 1.0, " +7.5 ": 7.5, " .5": 0.5, "5.": 5.0, "-2E2": -200.0}
    invalid = [
        "",
        "NaN",
        "Infinity",
        "1e400",
        "7d",
        "1f",
        "12,50",
        "0x1F",
        "1_0",
        "true",
        "٣",
        None,
    ]
    assert evaluate_column_function(spark, as_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_as_timestamp_accepts_only_iso_timestamps(spark):
    valid = {
        "2025-03-03": timestamp_at(),
        "2025-03-03 10": timestamp_at(hours=10),
        "2025-03-03T10Z": timestamp_at(hours=10),
        "2025-03-03T10-08:00": timestamp_at(hours=18),
        "2025-03-03T10:30+0530": timestamp_at(hours=5),
        "2025-03-03T00:00:00-00:30": timestamp_at(minutes=30),
        "2025-03-03T00:00:00-23:59": timestamp_at(hours=23, minutes=59),
        "2025-03-03T00:00:00.123456999Z": timestamp_at(microseconds=123456),
    }
    invalid = [
        "2025",
        "2025-03",
        "2025-3-3",
        "20250303",
        "10:00:00",
        "2025-02-29",
        "0000-01-01",
        None,
    ]
    invalid += [
        "2025-03-03T24",
        "2025-03-03T10:00:60",
        " 2025-03-03",
        "2025-03-03\n",
        "2025-03-03Z",
    ]
    assert evaluate_column_function(spark, as_timestamp, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_both_json_parsers_match_standard_library_strictness(spark):
    valid_json = json.dumps(
        event("ride_requested", note='a "b" \\ é', tags=[1, {"c": None}], n=-1.5e3)
    )
    texts = [
        *MALFORMED_JSON_TEXTS,
        *mutate_json(valid_json, 6000),
        *mutate_json('{"ride_id":"a","b":[1]}', 6000),
    ]
    df = make_df(spark, "raw_payload string", [{"raw_payload": text} for text in texts])
    raw_col = col("raw_payload")
    result_df = parse_payload_fields(df).select(
        raw_col, is_json(raw_col), is_json_object(raw_col), is_object()
    )
    for text, *actual in result_df.collect():
        value = parse_strict_json(text)
        assert actual == [value is not ValueError, *[isinstance(value, dict)] * 2], text


def test_rebuilt_payload_preserves_flat_column_values_and_order(spark, dataset):
    landing_rows = {
        (r["source_file"], r["row_no"]): r
        for r in read_table_rows(dataset, "landing_rows")
    }
    for row in collect_rows(queries.rebuild_missing_payloads(spark, dataset)):
        flat_row = landing_rows[row["source_file"], row["row_no"]]
        expected = [
            (field, flat_row[field])
            for field in ALL_FIELDS
            if flat_row[field] is not None
        ]
        assert list(json.loads(row["raw_payload"]).items()) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_payloads_do_not_raise_regardless_of_ansi_mode(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    overflow_json = json.dumps(event("trip_completed")).replace("10.0", "1e400")
    assert [
        r["is_valid"] for r in run_validation(spark, overflow_json, "[" * 5000, "\x00")
    ] == [False] * 3
