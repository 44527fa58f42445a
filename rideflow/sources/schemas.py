"""Explicit schemas for the input tables. Schema inference is never used."""

from rideflow.event_schema import ALL_FIELDS, FieldKind, get_field_kind

_LINEAGE_COLUMNS = "source_file string, run_id string, bronze_ingested_at timestamp"

# One landed column per event field; nested values are stored as JSON strings.
FLAT_COLUMNS = ", ".join(
    f"{field} {'double' if get_field_kind(field) is FieldKind.NUMBER else 'string'}"
    for field in ALL_FIELDS
)

# All columns that a landed file may contain. Missing columns are read as null.
LANDED_FILE_SCHEMA = f"source_file string, row_no bigint, message_id bigint, {FLAT_COLUMNS}, raw_payload string"

SCHEMAS = {
    "feed_messages": """
        message_id bigint, connection_id bigint, received_at timestamp, raw_message string""",
    "landing_rows": LANDED_FILE_SCHEMA,
    "landing_objects": "object_key string, size_bytes bigint, last_modified timestamp",
    "bronze_events": """
        event_id string, event_type string, event_ts timestamp, raw_payload string,
        source_file string, run_id string, ingested_at timestamp, event_date date,
        row_no bigint, message_id bigint""",
    "dead_letters": """
        event_id string, event_type string, event_ts string, source_file string, run_id string,
        raw_payload string, failed_at timestamp""",
    "rides": f"""
        ride_id string, rider_id string, driver_id string, service_id string,
        requested_at timestamp, started_at timestamp, completed_at timestamp,
        pickup_latitude double, pickup_longitude double, pickup_address string,
        dropoff_latitude double, dropoff_longitude double, dropoff_address string,
        distance_km double, fare double, {_LINEAGE_COLUMNS}""",
    "payments": f"""
        event_id string, payment_id string, ride_id string, rider_id string, amount double,
        payment_method string, event_ts timestamp, event_date date, {_LINEAGE_COLUMNS}""",
    "drivers": f"""
        event_id string, driver_id string, name string, license_number string, rating double,
        vehicle_id string, effective_at timestamp, {_LINEAGE_COLUMNS}""",
    "riders": f"""
        event_id string, rider_id string, name string, email string, phone string,
        effective_at timestamp, {_LINEAGE_COLUMNS}""",
    "vehicles": f"""
        event_id string, vehicle_id string, vehicle_type string, model string,
        license_plate string, effective_at timestamp, {_LINEAGE_COLUMNS}""",
    "services": f"""
        event_id string, service_id string, name string, service_type string,
        effective_at timestamp, {_LINEAGE_COLUMNS}""",
    "fare_changes": f"""
        event_id string, service_id string, old_fare double, new_fare double,
        event_ts timestamp, event_date date, {_LINEAGE_COLUMNS}""",
    "erasure_requests": "request_id bigint, rider_id string, requested_at timestamp",
}
