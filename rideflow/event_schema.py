"""Event schema definitions, from which validation, landing and silver logic are generated."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum


class FieldKind(Enum):
    TEXT = "text"
    NUMBER = "number"
    TIMESTAMP = "timestamp"
    LOCATION = "location"


@dataclass(frozen=True)
class EventType:
    name: str
    target_table: str
    required: tuple[str, ...]


COMMON_FIELDS = ("event_id", "event_type", "event_ts")

# Each event type with its target silver table and its required fields, in validation order.
EVENT_TYPES = (
    EventType(
        "new_vehicle", "vehicles", ("vehicle_id", "type", "model", "license_plate")
    ),
    EventType("new_service", "services", ("service_id", "name", "service_type")),
    EventType(
        "new_driver",
        "drivers",
        ("driver_id", "name", "license_number", "rating", "vehicle_id"),
    ),
    EventType("new_rider", "riders", ("rider_id", "name", "email", "phone")),
    EventType(
        "ride_requested",
        "ride_events",
        ("ride_id", "rider_id", "driver_id", "service_id", "pickup", "dropoff"),
    ),
    EventType("ride_started", "ride_events", ("ride_id", "driver_id", "started_at")),
    EventType(
        "trip_completed",
        "ride_events",
        ("ride_id", "distance_km", "fare", "completed_at"),
    ),
    EventType(
        "payment_completed",
        "payments",
        ("payment_id", "ride_id", "rider_id", "amount", "payment_method"),
    ),
    EventType("fare_changed", "fare_changes", ("service_id", "old_fare", "new_fare")),
)

# Maps each ride event type to its lifecycle status.
RIDE_STATUSES = {
    "ride_requested": "requested",
    "ride_started": "started",
    "trip_completed": "completed",
}

# Fields not listed here are plain text.
FIELDS_BY_KIND = {
    FieldKind.NUMBER: (
        "rating",
        "distance_km",
        "fare",
        "amount",
        "old_fare",
        "new_fare",
    ),
    FieldKind.TIMESTAMP: ("event_ts", "started_at", "completed_at"),
    FieldKind.LOCATION: ("pickup", "dropoff"),
}

# All numeric fields must be non-negative; these also have an inclusive upper bound.
UPPER_LIMITS = {"rating": 5}

LOCATION_PARTS = ("latitude", "longitude", "address")

# All fields across event types, in landing file column order.
ALL_FIELDS = (
    *COMMON_FIELDS,
    "vehicle_id",
    "type",
    "model",
    "license_plate",
    "service_id",
    "name",
    "service_type",
    "driver_id",
    "license_number",
    "rating",
    "rider_id",
    "email",
    "phone",
    "ride_id",
    "pickup",
    "dropoff",
    "started_at",
    "completed_at",
    "distance_km",
    "fare",
    "payment_id",
    "amount",
    "payment_method",
    "old_fare",
    "new_fare",
)


def get_field_kind(field: str) -> FieldKind:
    return next(
        (kind for kind, fields in FIELDS_BY_KIND.items() if field in fields),
        FieldKind.TEXT,
    )


def event_types_for_table(table: str) -> tuple[str, ...]:
    return tuple(
        event_type.name
        for event_type in EVENT_TYPES
        if event_type.target_table == table
    )
