"""Generate a small random dataset with a high rate of edge cases.

IDs and timestamps come from small pools, producing many ties, hot keys, orphaned foreign keys and
corrections that change an event's type or ride. All personal data is synthetic, and the malformed
text is intentional.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from itertools import cycle
from pathlib import Path

import pyarrow.parquet as pq

from rideflow.event_schema import ALL_FIELDS, EVENT_TYPES, FieldKind, get_field_kind
from tests.support import make_arrow_table

MALFORMED_JSON_TEXTS = [
    *(
        "",
        " ",
        "ping",
        "{",
        '{"a":',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"\t"}',
    ),
    *(
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]',
        '{"a":1}] [',
        '{"a":1}]}',
    ),
    *(
        "null",
        "true",
        "17",
        '"text"',
        '"{\\"a\\":1}"',
        "[]",
        '[{"a":1}]',
        "{}",
        " { } ",
    ),
]
BLANK_VALUES = [None, "", "  ", "\t\n", " ", "　"]
EDGE_CASE_VALUES = {
    FieldKind.TEXT: [0, 17, False, {}, [], " padded ", "Ünï", "😀", 'quo"te'],
    FieldKind.NUMBER: [
        *(0, 5, 5.01, -1, True, [], "3.5", " +4 ", " 2e0", ".5", "5.", "-0.01"),
        *("NaN", "Infinity", "1e400", "7d", "12,50", "0x1F", "1_0", "٣"),
    ],
    FieldKind.TIMESTAMP: [
        *("2025-02-16", "2025-02-16 10", "2025-02-16T10Z", "2025-02-16T23:30-0500"),
        *(
            "2025-02-17T01+05:30",
            "2025-02-16T10:00:00.123456789Z",
            "2025-02-16T10:00:00+23:59",
        ),
        *(
            "2025-02-30",
            "2025-02",
            "2025-2-3",
            "20250216",
            "10:00:00",
            "2025-02-16T24:00",
            17,
        ),
        *(" 2025-02-16", "2025-02-16\n", "2025-02-16Z", "2025-02-16 10:00:00 UTC"),
    ],
    FieldKind.LOCATION: [
        *(
            {"latitude": 90, "longitude": -180},
            {"latitude": "1.5", "longitude": "2", "address": 7},
        ),
        '{"latitude": 1, "longitude": 2, "address": "Quay"}',
        '{"latitude": 1, "longitude": 2} x',
        *(
            {"latitude": 90.1, "longitude": 0},
            {"latitude": True, "longitude": 0},
            {"latitude": 1},
        ),
        *({"Latitude": 1, "longitude": 2}, [1, 2], "by the gate", {}),
    ],
}

_BASE_TIME = datetime(2025, 2, 16, 22, tzinfo=UTC)
_COORDINATES = [
    (41.3, -31.6),
    (0, 0),
    (-27.845, 0.004),
    (10, 179.999),
    (10, -179.999),
    (89.998, 20),
]


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.1):
        return None if self.random() < null_rate else value

    def id(self, prefix: str, pool_size: int) -> str:
        return f"{prefix}-{0 if self.random() < 0.3 else self.randrange(pool_size)}"

    def id_for(self, field: str) -> str:
        pool_sizes = {"ride_id": 60, "rider_id": 40, "driver_id": 8, "payment_id": 150}
        return self.id(field, pool_sizes.get(field, 4))

    def time(self) -> datetime:
        days = self.choice([-21, -7, -1, 0, 0, 0, 0, 7, 14])
        micros = self.choice([0, 0, 0, 1, 500_000])
        return _BASE_TIME + timedelta(
            days=days, minutes=5 * self.randrange(48), microseconds=micros
        )

    def money(self) -> float | None:
        return self.choice(
            [0.0, 5.0, 5.0, 10.0, 12.5, 2.125, 99.99, None, math.nan, math.inf]
        )

    def file(self, file_index: int) -> str:
        return f"events_202502{20 + file_index % 11}T{file_index:012}_f.parquet"

    def lineage(self) -> dict:
        return {
            "source_file": self.file(self.randrange(9)),
            "run_id": self.id("run", 3),
            "bronze_ingested_at": _BASE_TIME + timedelta(days=self.randrange(4)),
        }

    def value(self, field: str, edge_case_rate: float):
        kind = get_field_kind(field)
        if self.random() < edge_case_rate:
            return self.choice(EDGE_CASE_VALUES[kind] + BLANK_VALUES)
        if kind is FieldKind.NUMBER:
            return self.choice([1.25, 2, 4.5])
        if kind is FieldKind.TIMESTAMP:
            tz = timezone(timedelta(hours=self.choice([0, 0, -8, 5.5])))
            return self.time().astimezone(tz).isoformat()
        if kind is FieldKind.LOCATION:
            address = self.maybe(self.id("street", 9), 0.5)
            return {"longitude": self.randrange(9), "latitude": 1.5, "address": address}
        return self.id_for(field)

    def event(self, edge_case_rate: float) -> dict:
        event_type = self.choice([*EVENT_TYPES, *EVENT_TYPES[4:8], EVENT_TYPES[2]])
        fields = ["event_ts", *event_type.required, *self.sample(ALL_FIELDS[3:], 2)]
        event = {"event_id": self.id("event", 400), "event_type": event_type.name}
        event |= {field: self.value(field, edge_case_rate) for field in fields}
        if self.random() < edge_case_rate:
            event[self.choice(["event_id", "event_type"])] = self.choice(
                [17, "Other", *BLANK_VALUES]
            )
        if self.random() < edge_case_rate:
            device = {"event_id": 9, "b": {"z": 1, "a": 2}}
            event |= {"Fare": "x", "app.build": [1], "device": device}
        return {
            key: value
            for key, value in event.items()
            if self.random() >= edge_case_rate / 4
        }

    def text(self, event: dict) -> str:
        if self.random() < 0.1:
            return self.choice(MALFORMED_JSON_TEXTS)
        text = json.dumps(
            event, ensure_ascii=self.random() < 0.5, indent=self.choice([None, 1])
        )
        if self.random() < 0.1:
            return f'\n {{"{self.choice(list(event))}": "overridden", {text[1:]} '
        return text

    def landed(self, file_index: int, row_no: int) -> dict:
        event = self.event(0.1)
        flattened = {}
        for field, value in event.items():
            if get_field_kind(field) is FieldKind.NUMBER:
                flattened[field] = (
                    float(value) if type(value) in (int, float) else self.money()
                )
            elif value is not None:
                flattened[field] = (
                    value if isinstance(value, str) else json.dumps(value)
                )
        payload = None if file_index % 5 == 0 else self.maybe(self.text(event))
        base_row = {
            "source_file": self.file(file_index),
            "row_no": row_no,
            "raw_payload": payload,
        }
        return base_row if file_index % 5 == 1 else flattened | base_row

    def bronze(self) -> dict:
        event, lineage = self.event(0.05), self.lineage()
        return lineage | {
            "event_id": self.id("event", 300),
            "event_type": str(event.get("event_type") or "other"),
            "event_ts": self.maybe(self.choice([_BASE_TIME, self.time(), self.time()])),
            "raw_payload": self.text(event),
            "ingested_at": lineage["bronze_ingested_at"],
            "event_date": self.time().date(),
        }

    def ride(self, index: int) -> dict:
        requested_at = self.time()
        started_at = requested_at + timedelta(minutes=self.choice([-5, 0, 5, 5, 10]))
        completed_at = started_at + timedelta(
            minutes=self.choice([-5, 0, 0.01, 5, 10, 10, 25, 360, 361])
        )
        timestamps = {
            "requested_at": requested_at,
            "started_at": started_at,
            "completed_at": completed_at,
        }
        ride = {
            field: self.id_for(field)
            for field in ("rider_id", "driver_id", "service_id")
        }
        latitude, longitude = self.choice(
            [*_COORDINATES, _COORDINATES[0], _COORDINATES[0]]
        )
        for prefix in ("pickup", "dropoff"):
            stddev = self.choice([0, 0, 0.002, 0.01])
            ride[f"{prefix}_latitude"] = latitude + self.gauss(0, stddev)
            ride[f"{prefix}_longitude"] = longitude + self.gauss(
                0, 80 if latitude > 89 else stddev
            )
            ride[f"{prefix}_address"] = self.id("street", 9)
        ride = {
            column: self.maybe(value, 0.06)
            for column, value in (ride | timestamps).items()
        }
        measures = {"distance_km": self.money(), "fare": self.money()}
        return {"ride_id": f"ride_id-{index}"} | ride | measures | self.lineage()

    def log_row(self, index: int) -> dict:
        """Generate a row with the columns of all silver event logs."""
        row = {field: self.id_for(field) for field in (*ALL_FIELDS, "vehicle_type")}
        contact_id = self.randrange(150)
        return (
            row
            | self.lineage()
            | {
                "event_id": f"event-{index}",
                "event_ts": self.maybe(
                    self.choice([_BASE_TIME, self.time(), self.time()])
                ),
                "effective_at": self.maybe(
                    self.choice([_BASE_TIME, self.time(), self.time()])
                ),
                "event_date": self.time().date(),
                "name": self.id("name", 1),
                "license_number": self.id("license_number", 1),
                "rating": self.choice([4.5, 4.5, None, math.nan]),
                "email": self.choice(
                    [
                        f" A{contact_id}@x.test",
                        f"a{contact_id}@X.test",
                        f"É{contact_id}",
                        " ",
                    ]
                ),
                "phone": self.choice(
                    [f"+1 {contact_id}", f"(1){self.randrange(150)}", "none", "٣"]
                ),
                "payment_method": self.choice(["card", "Card", "cash "]),
                **{field: self.money() for field in ("amount", "old_fare", "new_fare")},
            }
        )

    def object_keys(self) -> set[str]:
        prefixes = [
            "pending",
            "pending",
            "pending/late",
            "processing",
            "processed",
            "failed",
        ]
        keys = {
            f"{self.choice(prefixes)}/{self.file(self.randrange(34))}"
            for _ in range(45)
        }
        name = self.file(12)
        edge_case_keys = {
            f"Pending/{name}",
            f"pending_old/{name}",
            f"pending/{name}.tmp",
            name,
            "failed",
        }
        return (
            keys | edge_case_keys | {f"failed/{self.file(0)}", f"failed/{self.file(1)}"}
        )


def write_edge_case_dataset(output_dir: Path, seed: int) -> str:
    generator = _EdgeCaseGenerator(seed)
    log_row_counts = {
        "payments": 200,
        "drivers": 90,
        "riders": 70,
        "vehicles": 9,
        "services": 6,
    }
    tables = {
        "feed_messages": [
            {
                "message_id": i,
                "connection_id": generator.choice([1, 1, 2]),
                "received_at": generator.time(),
                "raw_message": generator.maybe(
                    generator.text(generator.event(0.1)), 0.02
                ),
            }
            for i in range(900)
        ],
        "landing_rows": [
            generator.landed(file_index, row_no)
            for file_index in range(6, 30)
            for row_no in range(40)
        ],
        "landing_objects": [
            {
                "object_key": key,
                "size_bytes": generator.randrange(3),
                "last_modified": generator.time(),
            }
            for key in sorted(generator.object_keys())
        ],
        "bronze_events": [
            row
            for _ in range(700)
            for row in [generator.bronze()] * generator.choice([1, 2])
        ],
        "dead_letters": [
            generator.lineage() | {"raw_payload": text, "failed_at": generator.time()}
            for text in [
                generator.maybe(generator.text(generator.event(0.1))) for _ in range(60)
            ]
            * 3
        ],
        "rides": [generator.ride(i) for i in (0, *range(20, 700))],
        "fare_changes": [generator.log_row(i) for i in range(30)],
        **{
            name: [generator.log_row(i) for i in range(count)]
            for name, count in log_row_counts.items()
        },
        "erasure_requests": [
            {"request_id": i, "rider_id": rider_id, "requested_at": _BASE_TIME}
            for i, rider_id in enumerate(
                [*BLANK_VALUES, "rider_id-3", "RIDER_ID-4", "rider_id-25"]
            )
        ],
    }
    event_ids = cycle([*BLANK_VALUES, *(f"event-{i}" for i in range(0, 400, 9))])
    for dead_letter in tables["dead_letters"]:
        dead_letter["event_id"] = next(event_ids)
    for name, rows in tables.items():
        generator.shuffle(rows)
        table = make_arrow_table(name, rows)
        unused_columns = {
            "bronze_events": ["row_no", "message_id"],
            "landing_rows": ["message_id"],
        }
        pq.write_table(
            table.drop_columns(unused_columns.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def mutate_json(text: str, count: int) -> list[str]:
    """Return variants of a JSON string with a few characters deleted, replaced or inserted."""
    fragments = [
        *"{}[],:\"\\ \t\n'0-.e",
        "",
        "",
        "null",
        "NaN",
        "/**/",
        "\\u12",
        "\x0c",
        "﻿",
    ]
    rng, variants = random.Random(len(text)), []
    for _ in range(count):
        mutated = text
        for _ in range(rng.randrange(1, 4)):
            end = len(mutated)
            position = rng.choice([0, end, rng.randrange(end), rng.randrange(end)])
            mutated = (
                mutated[:position]
                + rng.choice(fragments)
                + mutated[position + rng.randrange(2) :]
            )
        variants.append(mutated)
    return variants
