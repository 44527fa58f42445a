"""Silver layer: deduplicate events, parse their payloads and split them into eight canonical tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, now, to_date

from rideflow.event_schema import (
    ALL_FIELDS,
    COMMON_FIELDS,
    LOCATION_PARTS,
    RIDE_STATUSES,
    FieldKind,
    get_field_kind,
    event_types_for_table,
)
from rideflow.functions.choices import map_labels
from rideflow.functions.json_values import as_number, as_timestamp
from rideflow.functions.ride_terms import completion_date, ride_date
from rideflow.functions.times import month_start
from rideflow.operators.frames import empty_dataframe, union_all
from rideflow.operators.payloads import parse_payload_fields, sent, typed
from rideflow.plans.bronze import BRONZE
from rideflow.plans.copies import (
    DEDUP_ORDER,
    deduplicate_events,
    deduplicate_and_filter_events,
)
from rideflow.plans.ride_fold import PARTY_COLUMNS, LOCATION_COLUMNS, aggregate_rides
from rideflow.plans.validation import target_table
from rideflow.session import run_concurrently
from rideflow.sources.journal import Batch
from rideflow.sources.lake import Lake
from rideflow.sources.scratch import staged
from rideflow.sources.tables import TableSpec

LINEAGE_COLUMNS = (
    "source_file",
    "run_id",
    "event_id",
    "bronze_ingested_at",
    "updated_at",
)


def _payload_columns() -> Iterator[tuple[str, tuple[str, str | None]]]:
    for field in ALL_FIELDS[len(COMMON_FIELDS) :]:
        if get_field_kind(field) is FieldKind.LOCATION:
            yield from (
                (f"{field}_{subfield}", (field, subfield))
                for subfield in LOCATION_PARTS
            )
        else:
            yield "vehicle_type" if field == "type" else field, (field, None)


# Maps each extractable column to its source payload field and optional subfield.
PAYLOAD_COLUMNS = dict(_payload_columns())

# Supported data types for fields added through schema evolution, with the parser for each.
FIELD_PARSERS = {
    "string": lambda text: text,
    "double": as_number,
    "timestamp": as_timestamp,
}


@dataclass(frozen=True)
class EventLog:
    """A silver table with one row per event."""

    spec: TableSpec
    columns: tuple[str, ...]
    # (name, data type) pairs for payload fields added through schema evolution.
    added: tuple[tuple[str, str], ...] = ()

    def as_stored(self, lake: Lake) -> EventLog:
        """Return a copy of this log that includes fields added to the stored table's schema."""
        declared_columns = (*self.columns, *LINEAGE_COLUMNS, self.spec.partition_by)
        stored_dtypes = (
            lake.view(self.spec).read().dtypes if lake.has(self.spec) else ()
        )
        added_fields = (
            (name, dtype)
            for name, dtype in stored_dtypes
            if name not in declared_columns
        )
        return replace(
            self,
            added=tuple(field for field in added_fields if field[1] in FIELD_PARSERS),
        )

    def added_values(self) -> dict[str, Column]:
        return {
            name: FIELD_PARSERS[dtype](col(f"text_{name}"))
            for name, dtype in self.added
        }

    def is_own_event(self) -> Column:
        return col("event_type").isin(*event_types_for_table(self.spec.name))

    def rows(self, parsed_events: DataFrame) -> DataFrame:
        derived_columns = {
            "effective_at": col("event_ts"),
            "bronze_ingested_at": col("ingested_at"),
            "updated_at": now(),
        }
        if "ride_status" in self.columns:
            derived_columns["ride_status"] = map_labels(
                col("event_type"), RIDE_STATUSES
            )
        table_events = parsed_events.filter(self.is_own_event()).withColumns(
            derived_columns | self.added_values()
        )
        return table_events.selectExpr(
            *self.columns, *LINEAGE_COLUMNS, *dict(self.added)
        )

    def from_latest(self, latest_events: DataFrame) -> DataFrame:
        """Build this table from deduplicated events, parsing only the events and fields it needs."""
        payload_columns = [
            column for column in self.columns if column in PAYLOAD_COLUMNS
        ]
        return self.rows(
            shred(latest_events.filter(self.is_own_event()), payload_columns, [self])
        )

    def from_bronze(self, bronze: DataFrame) -> DataFrame:
        return self.from_latest(
            deduplicate_and_filter_events(bronze, self.is_own_event())
        )


def _define_registration_log(name: str, *columns: str) -> EventLog:
    spec = TableSpec(
        "silver", name, "effective_month", partial(month_start, "effective_at")
    )
    return EventLog(spec, (*columns, "effective_at"))


def _define_activity_log(name: str, *columns: str) -> EventLog:
    return EventLog(TableSpec("silver", name, "event_date"), (*columns, "event_date"))


VEHICLES = _define_registration_log(
    "vehicles", "vehicle_id", "vehicle_type", "model", "license_plate"
)
SERVICES = _define_registration_log("services", "service_id", "name", "service_type")
DRIVERS = _define_registration_log(
    "drivers", "driver_id", "name", "license_number", "rating", "vehicle_id"
)
RIDERS = _define_registration_log("riders", "rider_id", "name", "email", "phone")
RIDE_EVENTS = _define_activity_log(
    "ride_events",
    "ride_id",
    "event_type",
    "ride_status",
    "event_ts",
    *PARTY_COLUMNS,
    *LOCATION_COLUMNS,
    "started_at",
    "completed_at",
    "distance_km",
    "fare",
    "message_id",
)
PAYMENTS = EventLog(
    TableSpec(
        "silver", "payments", "event_date", second_date=partial(to_date, "event_ts")
    ),
    (
        "payment_id",
        "ride_id",
        "rider_id",
        "amount",
        "payment_method",
        "event_ts",
        "event_date",
    ),
)
FARE_CHANGES = _define_activity_log(
    "fare_changes", "service_id", "old_fare", "new_fare", "event_ts"
)

EVENT_LOGS = (RIDE_EVENTS, PAYMENTS, VEHICLES, SERVICES, DRIVERS, RIDERS, FARE_CHANGES)

RIDES = TableSpec(
    "silver", "rides", "business_date", ride_date, second_date=completion_date
)

TABLES = (RIDES, *(log.spec for log in EVENT_LOGS))

# The key, timestamp and amount columns used for each table's control totals.
_CONTROL_TOTAL_COLUMNS = {
    VEHICLES.spec: ("vehicle_id", "effective_at", None),
    SERVICES.spec: ("service_id", "effective_at", None),
    DRIVERS.spec: ("driver_id", "effective_at", "rating"),
    RIDERS.spec: ("rider_id", "effective_at", None),
    RIDE_EVENTS.spec: ("ride_id", "event_ts", "fare"),
    RIDES: ("ride_id", "requested_at", "fare"),
    PAYMENTS.spec: ("payment_id", "event_ts", "amount"),
    FARE_CHANGES.spec: ("service_id", "event_ts", "new_fare"),
}


def shred(
    events: DataFrame,
    columns: Sequence[str] = tuple(PAYLOAD_COLUMNS),
    logs: Sequence[EventLog] = (),
) -> DataFrame:
    """Replace ``raw_payload`` with typed columns. Missing or unparseable values become null.

    Fields added to any of the ``logs`` are kept as strings for each log to parse.
    """
    added_fields = sorted({name for log in logs for name, _ in log.added})
    fields = list(
        dict.fromkeys(
            [*(PAYLOAD_COLUMNS[column][0] for column in columns), *added_fields]
        )
    )
    passthrough_columns = [
        column for column in events.columns if column not in ("raw_payload", *columns)
    ]
    text_columns = (sent(name).alias(f"text_{name}") for name in added_fields)
    return parse_payload_fields(events, fields).select(
        *passthrough_columns, *map(_shredded_column, columns), *text_columns
    )


def rides_from_bronze(bronze: DataFrame) -> DataFrame:
    # Most events are ride events, so filtering before deduplication is not worth the cost.
    return aggregate_rides(RIDE_EVENTS.from_latest(deduplicate_events(bronze)))


def rebuild(lake: Lake, copy_order: Sequence[str] = DEDUP_ORDER) -> None:
    """Rebuild silver from the whole bronze table, which must exist."""
    replace_tables(lake, deduplicate_events(lake.read(BRONZE), copy_order))


def replace_tables(
    lake: Lake,
    latest_events: DataFrame,
    batch: Batch | None = None,
    keep_if_empty: bool = True,
) -> None:
    """Write all eight tables from deduplicated events, parsing each payload only once."""

    def build_rows(log: EventLog) -> DataFrame:
        return log.rows(events.filter(col("target_table") == log.spec.name))

    def write_log(log: EventLog) -> None:
        lake.table(log.spec).replace(build_rows(log), batch, keep_if_empty)

    def write_rides() -> None:
        lake.table(RIDES).replace(
            aggregate_rides(build_rows(RIDE_EVENTS)), batch, keep_if_empty
        )

    destination = target_table(col("event_type"))
    logs = [log.as_stored(lake) for log in EVENT_LOGS]
    routed = shred(latest_events, logs=logs).withColumn("target_table", destination)
    with staged(routed, "target_table") as events:
        run_concurrently(
            lake.spark, [write_rides, *(partial(write_log, log) for log in logs)]
        )


def control_totals(lake: Lake) -> DataFrame:
    """Compute control totals for reconciling each table. Tables never written report 0 rows."""
    spark = lake.spark
    table_dfs = [
        empty_dataframe(
            spark, "table_name string, key string, time timestamp, amount double"
        )
    ]
    for spec, (key_col, time_col, amount_col) in _CONTROL_TOTAL_COLUMNS.items():
        if lake.has(spec):
            table_df = lake.read(spec).select(
                lit(spec.name), key_col, time_col, amount_col or lit(None)
            )
            table_dfs.append(table_df.toDF("table_name", "key", "time", "amount"))
    totals = (
        union_all(table_dfs)
        .groupBy("table_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("key").alias("key_count"),
            F.max("time").alias("latest_at"),
            F.sum("amount").alias("value_sum"),
        )
    )
    table_names = explode(lit([spec.name for spec in _CONTROL_TOTAL_COLUMNS])).alias(
        "table_name"
    )
    all_tables = spark.range(1, numPartitions=1).select(table_names)
    return all_tables.join(totals, "table_name", "left").fillna(
        0, ["row_count", "key_count"]
    )


@cache
def _shredded_column(column: str) -> Column:
    field, subfield = PAYLOAD_COLUMNS[column]
    return (typed(field)[subfield] if subfield else typed(field)).alias(column)
