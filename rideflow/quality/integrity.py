"""Check ride lifecycle completeness and referential integrity in the silver tables."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from rideflow.functions.ride_terms import is_completed, ride_date
from rideflow.operators.frames import union_all


class ForeignKey(NamedTuple):
    """An ID column in ``table`` that references the column of the same name in ``target``."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("rides", "rider_id", "riders"),
    ForeignKey("rides", "driver_id", "drivers"),
    ForeignKey("rides", "service_id", "services"),
    ForeignKey("payments", "ride_id", "rides"),
    ForeignKey("payments", "rider_id", "riders"),
    ForeignKey("drivers", "vehicle_id", "vehicles"),
    ForeignKey("fare_changes", "service_id", "services"),
)
RELATED_TABLES = sorted(
    {name for table, _, target in FOREIGN_KEYS for name in (table, target)}
)


def find_lifecycle_anomalies(rides: DataFrame) -> DataFrame:
    """Return one row per ride and lifecycle anomaly, such as a missing or out-of-order step."""
    requested_at, started_at, completed_at = map(
        col, ("requested_at", "started_at", "completed_at")
    )
    anomaly_rules = {
        "no_request": requested_at.isNull(),
        "no_start": is_completed() & started_at.isNull(),
        "start_before_request": started_at < requested_at,
        "end_before_start": completed_at < started_at,
        "no_fare": is_completed() & isnull("fare"),
        "fare_without_completion": ~is_completed() & isnotnull("fare"),
    }
    anomalies = array(
        *(when(condition, anomaly) for anomaly, condition in anomaly_rules.items())
    )
    return rides.select(
        "ride_id",
        explode(anomalies).alias("anomaly"),
        ride_date().alias("business_date"),
        "driver_id",
        "fare",
    ).dropna(subset="anomaly")


def find_orphan_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find orphaned foreign keys, aggregating by key before the join to avoid skew from hot keys."""

    def find_orphans(table: str, column: str, target: str) -> DataFrame:
        return (
            tables[table]
            .dropna(subset=column)
            .groupBy(column)
            .agg(
                count("*").alias("row_count"),
                F.min("bronze_ingested_at").alias("first_seen"),
            )
            .join(tables[target].select(column).distinct(), column, "left_anti")
            .select(
                lit(f"{table}.{column}").alias("relation"),
                col(column).alias("missing_id"),
                "row_count",
                "first_seen",
            )
        )

    return union_all(find_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)
