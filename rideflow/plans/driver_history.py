"""Driver registration history as a Type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct

from rideflow.functions.numbers import zero_if_null
from rideflow.functions.times import month_start
from rideflow.operators.frames import differences
from rideflow.operators.joins import KeySet
from rideflow.operators.ranking import greatest_per_key
from rideflow.operators.running import (
    over_preceding,
    over_following,
    running_aggregates,
)
from rideflow.plans.silver import DRIVERS
from rideflow.sources.lake import Lake
from rideflow.sources.scratch import checkpoint
from rideflow.sources.tables import TableSpec
from rideflow.sources.upserts import Upsert, upsert

HISTORY = TableSpec(
    "silver", "driver_history", "valid_month", partial(month_start, "valid_from")
)

TRACKED_COLUMNS = ("name", "license_number", "rating", "vehicle_id")


def build_versions(registrations_df: DataFrame) -> DataFrame:
    """Build one version per change to a driver's tracked columns, skipping no-op registrations."""
    snapshots_df = registrations_df.dropna(subset=["driver_id", "effective_at"]).select(
        "driver_id",
        col("effective_at").alias("valid_from"),
        "event_id",
        struct(*TRACKED_COLUMNS).alias("details"),
    )
    with_previous_df = running_aggregates(
        greatest_per_key(snapshots_df, ["driver_id", "valid_from"], ["event_id"]),
        ["driver_id"],
        ["valid_from"],
        previous=over_preceding(F.max, struct("valid_from", "details")),
    )
    return running_aggregates(
        with_previous_df.filter("NOT previous.details <=> details").drop("previous"),
        ["driver_id"],
        ["valid_from"],
        versions_before=over_preceding(F.sum, lit(1)),
        valid_to=over_following(F.min, col("valid_from")),
    ).select(
        "driver_id",
        (zero_if_null("versions_before") + 1).cast("int").alias("version_no"),
        "details.*",
        "valid_from",
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def rebuild(lake: Lake) -> None:
    lake.table(HISTORY).replace(
        build_versions(lake.read(DRIVERS.spec)), keep_if_empty=False
    )


def merge(lake: Lake, bronze: DataFrame) -> None:
    """Upsert bronze registration events into the drivers and driver history tables.

    A late-arriving registration can turn a later no-op registration into a new version. History
    is therefore recomputed from all registrations of the affected drivers, and only changed
    versions are written. Registrations are published last, so a retry before that point finds
    the same affected drivers.
    """
    if not lake.has(HISTORY):
        rebuild(lake)
    history_table = lake.table(HISTORY)
    incoming_df = checkpoint(DRIVERS.as_stored(lake).from_bronze(bronze))
    drivers_upsert = Upsert(lake.table(DRIVERS.spec), KeySet(incoming_df, "event_id"))
    staged_registrations = drivers_upsert.draft(incoming_df)
    affected_drivers = KeySet(drivers_upsert.stored_and(incoming_df), "driver_id")
    recomputed_df = build_versions(affected_drivers.keep(staged_registrations.read()))
    changes_df = checkpoint(
        differences(affected_drivers.keep(history_table.read()), recomputed_df)
    )
    new_versions_df = changes_df.filter("is_new").drop("is_new")
    upsert(
        history_table, new_versions_df, KeySet(changes_df, "driver_id", "version_no")
    )
    staged_registrations.publish()
