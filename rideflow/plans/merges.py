"""Merge new events into existing silver tables whose source bronze rows are no longer retained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, isnull, least, struct, when

from rideflow.operators.days import Day
from rideflow.operators.joins import KeySet
from rideflow.plans import silver
from rideflow.plans.gold import Mart, refresh_stored_marts
from rideflow.plans.ride_fold import (
    MIN_VALUE_COLUMNS,
    FIRST_NON_NULL_COLUMNS,
    MAX_VALUE_COLUMNS,
    RIDE_COLUMNS,
    with_ride_status,
)
from rideflow.sources.lake import Lake
from rideflow.sources.scratch import checkpoint
from rideflow.sources.tables import StagedWrite, Table
from rideflow.sources.upserts import Upsert


def compute_merged_rides(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the incoming rides after merging, with any previous values in the ``stored`` struct.

    Stored non-null attributes are kept, timestamps take the minimum, and measures and lineage
    columns take the maximum, so the merge is idempotent.
    """
    merge_rules = (
        (FIRST_NON_NULL_COLUMNS, coalesce),
        (MIN_VALUE_COLUMNS, least),
        (MAX_VALUE_COLUMNS, greatest),
    )
    merged_columns = {
        name: merge_fn(f"stored.{name}", name)
        for names, merge_fn in merge_rules
        for name in names
    }
    previous = stored.select("ride_id", struct(*RIDE_COLUMNS).alias("stored"))
    return with_ride_status(
        incoming.join(previous, "ride_id", "left").withColumns(merged_columns)
    )


def build_incoming_rides(bronze: DataFrame) -> DataFrame:
    """Aggregate bronze events into rides, dropping those without a ``ride_id`` to merge on."""
    return silver.rides_from_bronze(bronze).dropna(subset="ride_id")


def merge_rides(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Merge bronze events into the stored rides; return the ``compute_merged_rides`` result."""
    merged, staged = _stage_ride_merge(lake.table(silver.RIDES), bronze)
    staged.publish()
    return merged


def merge_rides_and_refresh(lake: Lake, bronze: DataFrame) -> dict[Mart, set[Day]]:
    """Merge events into the rides, then refresh and return each stored mart's affected days.

    A late-arriving request can move a ride to an earlier day, so both its old and new days are
    refreshed. The rides are published last, so a retry before then finds the same old days.
    """
    merged, staged = _stage_ride_merge(lake.table(silver.RIDES), bronze)
    previous = merged.dropna(subset="stored").select("stored.*")
    refreshed_days = refresh_stored_marts(
        lake, staged, previous.union(merged.select(*RIDE_COLUMNS))
    )
    staged.publish()
    return refreshed_days


def upsert_payments(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Insert new payment events and update stored ones only if the incoming version is newer.

    Also refreshes the payment mart if it exists. Returns the rows that were written, with their
    ``change_kind``: 'inserted' or 'updated'.
    """
    table = lake.table(silver.PAYMENTS.spec).require()
    incoming = checkpoint(silver.PAYMENTS.as_stored(lake).from_bronze(bronze))
    version_key = struct("event_ts", "bronze_ingested_at")
    is_new = isnull("stored")
    event_ids = KeySet(incoming, "event_id")
    days = table.days_holding(event_ids)
    stored = event_ids.keep(table.read(days))
    changes = checkpoint(
        incoming.join(
            stored.select("event_id", version_key.alias("stored")), "event_id", "left"
        )
        .filter(is_new | (version_key > col("stored")))
        .withColumn("change_kind", when(is_new, "inserted").otherwise("updated"))
        .drop("stored")
    )
    upsert = Upsert(
        table, KeySet(changes.filter("change_kind = 'updated'"), "event_id"), days
    )
    rows = changes.drop("change_kind")
    staged = upsert.draft(rows)
    refresh_stored_marts(lake, staged, upsert.stored_and(rows))
    staged.publish()
    return changes


def _stage_ride_merge(table: Table, bronze: DataFrame) -> tuple[DataFrame, StagedWrite]:
    incoming = checkpoint(build_incoming_rides(bronze))
    ride_ids = KeySet(incoming, "ride_id")
    days = table.require().days_holding(ride_ids)
    merged = checkpoint(compute_merged_rides(ride_ids.keep(table.read(days)), incoming))
    changed = merged.filter(~struct(*RIDE_COLUMNS).eqNullSafe(col("stored")))
    updated_ids = KeySet(changed.dropna(subset="stored"), "ride_id")
    return merged, Upsert(table, updated_ids, days).draft(changed.drop("stored"))
