"""Update silver and gold incrementally from new bronze rows, matching a full rebuild's result.

An increment is a range of ingestion times. It is journaled before and after it is applied, and
every table commits its last applied increment atomically with its rows. Tables are published in
reverse dependency order, starting with gold, so after an interruption an unpublished table still
has the old rows needed to work out what to retract from its downstream tables.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    col,
    collect_set,
    explode_outer,
    isnull,
    struct,
    unix_micros,
)

from rideflow.event_schema import event_types_for_table
from rideflow.functions.times import timestamp_literal
from rideflow.operators.joins import KeySet
from rideflow.plans import gold, silver
from rideflow.plans.bronze import ARCHIVE, BRONZE
from rideflow.plans.copies import deduplicate_events
from rideflow.plans.ride_fold import aggregate_rides
from rideflow.session import run_concurrently
from rideflow.sources.journal import Batch, Journal
from rideflow.sources.lake import Lake
from rideflow.sources.scratch import cached
from rideflow.sources.tables import StagedWrite, Table
from rideflow.sources.upserts import Upsert

JOB = "increments"


@dataclass(frozen=True)
class Increment:
    """The range ``(after, up_to]`` of bronze ingestion times, in microseconds."""

    number: int
    # None means a full rebuild of silver and gold.
    after: int | None
    up_to: int
    # Count of bronze rewrites and backdated appends, used to detect deleted or backdated rows.
    revision: int
    is_finished: bool = False


def catch_up(lake: Lake, up_to: int | None = None) -> None:
    """Resume any interrupted increment, then apply the bronze rows added since the last call.

    Rows ingested after ``up_to``, in microseconds, are left for a later call. An externally
    written bronze table must be append-only, with increasing ingestion times.
    """
    bronze = lake.view(BRONZE).require()
    journal = Journal(lake.spark, lake.progress_folder(JOB))

    def apply_and_commit(increment: Increment) -> None:
        _apply_increment(lake, bronze, increment)
        journal.append(asdict(replace(increment, is_finished=True)))

    previous = Increment(**journal.last) if journal.last else None
    # After a full rebuild by another job, the journal no longer reflects which rows silver has.
    applied = None if _was_rebuilt(lake) else previous
    if applied and not applied.is_finished:
        apply_and_commit(applied)
    if applied and up_to is not None and up_to <= applied.up_to:
        return
    if increment := _next_increment(
        bronze, up_to, applied, previous.number + 1 if previous else 1
    ):
        journal.append(asdict(increment))
        apply_and_commit(increment)


def backfill(lake: Lake, increments: int) -> None:
    """Process bronze in roughly equal increments, so an interruption loses at most one."""
    if quantiles := [step / increments for step in range(1, increments)]:
        ingestion_percentiles = approx_percentile(unix_micros("ingested_at"), quantiles)
        (boundaries,) = lake.read(BRONZE).agg(ingestion_percentiles).first()
        for boundary in boundaries or ():
            catch_up(lake, boundary)
    catch_up(lake)


def _was_rebuilt(lake: Lake) -> bool:
    tables = map(lake.table, silver.TABLES)
    return any(table.exists() and not table.holds(Batch(JOB, 1)) for table in tables)


def _next_increment(
    bronze: Table, up_to: int | None, applied: Increment | None, number: int
) -> Increment | None:
    """Determine the next increment from metadata alone; return None if there is none."""
    if (high_watermark := bronze.loaded_until()) is None:
        return None
    revision = bronze.progress.rewrites + bronze.progress.backdated_appends
    high_watermark = high_watermark if up_to is None else min(high_watermark, up_to)
    if applied is None or applied.revision != revision:
        # If applied rows have changed, an older version of any event may be the latest again.
        return Increment(number, None, high_watermark, revision)
    return (
        Increment(number, applied.up_to, high_watermark, revision)
        if high_watermark > applied.up_to
        else None
    )


def _apply_increment(lake: Lake, bronze: Table, increment: Increment) -> None:
    batch = Batch(JOB, increment.number)
    incoming = bronze.read_loaded(increment.after, increment.up_to)
    if increment.after is None:
        silver.replace_tables(
            lake, deduplicate_events(incoming), batch, keep_if_empty=False
        )
        gold.rebuild(lake, batch, keep_if_empty=False)
        return

    def update_log(log: silver.EventLog) -> None:
        # A correction can change an event's type and date, so locate its row by earlier versions.
        event_types = set(event_types_for_table(log.spec.name))
        days = {
            day for event_type, day in previous_locations if event_type in event_types
        }
        table = lake.table(log.spec)
        if (days or event_types.intersection(new_types)) and not table.holds(batch):
            needs_partition_lookup = days and log.spec.partition_value
            upsert = Upsert(
                table, corrected_ids, None if needs_partition_lookup else days
            )
            _upsert_event_log(lake, table, upsert, log.rows(latest_events), batch)

    logs = [log.as_stored(lake) for log in silver.EVENT_LOGS]
    applied = bronze.read_loaded(None, increment.after)
    if lake.has(ARCHIVE):
        # Silver's version may have been archived, superseded by a correction not yet applied.
        archived = lake.read(ARCHIVE).filter(
            col("ingested_at") <= timestamp_literal(increment.after)
        )
        applied = applied.unionByName(archived, allowMissingColumns=True)
    events_to_upsert = _select_events_to_upsert(incoming, applied)
    with cached(silver.shred(events_to_upsert, logs=logs)) as latest_events:
        corrected_ids = KeySet(latest_events.dropna(subset="old_places"), "event_id")
        locations = latest_events.select(
            "event_type", explode_outer("old_places").alias("place")
        )
        new_types, previous_locations = locations.agg(
            *map(collect_set, locations.columns)
        ).first()
        run_concurrently(lake.spark, [partial(update_log, log) for log in logs])


def _select_events_to_upsert(incoming: DataFrame, applied: DataFrame) -> DataFrame:
    """Return incoming rows that are their event's latest version, with earlier types and dates.

    Incoming rows were ingested after all applied rows, so they take precedence on timestamp ties
    and no old payload needs to be read.
    """
    event_time = struct("event_ts")
    location = struct("event_type", col("event_date").cast("string"))
    previous_versions = (
        KeySet(incoming, "event_id")
        .keep(applied)
        .groupBy("event_id")
        .agg(
            F.max(event_time).alias("to_beat"),
            collect_set(location).alias("old_places"),
        )
    )
    candidates = deduplicate_events(incoming).join(
        previous_versions, "event_id", "left"
    )
    return candidates.filter(isnull("to_beat") | (event_time >= col("to_beat"))).drop(
        "to_beat"
    )


def _upsert_event_log(
    lake: Lake, table: Table, upsert: Upsert, events: DataFrame, batch: Batch
) -> None:
    """Upsert into a silver event log, after updating its downstream tables."""
    if table.spec != silver.RIDE_EVENTS.spec:
        _update_with_marts(lake, table, upsert, events, batch)
        return
    ride_ids = KeySet(upsert.stored_and(events), "ride_id")
    staged, no_rides_affected = run_concurrently(
        lake.spark, [partial(upsert.draft, events), ride_ids.is_empty]
    )
    if not no_rides_affected:
        _recompute_rides(lake, staged, ride_ids, batch)
    staged.publish(batch)


def _recompute_rides(
    lake: Lake, ride_events: StagedWrite, ride_ids: KeySet, batch: Batch
) -> None:
    table = lake.table(silver.RIDES)
    if table.holds(batch):
        return
    lookups = [
        partial(Upsert, table, ride_ids),
        partial(ride_events.read_matching, ride_ids),
    ]
    upsert, events = run_concurrently(lake.spark, lookups)
    with cached(aggregate_rides(events)) as rides:
        _update_with_marts(lake, table, upsert, rides, batch)


def _update_with_marts(
    lake: Lake, table: Table, upsert: Upsert, rows: DataFrame, batch: Batch
) -> None:
    find_stale_days = partial(
        gold.stale_days, lake, table.spec, upsert.stored_and(rows)
    )
    staged, stale_days = run_concurrently(
        lake.spark, [partial(upsert.draft, rows), find_stale_days]
    )
    gold.refresh_days(lake, staged, stale_days, batch)
    staged.publish(batch)
