"""CLI command handlers. Each function's name is the command name and its docstring the help text."""

from __future__ import annotations

import signal
from argparse import Namespace as Options
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rideflow.plans import (
    adoption,
    bronze,
    compaction,
    driver_history,
    erasure,
    file_ledger,
    file_runs,
    gold,
    incremental,
    merges,
    publishing,
    repairs,
    retention,
    ride_history,
    silver,
)
from rideflow.plans.backfill import add_fields
from rideflow.plans.ingest import ingest as land_feed
from rideflow.queries import discover_queries
from rideflow.session import start_session
from rideflow.sources.catalog import CatalogSettings
from rideflow.sources.dead_letters import QUARANTINES, SCHEMA_ERRORS
from rideflow.sources.feed import read_feed_stream
from rideflow.sources.file_streams import read_parquet_stream
from rideflow.sources.lake import Lake, drop_temporary_namespaces
from rideflow.sources.landed_files import read_landed_input, watch_landed_folder
from rideflow.sources.landing import LandingFolder
from rideflow.sources.schemas import SCHEMAS
from rideflow.streaming import alerts, corrections, loading, monitors, sessions
from rideflow.streaming.following import consume_bronze
from rideflow.streaming.runner import Continuously

# Maps each streaming job name to its function and source type.
STREAM_JOBS = {
    "bronze": (loading.load_bronze, "landing"),
    "rider-sessions": (sessions.keep_sessions, "landing"),
    "feed-health": (monitors.count_rejects, "feed"),
    "latest-events": (corrections.keep_latest_events, "bronze"),
    "ride-state": (corrections.keep_ride_state, "bronze"),
    "payment-mart": (corrections.keep_payment_mart, "bronze"),
    "demand": (monitors.count_demand, "bronze"),
    "trip-payments": (monitors.match_payments, "bronze"),
    "stalled-rides": (alerts.watch_stalled_rides, "bronze"),
}

MERGE_JOBS = {
    "rides": merges.merge_rides_and_refresh,
    "payments": merges.upsert_payments,
    "drivers": driver_history.merge,
}

EVENT_LOGS_BY_NAME = {log.spec.name: log for log in silver.EVENT_LOGS}


def ingest(options: Options) -> None:
    """Ingest feed messages into the landing store as pending batch files."""
    lake = _build_lake(options)
    messages = read_feed_stream(
        lake.spark, options.source, options.format, options.files_per_batch
    )
    land_feed(lake, messages, options.events_per_file, _build_schedule(options))


def run(options: Options) -> None:
    """Run one layer, or process all pending files through bronze, silver and gold."""
    lake = _build_lake(options)
    match options.layer:
        case "bronze":
            bronze.load(
                lake, read_landed_input(lake.spark, options.input), options.run_id
            )
        case "silver":
            silver.rebuild(lake)
        case "gold":
            gold.rebuild(lake)
        case "all":
            _build_file_run(lake, options).process_pending()


def recover(options: Options) -> None:
    """Resume files left in processing and retry failed files."""
    _show_counts(_build_file_run(_build_lake(options), options).recover(), "action")


def update(options: Options) -> None:
    """Incrementally update silver and gold from new bronze rows."""
    incremental.backfill(_build_lake(options), options.steps)


def stream(options: Options) -> None:
    """Run a streaming job."""
    lake, (job, source_type) = _build_lake(options), STREAM_JOBS[options.job]
    spark = lake.spark
    source = options.source
    files_per_batch = options.files_per_batch
    if source_type == "landing":
        stream_df = watch_landed_folder(spark, source or lake.pending, files_per_batch)
    elif source_type == "feed":
        stream_df = read_feed_stream(spark, source, options.format, files_per_batch)
    elif source:
        stream_df = read_parquet_stream(
            spark, source, SCHEMAS["bronze_events"], files_per_batch
        )
    else:
        consume_bronze(lake, job, _build_schedule(options), files_per_batch)
        return
    job(lake, stream_df, _build_schedule(options))


def adopt(options: Options) -> None:
    """Bootstrap a table from an externally written table."""
    lake = _build_lake(options)
    reader = lake.spark.read
    source_df = (
        reader.parquet(options.parquet)
        if options.parquet
        else reader.table(options.catalog_table)
    )
    adoption.adopt(lake, options.table, source_df)


def merge(options: Options) -> None:
    """Merge bronze events into a silver table whose older bronze rows are no longer retained."""
    lake = _build_lake(options)
    events = lake.read(bronze.BRONZE)
    if options.loaded_since:
        events = events.filter(col("ingested_at") >= options.loaded_since)
    MERGE_JOBS[options.table](lake, events)


def compact(options: Options) -> None:
    """Compact a layer's daily partitions that have too many files for their size."""
    for table in _build_lake(options).tables():
        if table.spec.layer == options.layer:
            compaction.compact(table.recovered(), options.target_mb * 2**20)


def withdraw(options: Options) -> None:
    """Roll back bronze rows loaded from failed files."""
    lake = _build_lake(options)
    _show_counts(
        repairs.withdraw_failed_files(
            lake, _build_landing_store(lake, options).objects()
        ),
        "effect",
    )


def replay(options: Options) -> None:
    """Replay quarantined events that pass the current validation rules."""
    lake = _build_lake(options)
    _show_counts(repairs.replay_dead_letters(lake, SCHEMA_ERRORS.read(lake)), "outcome")


def archive(options: Options) -> None:
    """Archive superseded bronze events older than the retention period."""
    retention.archive_superseded_events(
        _build_lake(options), timedelta(hours=options.retention_hours)
    )


def erase(options: Options) -> None:
    """Remove PII for riders who requested erasure."""
    lake = _build_lake(options)
    erasure.erase_riders(lake, lake.spark.read.parquet(options.requests))


def backfill(options: Options) -> None:
    """Add payload fields to a silver table and backfill them from bronze."""
    add_fields(
        _build_lake(options), EVENT_LOGS_BY_NAME[options.table], dict(options.fields)
    )


def publish(options: Options) -> None:
    """Publish a dataset's bronze and silver tables, and the marts built from them."""
    lake = _build_lake(options)
    publishing.publish_dataset(lake, options.data)
    publishing.catalog_report(lake).show(truncate=False)


def changes(options: Options) -> None:
    """Write the ride change feed (inserts, updates and deletes) for each load date."""
    ride_history.publish_ride_changes(_build_lake(options))


def recall(options: Options) -> None:
    """Show or write the daily ride mart as of an earlier load time."""
    events = _build_lake(options).read(bronze.BRONZE)
    _show_or_write(ride_history.mart_as_of(events, options.as_of), options)


def status(options: Options) -> None:
    """Count the landed files in each state, and list the tables."""
    lake = _build_lake(options)
    _show_counts(
        file_ledger.objects_by_state(
            lake, _build_landing_store(lake, options).objects()
        ),
        "state",
    )
    for table in lake.tables():
        print(f"{table.name}: {len(table.days())} partitions")


def leftovers(options: Options) -> None:
    """List staging directories orphaned by interrupted jobs, for use by a cleanup job."""
    lake = _build_lake(options)
    for table in (
        *lake.tables(),
        *(quarantine.view(lake) for quarantine in QUARANTINES),
    ):
        for staging_dir in table.leftovers():
            print(staging_dir)


def sql(options: Options) -> None:
    """Register all tables in the catalog and run a SQL statement against them."""
    lake = _build_lake(options)
    lake.register_tables()
    lake.spark.sql(options.statement).show(truncate=False)


def queries(_: Options) -> None:
    """List the named queries."""
    for name, query_fn in discover_queries().items():
        print(f"{name:30} {query_fn.__doc__}")


def query(options: Options) -> None:
    """Run a named query."""
    spark = start_session(f"rideflow {options.name}")
    try:
        _show_or_write(discover_queries()[options.name](spark, options.data), options)
    finally:
        drop_temporary_namespaces(spark)


def _build_lake(options: Options) -> Lake:
    return Lake(
        start_session(f"rideflow {options.command}"),
        options.root,
        catalog=CatalogSettings(
            options.catalog,
            options.table_format,
            dict(options.namespace),
            not options.no_create_namespaces,
        ),
        namespace_prefix=options.namespace_prefix,
        landing=options.landing,
        dead_letters=options.dead_letters,
        warehouse=options.warehouse,
    )


def _build_landing_store(lake: Lake, options: Options) -> LandingFolder:
    reader = lake.spark.read.schema(SCHEMAS["landing_objects"])
    inventory = reader.parquet(options.inventory) if options.inventory else None
    return LandingFolder(lake.spark, lake.landing, inventory=inventory)


def _build_file_run(lake: Lake, options: Options) -> file_runs.PipelineRun:
    return file_runs.PipelineRun(
        lake,
        _build_landing_store(lake, options),
        file_runs.INCREMENTAL if options.incremental else file_runs.FULL_REBUILD,
        options.run_id or bronze.new_run_id(),
        retry_delay_seconds=options.retry_delay,
    )


def _build_schedule(options: Options) -> Continuously | None:
    if options.interval is None:
        return None
    schedule = Continuously(options.interval)
    for stop_signal in (signal.SIGINT, signal.SIGTERM):
        signal.signal(stop_signal, lambda *_: schedule.stop.set())
    return schedule


def _show_or_write(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def _show_counts(df: DataFrame, column: str) -> None:
    df.groupBy(column).count().orderBy(column).show()
