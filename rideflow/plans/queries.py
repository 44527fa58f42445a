"""The lakehouse jobs, exposed as queries over a dataset folder.

Each query runs the production job in a temporary lakehouse on shared storage, seeded with the
dataset's tables, and reads back the result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit, when

from rideflow.datasets import read_landed_payloads, read_table, stream_table, table_path
from rideflow.event_schema import FIELDS_BY_KIND, FieldKind
from rideflow.operators.days import is_on_days
from rideflow.operators.frames import conform_to_schema, empty_dataframe, union_all
from rideflow.operators.joins import KeySet
from rideflow.plans import (
    backfill,
    bronze,
    driver_history,
    erasure,
    file_ledger,
    file_runs,
    gold,
    incremental,
    ingest,
    merges,
    publishing,
    repairs,
    retention,
    ride_history,
    routing,
    silver,
    validation,
)
from rideflow.plans.adoption import STORED_TABLES, adopt
from rideflow.plans.batch_cuts import compute_batch_boundaries
from rideflow.plans.copies import FEED_DEDUP_ORDER, deduplicate_events
from rideflow.plans.ride_fold import RIDE_COLUMNS
from rideflow.session import run_concurrently
from rideflow.sources.catalog import CatalogSettings
from rideflow.sources.dead_letters import INVALID_JSON, SCHEMA_ERRORS
from rideflow.sources.files import FileSystem
from rideflow.sources.lake import Lake
from rideflow.sources.landed_files import read_landed_folder
from rideflow.sources.landing import LandingTables
from rideflow.sources.layouts import rebuild_payloads
from rideflow.sources.schemas import LANDED_FILE_SCHEMA, SCHEMAS
from rideflow.sources.scratch import create_scratch_folder
from rideflow.sources.tables import TableSpec


def ingest_feed_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into pending batch files; return the landed events."""
    lake = _create_lake_with_landed_feed(spark, data_dir)
    landed = spark.read.schema(f"{LANDED_FILE_SCHEMA}, id_defaulted boolean").parquet(
        lake.pending
    )
    common_columns = (
        "message_id",
        "event_id",
        "id_defaulted",
        "event_type",
        "event_ts",
    )
    return landed.select(
        *common_columns, *FIELDS_BY_KIND[FieldKind.NUMBER], "raw_payload"
    )


def quarantine_invalid_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the messages that are not JSON objects; return the dead letters."""
    lake = Lake.temporary(spark)
    messages = read_table(spark, data_dir, "feed_messages")
    INVALID_JSON.append(lake, ingest.build_invalid_json_dead_letters(messages))
    return INVALID_JSON.read(lake)


def feed_batch_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each connection's batch boundaries when flushing at 100 events or 60 seconds."""
    return compute_batch_boundaries(read_table(spark, data_dir, "feed_messages"))


def pending_file_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending files in load order, with the backlog ahead of each."""
    return file_ledger.pending_queue(read_table(spark, data_dir, "landing_objects"))


def rebuild_missing_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild payloads from the flat columns of rows that landed without one."""
    return rebuild_payloads(read_table(spark, data_dir, "landing_rows"))


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each landed event; return its target table or its first validation error."""
    validated = validation.validate_landed_rows(read_landed_payloads(spark, data_dir))
    return validated.select(
        "source_file", "row_no", "is_valid", "error_reason", "target_table"
    )


def quarantine_schema_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the invalid landed events; return the dead letters."""
    lake = Lake.temporary(spark)
    validated = bronze.validate_for_bronze(read_landed_payloads(spark, data_dir))
    SCHEMA_ERRORS.append(
        lake, bronze.build_schema_error_dead_letters(validated, bronze.new_run_id())
    )
    return SCHEMA_ERRORS.read(lake).drop("message_id", "landed_date")


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write landed events to a folder per destination; return the counts per destination."""
    landed = read_landed_payloads(spark, data_dir)
    return routing.routing_counts(
        routing.route(landed, f"{create_scratch_folder(spark).path}/routed")
    )


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files not yet in bronze; return the appended rows."""
    lake = _create_lake_with_copied_tables(spark, data_dir, "bronze_events")
    previous_watermark = lake.view(bronze.BRONZE).loaded_until()
    bronze.load(lake, read_landed_payloads(spark, data_dir))
    table = lake.view(bronze.BRONZE)
    return table.read_loaded(previous_watermark, table.loaded_until()).select(
        *bronze.EVENT_COLUMNS
    )


def landing_file_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending files into bronze; return each file's final status from the ledger."""
    lake = _create_lake_with_copied_tables(spark, data_dir, "bronze_events")
    file_runs.PipelineRun(lake, _landing_store(spark, data_dir)).process_pending()
    return file_ledger.current_ledger(lake).select(
        "source_file", "status", "skipped", "rows_valid", "rows_invalid", "run_id"
    )


def resume_interrupted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume files left in processing and retry failed ones; return each file's recovery action."""
    lake = _create_lake_with_copied_tables(spark, data_dir, "bronze_events")
    return file_runs.PipelineRun(lake, _landing_store(spark, data_dir)).recover()


def withdraw_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the rows of failed files from bronze; return the effect on each event."""
    lake = _create_lake_with_copied_tables(spark, data_dir, "bronze_events")
    return repairs.withdraw_failed_files(
        lake, read_table(spark, data_dir, "landing_objects")
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the dead letters that now pass validation; return every dead letter's outcome."""
    lake = _create_lake_with_copied_tables(spark, data_dir, "bronze_events")
    return repairs.replay_dead_letters(
        lake, read_table(spark, data_dir, "dead_letters")
    )


def dedup_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each bronze event."""
    latest = deduplicate_events(read_table(spark, data_dir, "bronze_events"))
    return latest.select(*bronze.EVENT_COLUMNS)


def shred_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each event, with its payload parsed into typed columns."""
    events = silver.shred(
        deduplicate_events(read_table(spark, data_dir, "bronze_events"))
    )
    common_columns = ("event_id", "event_type", "event_ts", "event_date")
    return events.select(*common_columns, *silver.PAYLOAD_COLUMNS)


def silver_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event log of vehicle registrations."""
    return _materialize_event_log(spark, data_dir, silver.VEHICLES)


def silver_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event log of service registrations."""
    return _materialize_event_log(spark, data_dir, silver.SERVICES)


def silver_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event log of driver registrations."""
    return _materialize_event_log(spark, data_dir, silver.DRIVERS)


def silver_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event log of rider registrations."""
    return _materialize_event_log(spark, data_dir, silver.RIDERS)


def silver_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event log of ride requests, starts and completions."""
    return _materialize_event_log(spark, data_dir, silver.RIDE_EVENTS).drop(
        "message_id"
    )


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event log of payments."""
    return _materialize_event_log(spark, data_dir, silver.PAYMENTS)


def silver_fare_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event log of fare changes."""
    return _materialize_event_log(spark, data_dir, silver.FARE_CHANGES)


def silver_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ride events into one row per ride."""
    events = read_table(spark, data_dir, "bronze_events")
    return _write_and_read_back(silver.RIDES, silver.rides_from_bronze(events))


def silver_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all eight silver tables from bronze; return their control totals."""
    lake = _create_lake_with_external_tables(spark, data_dir, "bronze_events")
    silver.rebuild(lake)
    return silver.control_totals(lake)


def gold_daily_ride_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ride counts, revenue, averages and completion rate per day."""
    return _materialize_mart(spark, data_dir, gold.DAILY_RIDE_KPIS)


def gold_driver_performance_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed trips, revenue and average distance per driver and day."""
    return _materialize_mart(spark, data_dir, gold.DRIVER_PERFORMANCE_DAILY)


def gold_service_revenue_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed trips, revenue and average fare per service and day."""
    return _materialize_mart(spark, data_dir, gold.SERVICE_REVENUE_DAILY)


def gold_payment_method_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment count and amount per method and day."""
    return _materialize_mart(spark, data_dir, gold.PAYMENT_METHOD_DAILY)


def gold_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four marts from silver; return their key metrics."""
    lake = _create_lake_with_external_tables(spark, data_dir, "rides", "payments")
    gold.rebuild(lake)
    return gold.get_mart_metrics(lake)


def pending_files_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled pipeline from pending files to the marts; return the daily ride KPIs."""
    lake = _create_lake_with_copied_tables(spark, data_dir, "bronze_events")
    file_runs.PipelineRun(
        lake, _landing_store(spark, data_dir), file_runs.FULL_REBUILD
    ).process_pending()
    return _read_ride_mart(lake, gold.DAILY_RIDE_KPIS)


def feed_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw messages to the marts; return revenue per service and day."""
    lake = _create_lake_with_landed_feed(spark, data_dir)
    bronze.load(lake, read_landed_folder(spark, lake.pending))
    if lake.has(bronze.BRONZE):
        silver.rebuild(lake, FEED_DEDUP_ORDER)
    if lake.has(silver.RIDES):
        gold.rebuild(lake)
    return _read_ride_mart(lake, gold.SERVICE_REVENUE_DAILY)


def incremental_silver_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply bronze to silver and gold in three increments; return performance per driver."""
    lake = _create_lake_with_external_tables(spark, data_dir, "bronze_events")
    incremental.backfill(lake, increments=3)
    return _read_ride_mart(lake, gold.DRIVER_PERFORMANCE_DAILY)


def silver_rides_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and late ride events into the stored rides; return all rides with their origin."""
    lake = _create_lake_with_copied_tables(spark, data_dir, "rides")
    merged = merges.merge_rides(lake, read_table(spark, data_dir, "bronze_events"))
    origin = when(isnull("stored"), "incoming").otherwise("both")
    origins = merged.select("ride_id", origin.alias("origin"))
    rides = lake.read(silver.RIDES).select("ride_id", *RIDE_COLUMNS, "ride_status")
    return rides.join(origins, "ride_id", "left").fillna({"origin": "stored"})


def silver_payments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected payments; return all payments with their ``change_kind``."""
    lake = _create_lake_with_copied_tables(spark, data_dir, "payments")
    upserted = merges.upsert_payments(
        lake, read_table(spark, data_dir, "bronze_events")
    )
    columns = empty_dataframe(spark, SCHEMAS["payments"]).columns
    payments = lake.read(silver.PAYMENTS.spec).select(*columns)
    change_kinds = upserted.select("event_id", "change_kind")
    return payments.join(change_kinds, "event_id", "left").fillna(
        {"change_kind": "kept"}
    )


def gold_refresh_touched_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily ride mart only for days affected by new events; return the mart."""
    lake = _create_lake_with_copied_tables(spark, data_dir, "rides")
    mart = gold.DAILY_RIDE_KPIS
    lake.table(mart.spec).replace(
        mart.build(lake.read(silver.RIDES)), keep_if_empty=False
    )
    refreshed_days = merges.merge_rides_and_refresh(
        lake, read_table(spark, data_dir, "bronze_events")
    )
    is_refreshed = coalesce(
        is_on_days("business_date", refreshed_days[mart]), lit(False)
    )
    return _read_ride_mart(lake, mart).withColumn("refreshed", is_refreshed)


def driver_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new driver registrations into the stored history; return all versions."""
    lake = _create_lake_with_copied_tables(spark, data_dir, "drivers")
    driver_history.rebuild(lake)
    driver_history.merge(lake, read_table(spark, data_dir, "bronze_events"))
    return lake.read(driver_history.HISTORY).drop(driver_history.HISTORY.partition_by)


def bronze_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive superseded versions past the one-week retention; return the daily report."""
    lake = _create_lake_with_copied_tables(spark, data_dir, "bronze_events")
    retention.archive_superseded_events(lake)
    return retention.retention_report(lake)


def gold_as_of_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the daily ride mart as of the end of each load date."""
    return ride_history.marts_by_load_date(read_table(spark, data_dir, "bronze_events"))


def ride_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the change feed of ride inserts, updates and deletes per load date."""
    lake = _create_lake_with_external_tables(spark, data_dir, "bronze_events")
    ride_history.publish_ride_changes(lake)
    changes = lake.read(ride_history.RIDE_CHANGES)
    return changes.select("load_date", *changes.drop("load_date").columns)


def rider_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply rider erasure requests; return every row with its remaining PII fields."""
    lake_tables = ("bronze_events", "dead_letters", "riders", "rides")
    lake = _create_lake_with_copied_tables(spark, data_dir, *lake_tables)
    erasure.erase_riders(lake, read_table(spark, data_dir, "erasure_requests"))
    return union_all(
        erasure.erasure_report(name, lake.read(STORED_TABLES[name]))
        for name in lake_tables
    )


def silver_column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's optional fields to three silver tables; return their values for every row."""
    lake = _create_lake_with_external_tables(spark, data_dir, "bronze_events")
    events = lake.read(bronze.BRONZE)
    bronze_ids = KeySet(events, "event_id")
    added_columns_ddl = (
        " ".join(f)
        for fields in backfill.OPTIONAL_FIELDS.values()
        for f in fields.items()
    )
    common_columns_ddl = (
        "table_name string, event_id string, source_file string, in_bronze boolean"
    )
    schema = ", ".join([common_columns_ddl, *added_columns_ddl])

    def backfill_log(log: silver.EventLog, fields: dict[str, str]) -> DataFrame:
        name = log.spec.name
        silver_only_rows = bronze_ids.remove(read_table(spark, data_dir, name))
        adopt(
            lake,
            name,
            log.from_bronze(events).unionByName(
                silver_only_rows, allowMissingColumns=True
            ),
        )
        backfill.add_fields(lake, log, fields)
        backfilled = bronze_ids.mark(lake.read(log.spec), "in_bronze")
        return conform_to_schema(backfilled.withColumn("table_name", lit(name)), schema)

    tasks = [
        partial(backfill_log, *entry) for entry in backfill.OPTIONAL_FIELDS.items()
    ]
    return union_all(run_concurrently(spark, tasks))


def publish_to_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bronze, silver and gold as ORC tables; return the catalog report."""
    lake = Lake.temporary(spark, CatalogSettings(table_format="orc"))
    publishing.publish_dataset(lake, data_dir)
    return publishing.catalog_report(lake)


def _create_lake_with_copied_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> Lake:
    """Create a lakehouse seeded with copies of the named tables, for jobs that modify them."""
    lake = Lake.temporary(spark)
    run_concurrently(
        spark, [partial(adopt, lake, n, read_table(spark, data_dir, n)) for n in names]
    )
    return lake


def _create_lake_with_external_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> Lake:
    """Create a lakehouse with the named tables registered as external, for read-only use."""
    lake = Lake.temporary(spark)
    for name in names:
        lake.link(STORED_TABLES[name], table_path(data_dir, name), SCHEMAS[name])
    return lake


def _create_lake_with_landed_feed(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.temporary(spark)
    FileSystem(spark, lake.pending).make_folder(lake.pending)
    ingest.ingest(lake, stream_table(spark, data_dir, "feed_messages"))
    return lake


def _landing_store(spark: SparkSession, data_dir: str) -> LandingTables:
    landing_objects = read_table(spark, data_dir, "landing_objects")
    return LandingTables(landing_objects, read_landed_payloads(spark, data_dir))


def _write_and_read_back(spec: TableSpec, df: DataFrame) -> DataFrame:
    table = Lake.temporary(df.sparkSession).table(spec)
    table.replace(df)
    return table.read().select(*df.columns) if table.exists() else df.limit(0)


def _materialize_event_log(
    spark: SparkSession, data_dir: str, log: silver.EventLog
) -> DataFrame:
    return _write_and_read_back(
        log.spec, log.from_bronze(read_table(spark, data_dir, "bronze_events"))
    )


def _materialize_mart(spark: SparkSession, data_dir: str, mart: gold.Mart) -> DataFrame:
    return _write_and_read_back(
        mart.spec, mart.build(read_table(spark, data_dir, mart.source.name))
    )


def _read_ride_mart(lake: Lake, mart: gold.Mart) -> DataFrame:
    """Read a stored mart's metrics. Without rides it is never written, so the result is empty."""
    empty_df = mart.build(empty_dataframe(lake.spark, SCHEMAS["rides"])).drop(
        "updated_at"
    )
    return (
        lake.read(mart.spec).select(*empty_df.columns)
        if lake.has(mart.spec)
        else empty_df
    )
