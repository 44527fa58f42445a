"""Expose the streaming jobs as queries over a dataset directory.

Each query streams one table of the dataset into a temporary lakehouse until all input is
processed, then returns the stored result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rideflow.datasets import stream_table
from rideflow.plans import bronze
from rideflow.sources.lake import Lake
from rideflow.sources.schemas import SCHEMAS
from rideflow.sources.tables import TableSpec
from rideflow.streaming import alerts, corrections, loading, monitors, sessions


def stream_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landing rows into an empty bronze table as they arrive."""
    lake = Lake.temporary(spark)
    loading.load_bronze(lake, stream_table(spark, data_dir, "landing_rows"))
    bronze_df = lake.read_or_empty(bronze.BRONZE, SCHEMAS["bronze_events"])
    event_columns = ("event_id", "event_type", "event_ts", "event_date")
    return bronze_df.select(
        "source_file", "row_no", *event_columns, "run_id", "ingested_at"
    )


def stream_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each event and the number of copies received."""
    events_df = stream_table(spark, data_dir, "bronze_events")
    latest_df = _run_to_completion(
        corrections.keep_latest_events, events_df, corrections.LATEST_EVENTS
    )
    return latest_df.select(*bronze.EVENT_COLUMNS, "copies")


def stream_ride_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ride's current state, accounting for late, duplicate and corrected events."""
    events_df = stream_table(spark, data_dir, "bronze_events")
    return _run_to_completion(
        corrections.keep_ride_state, events_df, corrections.RIDE_STATE
    )


def stream_payment_method_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily payment mart, with superseded payment versions retracted."""
    events_df = stream_table(spark, data_dir, "bronze_events")
    mart_df = _run_to_completion(
        corrections.keep_payment_mart, events_df, corrections.PAYMENT_MART
    )
    return mart_df.select(
        "business_date", "payment_method", "payment_count", "payment_amount"
    )


def stream_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ride requests per service in sliding one-hour windows."""
    events_df = stream_table(spark, data_dir, "bronze_events")
    return _run_to_completion(monitors.count_demand, events_df, monitors.DEMAND_WINDOWS)


def stream_trip_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed trips with their first payment and status: on time, late or unpaid."""
    events_df = stream_table(spark, data_dir, "bronze_events")
    return _run_to_completion(
        monitors.match_payments, events_df, monitors.PAYMENT_MATCHES
    )


def stream_stalled_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rides that timed out between request and start, or between start and completion."""
    events_df = stream_table(spark, data_dir, "bronze_events")
    return _run_to_completion(
        alerts.watch_stalled_rides, events_df, alerts.STALLED_RIDES
    )


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, malformed JSON and schema errors per connection and hour."""
    messages_df = stream_table(spark, data_dir, "feed_messages")
    return _run_to_completion(monitors.count_rejects, messages_df, monitors.FEED_HEALTH)


def stream_rider_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each rider's landing events into activity sessions."""
    landing_df = stream_table(spark, data_dir, "landing_rows")
    return _run_to_completion(sessions.keep_sessions, landing_df, sessions.SESSIONS)


def _run_to_completion(
    job: Callable[[Lake, DataFrame], None], stream_df: DataFrame, spec: TableSpec
) -> DataFrame:
    lake = Lake.temporary(stream_df.sparkSession)
    job(lake, stream_df)
    result_df = lake.read(spec)
    return result_df.drop(spec.partition_by) if spec.partition_value else result_df
