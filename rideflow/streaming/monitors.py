"""Live metrics, computed with Spark's stateful aggregation and upserted into tables.

There is no watermark, because events must be counted however late they arrive. The state is one
small row per key, and each batch reads and writes only the date partitions that may hold its keys.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    date_trunc,
    explode,
    now,
    struct,
    to_date,
    when,
    window,
)

from rideflow.functions.times import interval
from rideflow.operators.days import Day, distinct_days
from rideflow.operators.joins import KeySet
from rideflow.operators.payloads import is_object, parse_payload_fields, sent
from rideflow.plans.ingest import fill_defaults
from rideflow.plans.validation import validate_payloads
from rideflow.sources.journal import Batch
from rideflow.sources.lake import Lake
from rideflow.sources.scratch import checkpoint
from rideflow.sources.tables import TableSpec
from rideflow.sources.upserts import Upsert, upsert
from rideflow.streaming.runner import Continuously, run_stream

DEMAND_WINDOWS = TableSpec(
    "live", "demand_windows", "window_date", partial(to_date, "window_start")
)
FEED_HEALTH = TableSpec(
    "live", "feed_health", "window_date", partial(to_date, "window_start")
)
PAYMENT_MATCHES = TableSpec(
    "live", "trip_payments", "completed_date", partial(to_date, "completed_ts")
)

PAYMENT_TIMEOUT = timedelta(minutes=60)


def count_demand(
    lake: Lake, bronze: DataFrame, schedule: Continuously | None = None
) -> None:
    """Count distinct requests per service in one-hour windows that slide every 15 minutes."""
    key_columns = ("service_id", "window_start", "window_end")

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        table = lake.table(DEMAND_WINDOWS)
        if table.holds(batch):
            return
        increments_df = checkpoint(
            batch_df.groupBy(
                "service_id", window("event_ts", "60 minutes", "15 minutes")
            )
            .count()
            .select("service_id", "window.start", "window.end", "count")
            .toDF(*key_columns, "requests")
        )
        upsert_op = Upsert(
            table, KeySet(increments_df, *key_columns), _window_days(increments_df)
        )
        counts_df = (
            upsert_op.stored_and(increments_df)
            .groupBy(*key_columns)
            .agg(F.sum("requests").alias("requests"))
        )
        upsert_op.draft(counts_df).publish(batch)

    events_df = bronze.filter(col("event_type") == "ride_requested").dropna(
        subset="event_ts"
    )
    requests_df = parse_payload_fields(events_df, ["service_id"]).select(
        "event_id", "event_ts", sent("service_id")
    )
    deduplicated_df = _deduplicate_stream(requests_df.dropna(subset="service_id"))
    run_stream(
        lake,
        DEMAND_WINDOWS.name,
        deduplicated_df,
        write_batch,
        schedule,
        output_mode="update",
    )


def count_rejects(
    lake: Lake, messages: DataFrame, schedule: Continuously | None = None
) -> None:
    """Count messages, malformed JSON and schema errors per connection and hour."""
    is_defaulted = col("id_defaulted") | col("ts_defaulted")
    reject_count = col("invalid_json") + col("schema_errors")
    hourly_df = (
        validate_payloads(fill_defaults(messages))
        .groupBy(
            "connection_id", date_trunc("hour", "received_at").alias("window_start")
        )
        .agg(
            count("*").alias("messages"),
            count_if(~is_object()).alias("invalid_json"),
            count_if(is_object() & is_defaulted).alias("defaulted"),
            count_if(is_object() & ~col("is_valid")).alias("schema_errors"),
        )
        .withColumn("reject_rate", reject_count / col("messages"))
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        keys = KeySet(batch_df, "connection_id", "window_start")
        upsert(lake.table(FEED_HEALTH), batch_df, keys, batch, _window_days(batch_df))

    run_stream(
        lake, FEED_HEALTH.name, hourly_df, write_batch, schedule, output_mode="update"
    )


def match_payments(
    lake: Lake, bronze: DataFrame, schedule: Continuously | None = None
) -> None:
    """Match each completed trip with its first payment, regardless of arrival order.

    Uses two ``min`` aggregates per ride. A stream-stream join would keep every event in state and
    pair each completion of a ride with each of its payments.
    """
    is_completion = col("event_type") == "trip_completed"
    is_payment = col("event_type") == "payment_completed"
    completion_time = when(is_completion, col("event_ts"))
    trips_df = (
        parse_payload_fields(
            bronze.filter(is_completion | is_payment).dropna(subset="event_ts"),
            ["ride_id"],
        )
        .filter(sent("ride_id").isNotNull())
        .groupBy(sent("ride_id").alias("ride_id"))
        .agg(
            F.min(completion_time).alias("completed_ts"),
            F.min(when(is_payment, struct("event_ts", "event_id"))).alias("payment"),
            # Every date partition to which an earlier batch may have written the ride.
            collect_set(to_date(completion_time)).alias("days"),
        )
        .dropna(subset="completed_ts")
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        paid_ts = col("payment.event_ts")
        status = (
            when(paid_ts.isNull(), "unpaid")
            .when(paid_ts <= col("completed_ts") + interval(PAYMENT_TIMEOUT), "on_time")
            .otherwise("late")
        )
        matches_df = batch_df.select(
            "ride_id",
            "completed_ts",
            col("payment.event_id").alias("payment_event_id"),
            paid_ts.alias("paid_ts"),
            status.alias("status"),
        )
        days = distinct_days(batch_df, explode("days"))
        upsert(
            lake.table(PAYMENT_MATCHES),
            matches_df,
            KeySet(batch_df, "ride_id"),
            batch,
            days,
        )

    run_stream(
        lake,
        PAYMENT_MATCHES.name,
        trips_df,
        write_batch,
        schedule,
        output_mode="update",
    )


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row of an update-mode stream only in the first batch that contains it.

    ``dropDuplicates`` would shuffle every duplicate from a retry storm to the single task holding
    its state. Partial aggregation combines the duplicates before the shuffle.
    """
    # In a stream this is the micro-batch timestamp, which Spark reuses when it replays the batch.
    batch_time = now()
    is_new = (F.min(batch_time) == F.max(batch_time)).alias("is_new")
    return (
        stream_df.groupBy(*stream_df.columns)
        .agg(is_new)
        .filter("is_new")
        .drop("is_new")
    )


def _window_days(windows_df: DataFrame) -> set[Day]:
    return distinct_days(windows_df, to_date("window_start"))
