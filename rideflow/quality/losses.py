"""Detect data loss during ingestion: connection outages, rejected rows and unresolved dead letters."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lead,
    lit,
    unix_micros,
    when,
)

from rideflow.functions.json_values import is_blank
from rideflow.functions.numbers import total
from rideflow.functions.times import timestamp_literal, seconds_between
from rideflow.operators.joins import KeySet
from rideflow.operators.payloads import parse_payload_fields, sent
from rideflow.operators.sessions import merge_spans
from rideflow.sources.scratch import checkpoint, checkpoint_and_aggregate

OUTAGE_THRESHOLD = timedelta(minutes=15)


def detect_outages(
    messages: DataFrame, max_gap: timedelta = OUTAGE_THRESHOLD
) -> DataFrame:
    """Find gaps longer than ``max_gap`` in each connection's messages.

    The message counts cover the sessions immediately before and after the gap. An ongoing outage
    is flagged ``is_open`` and measured up to the last message in the entire feed.
    """
    received_at = col("received_at")
    arrivals = messages.select(
        "connection_id",
        received_at.alias("first"),
        received_at.alias("last"),
        lit(1).alias("messages"),
    )
    sessions, feed_end = checkpoint_and_aggregate(
        merge_spans(arrivals, "connection_id", "first", "last", max_gap),
        unix_micros(F.max("last")),
    )
    # Sessions are over max_gap apart, so window size is bounded by time range, not message volume.
    connection_window = Window.partitionBy("connection_id").orderBy("first")
    resumed_at = lead("first").over(connection_window)
    return (
        sessions.select(
            "connection_id",
            col("last").alias("silent_from"),
            coalesce(resumed_at, timestamp_literal(feed_end)).alias("silent_until"),
            resumed_at.isNull().alias("is_open"),
            col("messages").alias("messages_before"),
            lead("messages", default=0).over(connection_window).alias("messages_after"),
        )
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
        .filter(col("silent_seconds") > max_gap.total_seconds())
    )


def run_history(bronze: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Summarize each load run from lineage columns: files, accepted and rejected rows, write times.

    Dead letters with the same run, file, event ID and payload count as one rejected row.
    The duplicates, written by retries, are counted in ``letters_repeated``.
    """
    accepted = bronze.select("run_id", "source_file", col("ingested_at").alias("first"))
    rejected = dead_letters.groupBy(
        "run_id", "source_file", "event_id", "raw_payload"
    ).agg(
        F.min("failed_at").alias("first"),
        F.max("failed_at").alias("last"),
        count("*").alias("letters"),
    )
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            count_distinct("source_file").alias("files"),
            count_if(isnull("letters")).alias("rows_accepted"),
            count("letters").alias("rows_rejected"),
            total(col("letters") - 1).alias("letters_repeated"),
            (count("letters") / count("*")).alias("reject_share"),
            F.min("first").alias("first_written_at"),
            F.max(coalesce("last", "first")).alias("last_written_at"),
        )
    )


def classify_dead_letter_resolution(
    dead_letters: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Classify each rejected event by whether a valid version exists in bronze.

    ``resolution`` is 'resent' if a version was ingested at or after the last failure, 'older_copy'
    if bronze has only earlier versions, and 'lost' if it has none. As in bronze, the payload's event
    ID takes precedence over the landed one. Dead letters with neither form a single 'no_id' row.
    """
    candidate_ids = (
        when(~is_blank(event_id), event_id)
        for event_id in (sent("event_id"), col("event_id"))
    )
    failures = checkpoint(
        parse_payload_fields(dead_letters, ["event_id"])
        .groupBy(coalesce(*candidate_ids).alias("event_id"))
        .agg(count("*").alias("letters"), F.max("failed_at").alias("last_failed_at"))
    )
    latest_loads = (
        KeySet(failures, "event_id")
        .keep(bronze)
        .groupBy("event_id")
        .agg(F.max("ingested_at").alias("last_loaded_at"))
    )
    resolution = (
        when(isnull("event_id"), "no_id")
        .when(isnull("last_loaded_at"), "lost")
        .when(col("last_loaded_at") >= col("last_failed_at"), "resent")
        .otherwise("older_copy")
    )
    return failures.join(latest_loads, "event_id", "left").withColumn(
        "resolution", resolution
    )
