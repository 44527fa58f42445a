"""Deduplicate bronze events, which can have multiple records due to redelivery and corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, lit, xxhash64

from rideflow.operators.joins import KeySet
from rideflow.operators.ranking import greatest_per_key

# Deduplication keeps each event's highest-ranked record: by event time, then by ingestion time.
# Only rows from feed ingestion have a message_id. The remaining columns only break ties
# deterministically.
_TIE_BREAKERS = ("source_file", "raw_payload", "run_id", "event_type", "event_date")
DEDUP_ORDER = ("event_ts", "ingested_at", "message_id", *_TIE_BREAKERS)

# For logs where every row has a message_id. Makes the result independent of load order.
FEED_DEDUP_ORDER = ("event_ts", "message_id", "ingested_at", *_TIE_BREAKERS)


def with_message_id(bronze_df: DataFrame) -> DataFrame:
    """Add a null ``message_id`` column if missing, as in externally written bronze tables."""
    if "message_id" in bronze_df.columns:
        return bronze_df
    return bronze_df.withColumn("message_id", lit(None).cast("bigint"))


def deduplicate_events(
    bronze_df: DataFrame, order_by: Sequence[str] = DEDUP_ORDER, **aggregates: Column
) -> DataFrame:
    """Return the latest record per ``event_id``, so newer corrections supersede stale records."""
    return greatest_per_key(
        with_message_id(bronze_df), ["event_id"], order_by, **aggregates
    )


def deduplicate_and_filter_events(bronze_df: DataFrame, predicate: Column) -> DataFrame:
    """Deduplicate events, then apply ``predicate``, without shuffling irrelevant payloads.

    Filtering first would be incorrect, because a non-matching record can supersede a matching one.
    The few events that have both are identified first using only ID hashes, and all their records
    are included in deduplication.
    """
    hashed_df = bronze_df.withColumns(
        {"_id": xxhash64("event_id"), "_is_wanted": predicate}
    )
    is_mixed = bool_or("_is_wanted") & ~bool_and("_is_wanted")
    mixed_keys = KeySet(
        hashed_df.groupBy("_id").agg(is_mixed.alias("is_mixed")).filter("is_mixed"),
        "_id",
    )
    candidates_df = mixed_keys.mark(hashed_df, "_is_mixed").filter(
        "_is_wanted OR _is_mixed"
    )
    return deduplicate_events(
        candidates_df.drop("_id", "_is_wanted", "_is_mixed")
    ).filter(predicate)
