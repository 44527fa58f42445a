"""Approximate checks on landed IDs, using bounded-size sketches instead of exact counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from rideflow.operators.bloom import build_bloom_filter, might_contain
from rideflow.sources.lake import Lake
from rideflow.sources.tables import TableSpec

SEEN_EVENTS = TableSpec("ops", "seen_events_filter", None)

ID_COLUMNS = ("event_id", "ride_id", "rider_id", "driver_id")


def find_hot_keys(landed_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find IDs that make up at least ``min_share`` of a column's non-null values, in one pass.

    The frequent-items sketches are sized to keep the error below a quarter of ``min_share``.
    Filtering at 75% of ``min_share`` therefore returns every ID that reaches the threshold and
    none below half of it.
    """
    top_k = int(2 / min_share)
    max_items_tracked = int(50 / min_share)

    def build_sketch(column: str) -> Column:
        top_k_sql = f"approx_top_k({column}, {top_k}, {max_items_tracked}) FILTER (WHERE {column} IS NOT NULL)"
        return struct(
            lit(column).alias("column_name"),
            count(column).alias("total_rows"),
            expr(top_k_sql).alias("top"),
        )

    return (
        landed_df.agg(array(*map(build_sketch, ID_COLUMNS)).alias("sketches"))
        .select(inline("sketches"))
        .select(
            "column_name",
            inline("top").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
    )


def store_seen_events(lake: Lake, bronze_df: DataFrame) -> None:
    """Store a Bloom filter of bronze event IDs (two bytes per ID) for use by later loads."""
    lake.table(SEEN_EVENTS).replace(
        build_bloom_filter(bronze_df, "event_id"), keep_if_empty=False
    )


def flag_seen_events(lake: Lake, landed_df: DataFrame) -> DataFrame:
    """Flag landed events that may already be in bronze. Unflagged events are definitely new."""
    events_df = landed_df.dropna(subset="event_id").select(
        "source_file", "row_no", "event_id"
    )
    return might_contain(events_df, "event_id", lake.read(SEEN_EVENTS), "maybe_seen")
