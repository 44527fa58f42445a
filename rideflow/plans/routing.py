"""Route landed events into one partition per destination based on their validation result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    when,
)

from rideflow.operators.payloads import sent
from rideflow.plans.validation import validate_landed_rows
from rideflow.sources.dead_letters import SCHEMA_ERRORS


def route(landed: DataFrame, output_path: str) -> DataFrame:
    """Write rows partitioned by target table (schema_errors if invalid) and read the result back.

    One partitioned write covers all destinations, so rows are validated once and never shuffled.
    ``output_path`` must not already exist.
    """
    is_valid = col("is_valid")
    routed = validate_landed_rows(landed).select(
        "source_file",
        "row_no",
        when(is_valid, sent("event_id")).alias("event_id"),
        when(is_valid, sent("event_type")).alias("event_type"),
        when(~is_valid, col("error_reason")).alias("error_reason"),
        "raw_payload",
        coalesce("target_table", lit(SCHEMA_ERRORS.name)).alias("destination"),
    )
    routed.write.partitionBy("destination").parquet(output_path)
    return landed.sparkSession.read.schema(routed.schema).parquet(output_path)


def routing_counts(routed: DataFrame) -> DataFrame:
    """Count rows, events and files by destination and event type. Rejected rows have no ID or type."""
    return routed.groupBy("destination", "event_type").agg(
        count("*").alias("row_count"),
        when(isnotnull("event_type"), count_distinct("event_id")).alias("event_count"),
        count_distinct("source_file").alias("file_count"),
    )
