"""Check that files and events were ingested into bronze exactly once and on time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnull,
    sha2,
    sort_array,
    struct,
    to_date,
    unix_micros,
    when,
)

from rideflow.functions.times import micros_to_seconds, micros_between
from rideflow.operators.joins import lookup_join
from rideflow.operators.quantiles import exact_quantiles
from rideflow.sources.landing import (
    PROCESSED,
    STATES,
    is_batch_file,
    with_folder_and_file_name,
)


def file_lineage(objects: DataFrame, landed: DataFrame, bronze: DataFrame) -> DataFrame:
    """Report each file's folders, landed and bronze row counts, and first failed check."""
    file_locations = (
        with_folder_and_file_name(objects)
        .filter(col("folder").isin(*STATES) & is_batch_file())
        .groupBy("source_file")
        .agg(array_join(sort_array(collect_set("folder")), ",").alias("folders"))
    )
    landed_counts = landed.groupBy("source_file").agg(count("*").alias("landed_rows"))
    bronze_counts = bronze.groupBy("source_file").agg(
        count("*").alias("bronze_rows"), count_distinct("run_id").alias("run_count")
    )
    folders = col("folders")
    is_loaded = col("bronze_rows") > 0
    finding = (
        when(col("run_count") > 1, "loaded_twice")
        .when(folders == "", "no_object")
        .when(folders.contains(","), "several_folders")
        .when(is_loaded & (folders != PROCESSED), "loaded_not_processed")
        .when(~is_loaded & (folders == PROCESSED), "processed_not_loaded")
        .otherwise("ok")
    )
    return (
        file_locations.join(landed_counts, "source_file", "full")
        .join(bronze_counts, "source_file", "full")
        .fillna({"folders": "", "landed_rows": 0, "bronze_rows": 0, "run_count": 0})
        .withColumn("finding", finding)
    )


def classify_redeliveries(bronze: DataFrame) -> DataFrame:
    """Classify each duplicated event as identical, corrected or conflicting."""
    ingested_micros = unix_micros("ingested_at")
    # Take the latest event time, breaking ties by earliest ingestion time.
    latest_version = F.max(struct("event_ts", (-ingested_micros).alias("earliness")))
    duplicated_events = (
        bronze.groupBy("event_id")
        .agg(count("*").alias("copies"), latest_version.alias("newest"))
        .filter(col("copies") > 1)
    )
    # Compare hashes to avoid shuffling the full payloads.
    digest = sha2("raw_payload", 256).alias("digest")
    deliveries = bronze.select(
        "event_id", "event_ts", "ingested_at", "source_file", digest
    )

    is_latest = col("event_ts").eqNullSafe(col("newest.event_ts"))
    arrived_after_latest = ingested_micros > -col("newest.earliness")
    payload_count = count_distinct("digest")
    latest_digest = when(is_latest, col("digest"))
    redelivery_type = (
        when(payload_count == 1, "identical")
        .when(F.min(latest_digest) != F.max(latest_digest), "conflicting")
        .otherwise("corrected")
    )
    return (
        lookup_join(deliveries, duplicated_events, ["event_id"], "inner")
        .groupBy("event_id")
        .agg(
            count("*").alias("copies"),
            payload_count.alias("payloads"),
            count_distinct("source_file").alias("files"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            redelivery_type.alias("kind"),
            count_if(arrived_after_latest & ~is_latest).alias("stale_copies"),
        )
    )


def profile_late_arrivals(bronze: DataFrame) -> DataFrame:
    """Report ingestion lag and the number of past dates affected, per ingestion date and event type."""
    group_keys = ["ingest_date", "event_type"]
    ingest_date = to_date("ingested_at")
    lags = bronze.select(
        ingest_date.alias("ingest_date"),
        "event_type",
        when(col("event_date") < ingest_date, col("event_date")).alias("reopened"),
        micros_between("event_ts", "ingested_at").alias("lag"),
    )
    counts = lags.groupBy(*group_keys).agg(
        count("*").alias("row_count"),
        count_if(isnull("lag")).alias("untimed_rows"),
        count("reopened").alias("late_rows"),
        count_distinct("reopened").alias("dates_reopened"),
        F.max("lag").alias("max"),
    )
    quantiles = exact_quantiles(lags, group_keys, "lag", {"median": 0.5, "p95": 0.95})
    lag_stats = ("median", "p95", "max")
    return (
        lookup_join(counts, quantiles, group_keys, match_nulls=True)
        .withColumns(
            {f"{stat}_lag_seconds": micros_to_seconds(stat) for stat in lag_stats}
        )
        .drop(*lag_stats)
    )
