"""Data quality report queries over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rideflow.datasets import read_landed_payloads, read_table, read_tables
from rideflow.quality import (
    deliveries,
    figures,
    integrity,
    losses,
    payments,
    rejects,
    sketches,
)
from rideflow.sources.lake import Lake


def reject_reasons_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected events and affected files per landing date and error reason."""
    return rejects.count_daily_reject_reasons(read_landed_payloads(spark, data_dir))


def reject_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 20 rejects per reason for manual review."""
    return rejects.sample_rejects(read_landed_payloads(spark, data_dir))


def field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all field rule violations per event type, so producers see everything to fix."""
    return rejects.count_field_violations(read_landed_payloads(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in the feed for each event type."""
    return rejects.detect_schema_drift(read_table(spark, data_dir, "feed_messages"))


def file_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were loaded twice, lost, or left in the wrong state."""
    tables = read_tables(
        spark, data_dir, "landing_objects", "landing_rows", "bronze_events"
    )
    return deliveries.file_lineage(*tables)


def redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what deduplication drops for each redelivered event."""
    return deliveries.classify_redeliveries(
        read_table(spark, data_dir, "bronze_events")
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile bronze ingestion lag per load date and event type."""
    return deliveries.profile_late_arrivals(
        read_table(spark, data_dir, "bronze_events")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs in at least 0.5% of landed rows, which indicate retry storms or stuck rides."""
    return sketches.find_hot_keys(read_table(spark, data_dir, "landing_rows"))


def approx_seen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag landed events that are probably already in bronze, using a stored Bloom filter."""
    lake = Lake.temporary(spark)
    sketches.store_seen_events(lake, read_table(spark, data_dir, "bronze_events"))
    return sketches.flag_seen_events(lake, read_table(spark, data_dir, "landing_rows"))


def ride_lifecycle_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides with missing or out-of-order lifecycle steps."""
    return integrity.find_lifecycle_anomalies(read_table(spark, data_dir, "rides"))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the silver tables."""
    tables = {
        name: read_table(spark, data_dir, name) for name in integrity.RELATED_TABLES
    }
    return integrity.find_orphan_keys(tables)


def ride_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify rides as settled, unpaid, underpaid or overpaid."""
    return payments.reconcile(*read_tables(spark, data_dir, "rides", "payments"))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment events that duplicate an earlier charge for the same ride."""
    return payments.find_duplicate_charges(read_table(spark, data_dir, "payments"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 15 minutes between messages on a feed connection."""
    return losses.detect_outages(read_table(spark, data_dir, "feed_messages"))


def load_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows loaded into bronze and the rows rejected by each load run."""
    return losses.run_history(
        *read_tables(spark, data_dir, "bronze_events", "dead_letters")
    )


def dead_letter_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected events were successfully resent and which remain unresolved."""
    return losses.classify_dead_letter_resolution(
        *read_tables(spark, data_dir, "dead_letters", "bronze_events")
    )


def ride_event_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides whose events have conflicting rider, driver or service values."""
    return figures.find_party_conflicts(read_table(spark, data_dir, "bronze_events"))


def revenue_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each day's reported revenue comes from fares quoted but never charged."""
    return figures.compute_revenue_overstatement(
        read_table(spark, data_dir, "bronze_events")
    )


def daily_kpi_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how late-arriving events would restate the daily KPIs for the stored rides."""
    return figures.preview_restatements(
        *read_tables(spark, data_dir, "rides", "bronze_events")
    )
