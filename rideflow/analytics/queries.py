"""Query entry points that run the silver-table reports against a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rideflow.analytics import fares, fleet, pooling, revenue, riders, rides, zones
from rideflow.datasets import read_table, read_tables
from rideflow.sources.lake import Lake


def ride_facts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ride with rider, driver, vehicle and service attributes as of its start time."""
    tables = read_tables(
        spark, data_dir, "rides", "riders", "drivers", "vehicles", "services"
    )
    return rides.facts_as_of(*tables)


def ride_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request, start, completion and payment funnel per service and hour of day."""
    return rides.funnel(*read_tables(spark, data_dir, "rides", "payments"))


def current_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each driver and their vehicle, with lifetime activity."""
    return fleet.get_current_driver_state(
        *read_tables(spark, data_dir, "drivers", "vehicles", "rides")
    )


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's shifts, with busy time, overlapping trips and revenue."""
    return fleet.sessionize_shifts(read_table(spark, data_dir, "rides"))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent trips per service and hour, for fleet sizing."""
    return fleet.peak_concurrency(read_table(spark, data_dir, "rides"))


def fare_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's fare validity periods, with metrics for the rides requested in each."""
    return fares.build_fare_periods(
        *read_tables(spark, data_dir, "fare_changes", "rides")
    )


def fare_change_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare demand and fares in the week before and after each fare change."""
    return fares.demand_around_changes(
        *read_tables(spark, data_dir, "fare_changes", "rides")
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail fares per service and week."""
    return fares.weekly_fare_quantiles(read_table(spark, data_dir, "rides"))


def service_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per service with a 7-day rolling sum, running total and 7-day lag."""
    return revenue.service_trend(read_table(spark, data_dir, "rides"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the finance summary by month, service type and service, with subtotals."""
    return revenue.monthly_rollup(*read_tables(spark, data_dir, "rides", "services"))


def top_drivers_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-earning drivers per service and week."""
    return revenue.top_drivers(read_table(spark, data_dir, "rides"))


def rider_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly rider retention by week of first registration."""
    return riders.cohort_retention(*read_tables(spark, data_dir, "riders", "rides"))


def rider_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rider accounts by shared email addresses and phone numbers."""
    return riders.identity_clusters(read_table(spark, data_dir, "riders"))


def approx_active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-, 7- and 28-day active riders from persisted daily sketches."""
    table = Lake.temporary(spark).table(riders.DAILY_RIDERS)
    table.replace(
        riders.build_daily_sketches(read_table(spark, data_dir, "rides")),
        keep_if_empty=False,
    )
    return riders.estimate_active_riders(table.read())


def zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of completed rides."""
    return zones.flows(read_table(spark, data_dir, "rides"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by the long-run distribution of vehicles."""
    return zones.flow_rank(read_table(spark, data_dir, "rides"))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest driving time from each service's busiest zone to each reachable zone."""
    return zones.travel_times(read_table(spark, data_dir, "rides"))


def pickup_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent high-demand grid cells into pickup hotspots of arbitrary shape."""
    return zones.hotspot_regions(read_table(spark, data_dir, "rides"))


def poolable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ride requests that could have been pooled, each with its best partner."""
    return pooling.find_pooling_partners(read_table(spark, data_dir, "rides"))
