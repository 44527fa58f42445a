"""Revenue by service, driver and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    count_distinct,
    desc,
    grouping_id,
    unix_date,
)

from rideflow.analytics.registrations import get_latest_registrations
from rideflow.functions.numbers import total
from rideflow.functions.ride_terms import completion_date, is_completed
from rideflow.functions.times import month_start, week_start
from rideflow.operators.joins import lookup_join
from rideflow.operators.ranking import top_per_key

ROLLUP_LEVELS = ("month_start", "service_type", "service_id")


def service_trend(rides: DataFrame) -> DataFrame:
    """Compute daily revenue per service with a 7-day rolling sum, running total and 7-day lag."""
    # Each window partition has one row per day, regardless of the service's ride volume.
    daily_window = Window.partitionBy("service_id").orderBy(unix_date("business_date"))

    def sum_revenue_between(start_offset: int, end_offset: int) -> Column:
        return F.sum("revenue").over(
            daily_window.rangeBetween(start_offset, end_offset)
        )

    return (
        rides.filter(is_completed())
        .groupBy("service_id", completion_date().alias("business_date"))
        .agg(total("fare").alias("revenue"))
        .withColumns(
            {
                "revenue_7d": sum_revenue_between(-6, 0),
                "revenue_to_date": sum_revenue_between(Window.unboundedPreceding, 0),
                "revenue_week_before": sum_revenue_between(-7, -7),
            }
        )
    )


def monthly_rollup(rides: DataFrame, services: DataFrame) -> DataFrame:
    """Roll up trips, riders and revenue by month, service type and service, with all subtotals."""
    # Pre-aggregate per rider, since the rollup replicates each row once per level.
    per_rider = (
        rides.filter(is_completed())
        .groupBy(
            month_start("completed_at").alias("month_start"), "service_id", "rider_id"
        )
        .agg(F.count("*").alias("trips"), total("fare").alias("revenue"))
    )
    return (
        lookup_join(
            per_rider,
            get_latest_registrations(services, "service_id", "service_type"),
            ["service_id"],
        )
        .rollup(*ROLLUP_LEVELS)
        .agg(
            (len(ROLLUP_LEVELS) - bit_count(grouping_id())).alias("rollup_level"),
            F.sum("trips").alias("trips"),
            count_distinct("rider_id").alias("rider_count"),
            F.sum("revenue").alias("revenue"),
        )
        .select("rollup_level", *ROLLUP_LEVELS, "trips", "rider_count", "revenue")
    )


def top_drivers(rides: DataFrame, count: int = 10) -> DataFrame:
    """Return the top drivers per service and week, ranked by revenue rounded to the cent."""
    # The inner round removes floating-point error, which could round an exact half cent either way.
    revenue = F.round(F.round(total("fare"), 8), 2)
    weekly_totals = (
        rides.dropna(subset=["completed_at", "service_id", "driver_id"])
        .groupBy(
            week_start("completed_at").alias("week_start"), "service_id", "driver_id"
        )
        .agg(F.count("*").alias("trips"), revenue.alias("revenue"))
    )
    group_keys = ["week_start", "service_id"]
    order_by = [desc("revenue"), desc("trips"), "driver_id"]
    ranked = top_per_key(weekly_totals, group_keys, order_by, count, "driver_rank")
    return ranked.select(*group_keys, "driver_rank", "driver_id", "trips", "revenue")
