"""Gold layer: four daily data marts built from the silver rides and payments tables."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, lit, now, to_date

from rideflow.functions.numbers import total
from rideflow.functions.ride_terms import completion_date, is_completed, ride_date
from rideflow.operators.days import Day, distinct_days, is_on_days
from rideflow.operators.frames import (
    nullify_non_finite_doubles,
    empty_dataframe,
    union_all,
)
from rideflow.plans.silver import PAYMENTS, RIDES
from rideflow.session import run_concurrently
from rideflow.sources.journal import Batch
from rideflow.sources.lake import Lake
from rideflow.sources.tables import StagedWrite, TableSpec


@dataclass(frozen=True)
class Mart:
    """A data mart that aggregates a silver table by ``business_date`` and an optional key."""

    name: str
    source: TableSpec
    # Filters to the relevant silver rows and adds business_date.
    dated: Callable[[DataFrame], DataFrame]
    summarize: Callable[[DataFrame], DataFrame]
    key: str | None
    # Names of the measure columns holding the mart's item count and monetary total.
    item_count: str
    amount: str
    # Whether business_date is the silver table's secondary date rather than its partition date.
    by_second_date: bool = True

    @property
    def spec(self) -> TableSpec:
        return TableSpec("gold", self.name, "business_date")

    def build(
        self, source: DataFrame, days: Collection[Day] | None = None
    ) -> DataFrame:
        """Build the mart's rows, optionally restricted to ``days``."""
        dated_df = self.dated(source)
        if days is not None:
            dated_df = dated_df.filter(is_on_days("business_date", days))
        return self.summarize(dated_df).withColumn("updated_at", now())

    def days_of(self, source: DataFrame) -> set[Day]:
        """Return the business dates that the given silver rows contribute to."""
        return distinct_days(self.dated(source), col("business_date"))

    def refresh(
        self,
        lake: Lake,
        source: StagedWrite,
        days: Collection[Day],
        batch: Batch | None = None,
    ) -> None:
        """Recompute and overwrite the partitions for ``days``, leaving all others untouched."""
        lake.table(self.spec).replace_days(self.build_days(source, days), days, batch)

    def build_days(self, source: StagedWrite, days: Collection[Day]) -> DataFrame:
        """Build the mart's rows for ``days``, reading only the relevant silver partitions."""
        partitions = (
            source.days_with_second_dates(days) if self.by_second_date else None
        )
        return self.build(nullify_non_finite_doubles(source.read(partitions)), days)


def _with_ride_business_date(rides: DataFrame) -> DataFrame:
    # Reuse the stored table's partition column so that refreshes benefit from partition pruning.
    has_business_date = "business_date" in rides.columns
    return (
        rides if has_business_date else rides.withColumn("business_date", ride_date())
    )


def _completed_rides_with_business_date(rides: DataFrame) -> DataFrame:
    return rides.filter(is_completed()).withColumn("business_date", completion_date())


def _with_payment_business_date(payments: DataFrame) -> DataFrame:
    return payments.withColumn("business_date", to_date("event_ts"))


def _aggregate_ride_kpis(rides: DataFrame) -> DataFrame:
    return rides.groupBy("business_date").agg(
        count("*").alias("total_rides_requested"),
        count("completed_at").alias("total_rides_completed"),
        total("fare").alias("total_revenue"),
        avg("fare").alias("average_fare"),
        avg("distance_km").alias("average_distance_km"),
        (count("completed_at") / count("*")).alias("completion_rate"),
    )


def _aggregate_trips_by(key: str, averaged: str, trips: DataFrame) -> DataFrame:
    return trips.groupBy("business_date", key).agg(
        count("*").alias("trips_completed"),
        total("fare").alias("revenue"),
        avg(averaged).alias(f"average_{averaged}"),
    )


def _aggregate_payment_methods(payments: DataFrame) -> DataFrame:
    return payments.groupBy("business_date", "payment_method").agg(
        count("*").alias("payment_count"), total("amount").alias("payment_amount")
    )


DAILY_RIDE_KPIS = Mart(
    name="daily_ride_kpis",
    source=RIDES,
    dated=_with_ride_business_date,
    summarize=_aggregate_ride_kpis,
    key=None,
    item_count="total_rides_requested",
    amount="total_revenue",
    by_second_date=False,
)
DRIVER_PERFORMANCE_DAILY = Mart(
    name="driver_performance_daily",
    source=RIDES,
    dated=_completed_rides_with_business_date,
    summarize=partial(_aggregate_trips_by, "driver_id", "distance_km"),
    key="driver_id",
    item_count="trips_completed",
    amount="revenue",
)
SERVICE_REVENUE_DAILY = Mart(
    name="service_revenue_daily",
    source=RIDES,
    dated=_completed_rides_with_business_date,
    summarize=partial(_aggregate_trips_by, "service_id", "fare"),
    key="service_id",
    item_count="trips_completed",
    amount="revenue",
)
PAYMENT_METHOD_DAILY = Mart(
    name="payment_method_daily",
    source=PAYMENTS.spec,
    dated=_with_payment_business_date,
    summarize=_aggregate_payment_methods,
    key="payment_method",
    item_count="payment_count",
    amount="payment_amount",
)

MARTS = (
    DAILY_RIDE_KPIS,
    DRIVER_PERFORMANCE_DAILY,
    SERVICE_REVENUE_DAILY,
    PAYMENT_METHOD_DAILY,
)


def rebuild(lake: Lake, batch: Batch | None = None, keep_if_empty: bool = True) -> None:
    """Rebuild all marts. Requires silver rides; skips the payment mart if its source is missing."""
    lake.view(RIDES).require()
    replace_marts(lake, batch, keep_if_empty)


def replace_marts(
    lake: Lake, batch: Batch | None = None, keep_if_empty: bool = True
) -> None:
    """Rebuild each mart whose silver source table exists."""
    source_dfs = {
        spec: lake.read(spec) for spec in (RIDES, PAYMENTS.spec) if lake.has(spec)
    }

    def write_mart(mart: Mart) -> None:
        lake.table(mart.spec).replace(
            mart.build(source_dfs[mart.source]), batch, keep_if_empty
        )

    run_concurrently(
        lake.spark,
        [partial(write_mart, mart) for mart in MARTS if mart.source in source_dfs],
    )


def refresh_stored_marts(
    lake: Lake, source: StagedWrite, changed: DataFrame, batch: Batch | None = None
) -> dict[Mart, set[Day]]:
    """Refresh a silver table's existing marts from a staged write that is about to be published."""
    stale_days_by_mart = stale_days(lake, source.table.spec, changed)
    refresh_days(lake, source, stale_days_by_mart, batch)
    return stale_days_by_mart


def stale_days(
    lake: Lake, source: TableSpec, changed: DataFrame
) -> dict[Mart, set[Day]]:
    """Return the business dates affected by changed rows for each existing mart of a silver table.

    ``changed`` holds both the old and new versions of each row, since a row can move between dates.
    """
    marts = [mart for mart in MARTS if mart.source == source and lake.has(mart.spec)]
    # Marts that derive business_date with the same function share one query.
    queries = {mart.dated: partial(mart.days_of, changed) for mart in marts}
    days_by_transform = dict(
        zip(queries, run_concurrently(lake.spark, queries.values()), strict=True)
    )
    return {mart: days_by_transform[mart.dated] for mart in marts}


def refresh_days(
    lake: Lake,
    source: StagedWrite,
    stale_days_by_mart: dict[Mart, set[Day]],
    batch: Batch | None = None,
) -> None:
    refresh_tasks = [
        partial(mart.refresh, lake, source, days, batch)
        for mart, days in stale_days_by_mart.items()
    ]
    run_concurrently(lake.spark, refresh_tasks)


def get_mart_metrics(lake: Lake) -> DataFrame:
    """Return the item count and amount of every row in all existing marts as one DataFrame."""
    schema = "mart string, business_date date, group_key string, item_count bigint, amount double"
    empty_df = empty_dataframe(lake.spark, schema)

    def select_metrics(mart: Mart) -> DataFrame:
        group_keys = ("business_date", mart.key or lit(None))
        metrics_df = lake.read(mart.spec).select(
            lit(mart.name), *group_keys, mart.item_count, mart.amount
        )
        return metrics_df.toDF(*empty_df.columns)

    return union_all(
        [empty_df, *(select_metrics(mart) for mart in MARTS if lake.has(mart.spec))]
    )
