"""Reconstruct point-in-time snapshots of rides and the daily ride mart from the bronze log.

Rebuilding them for every load date would scan the log once per day. Instead, each event version
gets a validity interval of load dates, and a ride is aggregated only on dates when one of those
intervals starts or ends. Every window partition here holds at most one row per calendar day.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
    to_date,
    try_divide,
    when,
)

from rideflow.functions.numbers import total
from rideflow.functions.ride_terms import ride_date
from rideflow.operators.days import distinct_days
from rideflow.operators.joins import lookup_join
from rideflow.operators.ranking import greatest_per_key
from rideflow.plans import gold, silver
from rideflow.plans.bronze import BRONZE
from rideflow.plans.copies import DEDUP_ORDER, with_message_id
from rideflow.plans.ride_fold import (
    MIN_VALUE_COLUMNS,
    PARTY_COLUMNS,
    LOCATION_COLUMNS,
    merge_partial_aggregates,
    compute_partial_aggregates,
)
from rideflow.sources.lake import Lake
from rideflow.sources.scratch import stored
from rideflow.sources.tables import TableSpec

RIDE_CHANGES = TableSpec("silver", "ride_changes", "load_date")

# Columns compared for change detection. Lineage columns are excluded.
_TRACKED_COLUMNS = (
    *PARTY_COLUMNS,
    *MIN_VALUE_COLUMNS,
    *LOCATION_COLUMNS,
    "distance_km",
    "fare",
)


def mart_as_of(bronze: DataFrame, as_of: datetime) -> DataFrame:
    """Build the daily ride mart from rows ingested at or before ``as_of``."""
    bronze_snapshot = bronze.filter(col("ingested_at") <= as_of)
    return gold.DAILY_RIDE_KPIS.build(silver.rides_from_bronze(bronze_snapshot)).drop(
        "updated_at"
    )


def marts_by_load_date(bronze: DataFrame) -> DataFrame:
    """Build the daily ride mart as of the end of every ``load_date``."""
    aggregates = {
        "rides": count("*"),
        "completed": count("completed_at"),
        "revenue": total("fare"),
        "fares": count("fare"),
        "distance": F.sum("distance_km"),
        "distances": count("distance_km"),
    }
    period_totals = (
        build_ride_snapshots(bronze)
        .withColumn("until", _next_load_date("ride_id"))
        .dropna(subset="ride")
        .select("load_date", "until", "ride.*")
        .groupBy("load_date", "until", ride_date().alias("business_date"))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    load_dates = lit(sorted(distinct_days(bronze, to_date("ingested_at")))).cast(
        "array<date>"
    )
    return (
        period_totals.withColumn(
            "load_date", explode(F.filter(load_dates, _is_in_period))
        )
        .groupBy("load_date", "business_date")
        .agg(
            F.sum("rides").alias("total_rides_requested"),
            F.sum("completed").alias("total_rides_completed"),
            F.sum("revenue").alias("total_revenue"),
            try_divide(F.sum("revenue"), F.sum("fares")).alias("average_fare"),
            try_divide(F.sum("distance"), F.sum("distances")).alias(
                "average_distance_km"
            ),
            (F.sum("completed") / F.sum("rides")).alias("completion_rate"),
        )
    )


def build_ride_change_feed(bronze: DataFrame) -> DataFrame:
    """Build the ride change feed by ``load_date``: one row per insert or delete, two per update."""
    before, after = col("before"), col("ride")

    def build_change_record(
        image: Column, other_image: Column, unpaired_type: str, update_type: str
    ) -> Column:
        change_type = when(other_image.isNull(), unpaired_type).otherwise(update_type)
        return when(
            image.isNotNull(),
            struct(change_type.alias("change_type"), image.alias("values")),
        )

    changes = array(
        build_change_record(before, after, "delete", "update_before"),
        build_change_record(after, before, "insert", "update_after"),
    )
    return (
        build_ride_snapshots(bronze)
        .dropna(subset="ride_id")
        .withColumn("before", lag("ride").over(_load_date_window("ride_id")))
        .filter(~before.eqNullSafe(after))
        .select("load_date", "ride_id", inline(array_compact(changes)))
        .select("load_date", "ride_id", "change_type", "values.*")
    )


def publish_ride_changes(lake: Lake) -> None:
    """Write the change feed, overwriting whole date partitions so that reruns are idempotent."""
    lake.table(RIDE_CHANGES).replace(
        build_ride_change_feed(lake.read(BRONZE)), keep_if_empty=False
    )


def build_ride_snapshots(bronze: DataFrame) -> DataFrame:
    """Snapshot each ``ride`` after every ``load_date`` that affected it; null if no events remain."""
    partials = stored(
        compute_partial_aggregates(
            _event_versions(bronze), ["ride_id", "load_date", "until"]
        )
    )
    boundary_dates = array_union(collect_set("load_date"), collect_set("until")).alias(
        "dates"
    )
    joined = lookup_join(
        partials,
        partials.groupBy("ride_id").agg(boundary_dates),
        ["ride_id"],
        match_nulls=True,
    )
    # Emit a null partial aggregate on each interval's end date so the ride still gets a row.
    snapshot_dates = F.filter(
        "dates", lambda day: _is_in_period(day) | (day == col("until"))
    )
    daily_partials = joined.withColumn("day", explode(snapshot_dates)).select(
        "ride_id", "day", when(_is_in_period(col("day")), col("fold")).alias("fold")
    )
    rides = merge_partial_aggregates(
        daily_partials, ["ride_id", "day"], parts=count("fold")
    )
    snapshot = when(col("parts") > 0, struct(*_TRACKED_COLUMNS))
    return rides.select(
        "ride_id", col("day").alias("load_date"), snapshot.alias("ride")
    )


def _event_versions(bronze: DataFrame) -> DataFrame:
    """Return ride event versions, each valid from ``load_date`` to ``until`` (exclusive)."""
    events = with_message_id(bronze).withColumn("load_date", to_date("ingested_at"))
    # Versions from different load dates differ in ingestion time, so the later load wins ties.
    event_time = struct("event_ts")
    versions = (
        greatest_per_key(events, ["event_id", "load_date"], DEDUP_ORDER)
        .withColumn(
            "is_latest",
            event_time == F.max(event_time).over(_load_date_window("event_id")),
        )
        .filter("is_latest")
        .withColumn("until", _next_load_date("event_id"))
        .filter(silver.RIDE_EVENTS.is_own_event())
    )
    payload_columns = [
        name for name in silver.RIDE_EVENTS.columns if name in silver.PAYLOAD_COLUMNS
    ]
    return silver.shred(versions, payload_columns).withColumnRenamed(
        "ingested_at", "bronze_ingested_at"
    )


def _load_date_window(key: str):
    return Window.partitionBy(key).orderBy("load_date")


def _next_load_date(key: str) -> Column:
    return lead("load_date").over(_load_date_window(key))


def _is_in_period(day: Column) -> Column:
    return (day >= col("load_date")) & (isnull("until") | (day < col("until")))
