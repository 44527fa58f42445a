"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha1, spark_partition_id, when

from rideflow.datasets import read_table
from rideflow.operators.joins import KeySet, lookup_join
from rideflow.operators.running import over_preceding, running_aggregates
from rideflow.plans import gold, queries, silver
from rideflow.plans.copies import deduplicate_events
from tests.support import get_final_plan, collect_sorted_values

ROW_COUNT = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    key = when(col("id") % 3 == 0, "hot").otherwise(col("id").cast("string"))
    return spark.range(ROW_COUNT, numPartitions=8).select(
        "id", key.alias("key"), sha1(F.hex("id"))
    )


@pytest.fixture
def no_automatic_broadcast(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})


def test_validation_parses_each_payload_once_inside_the_jvm(spark, settings, awkward):
    settings({"spark.sql.debug.maxToStringFields": 1000})
    plan = get_final_plan(
        queries.validate_events(spark, awkward).filter("NOT is_valid")
    )
    assert "Python" not in plan
    # One call each for the payload and its nested pickup and dropoff fields.
    assert plan.count("from_json(") == 3


def test_deduplication_and_ride_build_partially_aggregate_before_each_shuffle(
    spark, awkward
):
    events = read_table(spark, awkward, "bronze_events")
    for df, expected_shuffles in (
        (deduplicate_events(events), 1),
        (silver.rides_from_bronze(events), 2),
    ):
        shuffle_inputs = re.findall(
            r"Exchange hashpartitioning.*\n(.*)", get_final_plan(df)
        )
        assert len(shuffle_inputs) == expected_shuffles
        assert all("partial_" in operator for operator in shuffle_inputs)


def test_mart_refresh_prunes_columns_and_pushes_down_date_filter(
    spark, settings, awkward
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    rides = read_table(spark, awkward, "rides")
    plan = get_final_plan(gold.SERVICE_REVENUE_DAILY.build(rides, ["2025-02-17"]))
    assert (
        "ReadSchema: struct<service_id:string,completed_at:timestamp,fare:double>"
        in plan
    )
    assert "GreaterThanOrEqual(completed_at,2025-02-17" in plan


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_lookup_join_with_own_aggregate_uses_aqe_skew_join(settings, skewed):
    settings(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100KB",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100KB",
        }
    )
    assert "skew=true" in get_final_plan(
        lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    )


@pytest.mark.usefixtures("no_automatic_broadcast")
@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_key_set_is_broadcast_only_within_size_limit(skewed, limit, is_broadcast):
    keys = KeySet(skewed.filter("id < 10"), "key", broadcast_bytes=limit)
    assert ("BroadcastHashJoin" in get_final_plan(keys.keep(skewed))) == is_broadcast
    match_count = ROW_COUNT // 3 + 6
    assert (keys.keep(skewed).count(), keys.remove(skewed).count()) == (
        match_count,
        ROW_COUNT - match_count,
    )
    assert keys.mark(skewed, "is_member").filter("is_member").count() == match_count


def test_running_totals_distribute_hot_key_across_partitions(settings, skewed):
    settings(
        {"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": "false"}
    )
    totals = running_aggregates(
        skewed, ["key"], ["id"], ahead=over_preceding(F.sum, lit(1))
    )
    hot_key_df = totals.withColumn("task", spark_partition_id()).filter("key = 'hot'")
    partition_counts = hot_key_df.groupBy("task").agg(count("ahead").alias("rows"))
    assert max(collect_sorted_values(partition_counts, "rows")) < ROW_COUNT / 10
