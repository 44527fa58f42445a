"""Check that sketches and samples stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from rideflow.analytics import queries as analytics
from rideflow.analytics import riders
from rideflow.datasets import read_table
from rideflow.operators.bloom import build_bloom_filter, might_contain
from rideflow.plain_sql import statement
from rideflow.quality import queries, rejects, sketches
from tests.support import (
    collect_rows,
    run_duckdb_sql,
    read_table_rows,
    collect_sorted_values,
)


def test_active_rider_estimates_are_within_five_percent(spark, dataset):
    riders_by_day = defaultdict(list)
    for ride in read_table_rows(dataset, "rides"):
        if ride["requested_at"] and ride["rider_id"] is not None:
            riders_by_day[ride["requested_at"].date()].append(ride["rider_id"])
    estimates = collect_rows(analytics.approx_active_riders(spark, dataset))
    estimates_by_day = {row["business_date"]: row for row in estimates}
    assert estimates_by_day.keys() == riders_by_day.keys()
    for day, row in estimates_by_day.items():
        assert row["ride_count"] == len(riders_by_day[day])
        for window_days in riders.ACTIVE_WINDOWS:
            exact_riders = {
                rider
                for lag in range(window_days)
                for rider in riders_by_day.get(day - timedelta(lag), [])
            }
            assert row[f"riders_{window_days}d"] == pytest.approx(
                len(exact_riders), rel=0.05, abs=2
            )


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    rides_df = spark.range(300_000).selectExpr(
        "string(id) AS rider_id", "now() AS requested_at"
    )
    sketches_df = riders.build_daily_sketches(rides_df)
    assert len(sketches_df.first().riders) < 17_000
    assert riders.estimate_active_riders(
        sketches_df
    ).first().riders_28d == pytest.approx(300_000, rel=0.05)


def test_fare_quantiles_are_observed_values_within_rank_error(spark, dataset):
    fares_sql = """
        SELECT service_id, date_trunc('week', completed_at)::DATE AS week, list(fare) AS fares
        FROM rides WHERE completed_at IS NOT NULL AND fare IS NOT NULL GROUP BY ALL"""
    fares_by_group = {
        (row["service_id"], row["week"]): row["fares"]
        for row in run_duckdb_sql(dataset, fares_sql)
    }
    for row in collect_rows(analytics.approx_fare_quantiles(spark, dataset)):
        fares = fares_by_group.pop((row["service_id"], row["week_start"]))
        assert row["trips"] == len(fares)
        assert (row["min_fare"], row["max_fare"]) == (min(fares), max(fares))
        for quantile, value in (
            (0.5, row["p50"]),
            (0.9, row["p90"]),
            (0.99, row["p99"]),
        ):
            assert value in fares
            assert (
                sum(fare < value for fare in fares)
                <= (quantile + 0.005) * len(fares) + 1
            )
            assert (
                sum(fare <= value for fare in fares)
                >= (quantile - 0.005) * len(fares) - 1
            )
    assert not fares_by_group


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN '' WHEN id % 600 IN (1, 2, 4) THEN 'at the limit'
                  WHEN id % 600 = 5 THEN 'too rare' ELSE string(id) END"""
    landed_df = spark.range(600_000).selectExpr(
        f"{key_expr} AS event_id",
        "string(id) AS ride_id",
        "string(NULL) AS rider_id",
        "if(id < 10, 'only', NULL) AS driver_id",
    )
    hot_keys = collect_sorted_values(
        sketches.find_hot_keys(landed_df), "key_value", "total_rows", "estimated_rows"
    )
    assert hot_keys == [
        ("", 600_000, pytest.approx(200_000, abs=1500)),
        ("at the limit", 600_000, pytest.approx(3000, abs=1500)),
        ("only", 10, 10),
    ]


def test_seen_events_have_no_false_negatives_and_few_false_positives(spark, dataset):
    bronze_ids = {row["event_id"] for row in read_table_rows(dataset, "bronze_events")}
    landed_rows = [
        row
        for row in read_table_rows(dataset, "landing_rows")
        if row["event_id"] is not None
    ]
    actual = collect_sorted_values(
        queries.approx_seen_events(spark, dataset), "event_id", "maybe_seen"
    )
    assert [event_id for event_id, _ in actual] == sorted(
        row["event_id"] for row in landed_rows
    )
    assert all(seen for event_id, seen in actual if event_id in bronze_ids)
    new_event_flags = {
        event_id: seen for event_id, seen in actual if event_id not in bronze_ids
    }
    assert sum(new_event_flags.values()) <= 0.02 * len(new_event_flags) + 5


def test_bloom_filter_false_positive_rate_is_below_one_percent(spark):
    existing_df, new_df = (
        spark.range(n, n + 200_000).selectExpr("string(id) AS id") for n in (0, 10**6)
    )
    bloom = build_bloom_filter(existing_df, "id")
    assert (
        might_contain(existing_df, "id", bloom, "seen").filter("NOT seen").count() == 0
    )
    assert might_contain(new_df, "id", bloom, "seen").filter("seen").count() < 2000
    empty_bloom = build_bloom_filter(existing_df.limit(0), "id")
    assert collect_sorted_values(
        might_contain(new_df.limit(1), "id", empty_bloom, "seen"), "seen"
    ) == [False]


def test_review_sample_has_exact_stratum_sizes_and_is_deterministic_per_seed(
    spark, dataset
):
    columns = ("source_file", "row_no", "error_reason")
    invalid_rows = collect_rows(
        run_duckdb_sql(dataset, statement("quarantine_schema_errors")), *columns
    )
    reason_counts = Counter(row["error_reason"] for row in invalid_rows)
    sample = collect_rows(queries.reject_review_sample(spark, dataset))
    sampled_keys = collect_sorted_values(sample, *columns)
    assert len(
        set(sampled_keys) & set(collect_sorted_values(invalid_rows, *columns))
    ) == len(sampled_keys)
    assert Counter(collect_sorted_values(sample, "error_reason")) == {
        r: min(n, 20) for r, n in reason_counts.items()
    }
    assert (
        dict(collect_sorted_values(sample, "error_reason", "reason_rows"))
        == reason_counts
    )
    assert sum(collect_sorted_values(sample, "weight")) == pytest.approx(
        len(invalid_rows)
    )

    repartitioned_df = read_table(spark, dataset, "landing_rows").repartition(
        3, "row_no"
    )
    assert (
        collect_sorted_values(rejects.sample_rejects(repartitioned_df), *columns)
        == sampled_keys
    )
    seeded_samples = [
        collect_sorted_values(
            rejects.sample_rejects(repartitioned_df, 2, seed), *columns
        )
        for seed in (1, 2)
    ]
    assert seeded_samples[0] != seeded_samples[1]
