"""Tests generic operators against brute-force references, with low thresholds to cover every split."""

import heapq
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rideflow.analytics import queries
from rideflow.datasets import read_table
from rideflow.operators import graphs
from rideflow.operators.asof import join_as_of
from rideflow.operators.quantiles import exact_quantiles
from rideflow.operators.running import (
    over_preceding,
    over_following,
    running_aggregates,
)
from rideflow.plain_sql import statement
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    run_duckdb_sql,
    collect_sorted_values,
)


def test_prefix_sums_carry_across_range_partitions(spark):
    sizes = [number % 7 for number in range(500)]
    df = make_df(
        spark,
        "n bigint, size bigint",
        [{"n": n, "size": s} for n, s in enumerate(sizes)],
    )
    sums = {
        "place": over_preceding(F.sum, lit(1)),
        "ahead": over_preceding(F.sum, col("size")),
    }
    result = running_aggregates(df.repartition(5), [], ["n"], **sums).fillna(0)
    assert collect_sorted_values(result, "place", "ahead") == list(
        enumerate(accumulate([0, *sizes[:-1]]))
    )


@pytest.mark.parametrize("ranges", [1, 7, 200])
def test_running_aggregates_match_window_functions(spark, settings, ranges):
    settings(
        {"spark.sql.shuffle.partitions": ranges, "spark.sql.adaptive.enabled": "false"}
    )
    rng = random.Random(0)
    rows = [
        {
            "key": rng.choice(["a", "a", None]),
            "t": timestamp_at(seconds=rng.randrange(200)),
            "n": n,
            "v": v,
        }
        for n, v in enumerate(rng.choices([None, *range(50)], k=300))
    ]
    rows = make_df(spark, "key string, t timestamp, n bigint, v bigint", rows)
    window = "OVER (PARTITION BY key ORDER BY t, n ROWS BETWEEN"
    expected = rows.selectExpr(
        "n",
        f"sum(v) {window} UNBOUNDED PRECEDING AND 1 PRECEDING) AS so_far",
        f"min(v) {window} 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS to_come",
    )
    aggregates = {
        "so_far": over_preceding(F.sum, col("v")),
        "to_come": over_following(F.min, col("v")),
    }
    assert_same_rows(
        running_aggregates(rows, ["key"], ["t", "n"], **aggregates), expected
    )


def test_as_of_join_strategies_return_same_rows(spark, awkward):
    rides, drivers = (read_table(spark, awkward, name) for name in ("rides", "drivers"))
    values = {"version": col("event_id")}
    args = (rides, drivers, "driver_id", "requested_at", "effective_at", values)
    timeline_result = join_as_of(*args, tie="event_id", short_history=1)
    assert_same_rows(timeline_result, join_as_of(*args, tie="event_id"))


@pytest.mark.parametrize("max_slices", [8, 10_000])
def test_quantiles_are_exact_for_clustered_negative_and_single_values(
    spark, max_slices
):
    rng = random.Random(0)
    groups = {
        "clustered": [10**9 + rng.randrange(10**5) for _ in range(400)],
        "signed": [rng.randrange(-5, 5) * 10 ** rng.randrange(15) for _ in range(101)],
        "equal": [7] * 50,
        None: [3],
    }
    rows = [
        {"key": key, "v": v} for key, values in groups.items() for v in [*values, None]
    ]
    probabilities = {"least": 0.0, "median": 0.5, "high": 0.95, "most": 1.0}
    rows = make_df(spark, "key string, v bigint", rows)
    expected = [
        {"key": key}
        | {name: float(np.quantile(values, p)) for name, p in probabilities.items()}
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(rows, ["key"], "v", probabilities, max_slices=max_slices),
        expected,
    )


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *((n, 250) for n in range(200, 300)),
        (400, 400),
    ]
    edges = spark.createDataFrame(pairs, "source bigint, target bigint")
    result = collect_sorted_values(
        graphs.connected_components(edges), "node", "component"
    )
    assert result == [
        *((n, 0) for n in range(1, 100)),
        *((n, 200) for n in range(201, 300)),
    ]


def power_iteration(edges: list[tuple]) -> dict:
    out_weights = defaultdict(float)
    for source, _, weight in edges:
        out_weights[source] += weight
    nodes = {node for edge in edges for node in edge[:2]}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(200):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target, weight in edges:
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    return scores


def dijkstra(edges: list[tuple], start) -> dict:
    shortest, queue = {}, [(0, 0, start)]
    while queue:
        length, legs, node = heapq.heappop(queue)
        if node not in shortest:
            shortest[node] = (length, legs)
            for source, target, weight in edges:
                if source == node:
                    heapq.heappush(queue, (length + weight, legs + 1, target))
    return shortest


def random_edges(lowest_weight: int) -> list[tuple]:
    rng = random.Random(0)
    pairs = {(rng.randrange(30), rng.randrange(36)) for _ in range(90)}
    return [(*pair, rng.randrange(lowest_weight, 4)) for pair in sorted(pairs)]


def test_page_rank_matches_power_iteration(spark):
    edges = random_edges(lowest_weight=1)
    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, weight bigint"
    )
    result = graphs.page_rank(edges_df, tolerance=1e-6)
    scores = dict(collect_sorted_values(result, "node", "score"))
    assert scores == pytest.approx(power_iteration(edges), rel=1e-5)


def test_shortest_paths_prefer_fewer_legs(spark):
    edges = random_edges(lowest_weight=0)
    edges_df = spark.createDataFrame(
        edges, "source bigint, target bigint, length bigint"
    )
    start = spark.range(2, 3).toDF("node")
    result = graphs.shortest_paths(edges_df, start)
    expected = sorted((node, *cost) for node, cost in dijkstra(edges, 2).items())
    assert len(expected) > 20
    assert collect_sorted_values(result, "node", "length", "legs") == expected


def test_zone_ranks_match_power_iteration(spark, dataset):
    flows = run_duckdb_sql(dataset, statement("zone_flows"))
    edges = [(row["pickup_zone"], row["dropoff_zone"], row["trips"]) for row in flows]
    expected = [
        {
            "zone_id": zone,
            "departures": sum(trips for source, _, trips in edges if source == zone),
            "arrivals": sum(trips for _, target, trips in edges if target == zone),
            "score": score,
        }
        for zone, score in power_iteration(edges).items()
    ]
    assert_same_rows(queries.zone_flow_rank(spark, dataset), expected)


def test_zone_travel_times_match_dijkstra(spark, dataset):
    legs_sql = f"""
        SELECT service_id, pickup_zone, dropoff_zone,
               list(micros // 1000000 ORDER BY micros) AS times
        FROM ({statement("routes")}) JOIN ({statement("trips")}) USING (ride_id, service_id)
        GROUP BY ALL"""
    edges = defaultdict(list)
    pickups = defaultdict(lambda: defaultdict(int))
    for service, source, target, durations in (
        row.values() for row in run_duckdb_sql(dataset, legs_sql)
    ):
        edges[service].append((source, target, durations[(len(durations) - 1) // 2]))
        pickups[service][source] += len(durations)
    hubs = {
        service: max(sorted(zones), key=zones.get) for service, zones in pickups.items()
    }
    expected = [
        {
            "service_id": service,
            "zone_id": zone,
            "hub_zone": hub,
            "travel_seconds": seconds,
            "legs": legs,
        }
        for service, hub in hubs.items()
        for zone, (seconds, legs) in dijkstra(edges[service], hub).items()
    ]
    assert_same_rows(queries.zone_travel_times(spark, dataset), expected)
