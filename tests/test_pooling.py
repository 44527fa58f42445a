"""Tests that pairwise comparison and bulk counting of dense cells give the same pooling partners."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    rand,
    timestamp_millis,
    unix_millis,
)

from rideflow.analytics import pooling
from rideflow.datasets import read_table, table_path
from rideflow.plain_sql import statement
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    timestamp_at,
    run_duckdb_sql,
    collect_sorted_values,
    write_parquet_file,
)

COORDINATE_COLUMNS = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)


def test_splitting_dense_cells_preserves_partners(spark, awkward):
    result = pooling.find_pooling_partners(
        read_table(spark, awkward, "rides"), crowd_size=2
    )
    assert_same_rows(result, run_duckdb_sql(awkward, statement("poolable_rides")))


@pytest.mark.parametrize("crowd_size", [40, 10_000])
def test_overlapping_clusters_of_varying_spread_match_reference_sql(
    spark, tmp_path, crowd_size
):
    rng = random.Random(0)

    def make_request(index: int) -> dict:
        mean, stddev = rng.choice([(0, 0), (0.002, 0.0002), (0.003, 0.003)])
        coordinates = {
            column: 40 + rng.gauss(mean, stddev) for column in COORDINATE_COLUMNS
        }
        return coordinates | {
            "ride_id": str(index),
            "requested_at": timestamp_at(seconds=rng.randrange(40) * 20),
        }

    write_parquet_file(
        Path(table_path(str(tmp_path), "rides")), "rides", map(make_request, range(600))
    )
    result = pooling.find_pooling_partners(
        read_table(spark, str(tmp_path), "rides"), crowd_size=crowd_size
    )
    assert_same_rows(result, run_duckdb_sql(str(tmp_path), statement("poolable_rides")))


def test_dense_cluster_is_counted_without_materializing_billions_of_pairs(spark):
    ride_count = 100_000
    rides = spark.range(ride_count).select(
        format_string("%06d", "id").alias("ride_id"),
        timestamp_millis(unix_millis(lit(BASE_TIME)) + col("id")).alias("requested_at"),
        *(
            (40 + rand(seed) / 1000).alias(column)
            for seed, column in enumerate(COORDINATE_COLUMNS)
        ),
    )
    is_neighbour = F.abs(col("ride_id").cast("int") - 1) == col("best_partner").cast(
        "int"
    )
    result = (
        pooling.find_pooling_partners(rides)
        .groupBy("partner_count", "gap_seconds", is_neighbour)
        .count()
    )
    assert collect_sorted_values(result, *result.columns) == [
        (ride_count - 1, 0.001, True, ride_count)
    ]
