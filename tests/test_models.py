"""Tests that models beat simple baselines on holdout rides without leaking future data."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from rideflow.datasets import read_table, read_tables
from rideflow.models import fraud, planning, predictions, queries
from rideflow.plain_sql import statement
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_rows,
    run_duckdb_sql,
    read_table_rows,
    collect_sorted_values,
)

HOLDOUT_START = datetime(2025, 2, 17, tzinfo=UTC)


@pytest.fixture(params=["sf0.01", "sf0.1"])
def history(request, data_root) -> str:
    return str(data_root / request.param)


def test_duration_model_beats_median_baseline(spark, history):
    trips_sql = (
        f"FROM ({statement('trips')}) SEMI JOIN ({statement('routes')}) USING (ride_id)"
    )
    trips = pd.DataFrame(run_duckdb_sql(history, trips_sql))
    is_training = trips.started_at < HOLDOUT_START
    scored = queries.trip_duration_model(spark, history).toPandas()
    assert sorted(scored.ride_id) == sorted(trips[~is_training].ride_id)
    mae = (scored.predicted_seconds - scored.actual_seconds).abs().mean()
    assert (
        mae
        <= 0.6
        * (trips[is_training].micros.median() / 1e6 - scored.actual_seconds)
        .abs()
        .mean()
    )


def test_completion_model_meets_auc_and_calibration_thresholds(spark, history):
    scored = queries.ride_completion_model(spark, history).toPandas()
    positives = scored.completed.sum()
    negatives = (~scored.completed).sum()
    ranks = scored.probability.rank()[scored.completed]
    assert (ranks.sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    ) >= 0.62
    assert scored.probability.mean() == pytest.approx(scored.completed.mean(), abs=0.08)


@pytest.mark.parametrize("training_rows", [0, 10_000])
def test_edge_case_rides_are_scored_with_or_without_training_data(
    spark, awkward, tmp_path, training_rows
):
    rides, drivers = read_tables(spark, awkward, "rides", "drivers")
    trips = predictions.build_duration_features(rides)
    requests = predictions.build_labelled_requests(rides, drivers)
    predictions.train_duration_model(trips.limit(training_rows), f"{tmp_path}/duration")
    predictions.train_completion_model(
        requests.limit(training_rows), f"{tmp_path}/completion"
    )
    durations = predictions.predict_durations(trips, f"{tmp_path}/duration").toPandas()
    completions = predictions.predict_completion(
        requests, f"{tmp_path}/completion"
    ).toPandas()
    assert durations.predicted_seconds.between(1, 6 * 3600).all()
    assert completions.probability.between(0, 1).all()
    assert len(completions) == rides.where("requested_at IS NOT NULL").count()


def test_demand_forecast_beats_service_mean_baseline(spark, data_root):
    history = str(data_root / "sf0.1")
    rides = pd.DataFrame(read_table_rows(history, "rides")).dropna(
        subset=["service_id", "requested_at"]
    )
    training = rides[
        rides.requested_at.between(HOLDOUT_START - timedelta(42), HOLDOUT_START, "left")
    ]
    hourly_means = training.service_id.value_counts() / (42 * 24)
    forecast = pd.DataFrame(collect_rows(queries.demand_forecast(spark, history)))
    actual = rides.groupby(["service_id", rides.requested_at.dt.floor("h")]).size()
    service_hours = list(zip(forecast.service_id, forecast.hour_start, strict=True))
    assert len(set(service_hours)) == len(service_hours) == len(hourly_means) * 168
    assert list(forecast.actual_requests) == [
        actual.get(key, 0) for key in service_hours
    ]
    errors = [
        forecast.forecast_requests,
        forecast.service_id.map(hourly_means),
    ] - forecast.actual_requests.to_numpy()
    assert (errors[0] ** 2).sum() < (errors[1] ** 2).sum()


def test_demand_forecast_does_not_leak_holdout_data(spark, awkward):
    rides = read_table(spark, awkward, "rides")
    without_holdout = planning.forecast_week(
        rides.where(f"requested_at < '{HOLDOUT_START}'"), HOLDOUT_START.date()
    )
    assert_same_rows(
        planning.forecast_week(rides, HOLDOUT_START.date()),
        without_holdout.drop("actual_requests"),
    )
    assert collect_sorted_values(without_holdout, "forecast_requests")[0] >= 0


def test_stand_centres_converge_and_are_no_worse_than_busiest_zone_baseline(
    spark, dataset
):
    pickups_sql = """
        SELECT service_id, pickup_latitude AS y, pickup_longitude AS x FROM rides
        WHERE service_id IS NOT NULL AND abs(y) <= 90 AND abs(x) <= 180"""
    pickups = pd.DataFrame(run_duckdb_sql(dataset, pickups_sql))
    result = (
        queries.pickup_stand_centres(spark, dataset).toPandas().sort_values("stand_no")
    )
    assert set(result.service_id) == set(pickups.service_id)
    for service, stands in result.groupby("service_id"):
        points = pickups[pickups.service_id == service][["y", "x"]].to_numpy()
        centroids = stands[["latitude", "longitude"]].to_numpy()
        zones, counts = np.unique(np.floor(points * 100), axis=0, return_counts=True)
        busiest_centres = (zones[np.argsort(-counts, kind="stable")[:5]] + 0.5) / 100
        sq_distances, baseline = (
            ((points[:, None] - c) ** 2).sum(axis=2)
            for c in (centroids, busiest_centres)
        )
        nearest = sq_distances.argmin(axis=1)

        assert centroids.tolist() == sorted(centroids.tolist())
        assert list(stands.stand_no) == list(range(1, len(busiest_centres) + 1))
        assert list(stands.pickups) == list(
            np.bincount(nearest, minlength=len(centroids))
        )
        assert set(stands.service_pickups) == {len(points)}
        assert sq_distances.min(axis=1).sum() <= 1.05 * baseline.min(axis=1).sum()
        for stand in set(nearest):
            assert (
                np.linalg.norm(points[nearest == stand].mean(axis=0) - centroids[stand])
                <= 0.002
            )


def test_distance_signal_applies_to_long_routes_but_not_failed_gps_fixes(spark):
    def make_ride(
        ride_id: str, pickup_lat: float, dropoff_lat: float, km: float
    ) -> dict:
        route = {
            "pickup_latitude": pickup_lat,
            "dropoff_latitude": dropoff_lat,
            "distance_km": km,
        }
        longitudes = {"pickup_longitude": 0.0, "dropoff_longitude": 0.0}
        return {"ride_id": ride_id, "completed_at": timestamp_at()} | route | longitudes

    rides = [make_ride(f"usual {n}", 40, 40.1, 14 + n / 10) for n in range(20)]
    rides += [
        make_ride("long", 40, 43.6, 500),
        make_ride("inflated", 40, 43.6, 2000),
        make_ride("lost", 0, 40, 9),
    ]
    related_dfs = (make_df(spark, name, []) for name in ("payments", "drivers"))
    scores = fraud.score_rides(make_df(spark, "rides", rides), *related_dfs)
    flagged = scores.where("score > 0.5 OR failed_fix")
    assert collect_sorted_values(flagged, "ride_id", "main_signal", "failed_fix") == [
        ("inflated", "distance_for_route", False),
        ("lost", None, True),
    ]


def test_injected_overcharges_get_highest_fraud_scores(spark, sample):
    rides = read_table_rows(sample, "rides")
    overcharged = [
        r for r in rides if r["completed_at"] and r["fare"] and r["distance_km"]
    ][::50]
    for ride in overcharged:
        ride["fare"] *= 6
    related_dfs = read_tables(spark, sample, "payments", "drivers")
    scores = fraud.score_rides(make_df(spark, "rides", rides), *related_dfs).toPandas()
    is_overcharged = scores.ride_id.isin([ride["ride_id"] for ride in overcharged])
    assert (scores.score.rank(pct=True)[is_overcharged] > 0.9).mean() > 0.9
    assert scores.main_signal[is_overcharged].mode()[0] == "fare_for_distance"
