"""Query entry points that run the models on a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rideflow.datasets import read_table, read_tables
from rideflow.models import fraud, planning, predictions
from rideflow.sources.scratch import create_scratch_folder

# Default train/test split: rides before this date are used for training; the rest are held out.
HOLDOUT_START = date(2025, 2, 17)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's effective base fare and rate per kilometre."""
    return planning.fit_tariffs(
        read_table(spark, data_dir, "rides", "fare > 0 AND distance_km > 0")
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train and save a trip duration model; return its predictions for the holdout set."""
    trips = predictions.build_duration_features(read_table(spark, data_dir, "rides"))
    path = _model_path(spark)
    is_train = col("started_at") < holdout_start
    predictions.train_duration_model(trips.filter(is_train), path)
    return predictions.predict_durations(trips.filter(~is_train), path)


def ride_completion_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Train and save a ride completion model; return its probabilities for the holdout set."""
    requests = predictions.build_labelled_requests(
        *read_tables(spark, data_dir, "rides", "drivers")
    )
    path = _model_path(spark)
    is_train = col("requested_at") < holdout_start
    predictions.train_completion_model(requests.filter(is_train), path)
    return predictions.predict_completion(requests.filter(~is_train), path)


def demand_forecast(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return one week of forecast and actual hourly requests per service."""
    return planning.forecast_week(read_table(spark, data_dir, "rides"), holdout_start)


def pickup_stand_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five stand locations per service by clustering its pickups."""
    return planning.locate_stands(read_table(spark, data_dir, "rides"))


def suspicious_ride_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fraud score and its contributing signals for every completed ride."""
    return fraud.score_rides(
        *read_tables(spark, data_dir, "rides", "payments", "drivers")
    )


def _model_path(spark: SparkSession) -> str:
    return f"{create_scratch_folder(spark).path}/model"
