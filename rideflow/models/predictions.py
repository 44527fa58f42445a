"""Predict trip duration and whether a request will end in a completed trip."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    exp,
    explode,
    greatest,
    hour,
    isnull,
    lit,
    log,
    log1p,
)

from rideflow.analytics.registrations import as_registered
from rideflow.functions.numbers import clamp, indicator, zero_if_null
from rideflow.functions.ride_terms import (
    MAX_TRIP_DURATION,
    has_route,
    is_completed,
    is_valid_trip,
    route_km,
)
from rideflow.functions.times import NIGHT_HOURS, is_weekend, seconds_between
from rideflow.sources.scratch import cached

# Categorical features are hashed, so unseen services need no refit and no ids are collected.
_CATEGORY_HASH_BUCKETS = 512

_TYPICAL_TRIP_SECONDS = 1200
_TYPICAL_RATING = 4.5


def build_duration_features(rides: DataFrame) -> DataFrame:
    """Return trips with a known route, their ``actual_seconds`` and features available at pickup."""
    trips = rides.filter(is_valid_trip() & has_route()).select(
        "ride_id",
        "service_id",
        "started_at",
        seconds_between("started_at", "completed_at").alias("actual_seconds"),
        log1p(route_km()).alias("log_km"),
    )
    return _with_features(
        trips,
        "started_at",
        length=zero_if_null("log_km"),
        length_squared=zero_if_null("log_km") ** 2,
        no_length=indicator(isnull("log_km")),
    )


def train_duration_model(trips: DataFrame, path: str) -> None:
    """Fit a linear regression on log duration and save it to ``path``, which must not exist yet.

    The log makes traffic effects multiplicative and limits the influence of outliers. The normal
    equation solver needs one pass over the trips.
    """
    label = log(greatest("actual_seconds", lit(1))).alias("label")
    examples = _with_placeholder_examples(
        trips.select("features", label), [math.log(_TYPICAL_TRIP_SECONDS)]
    )
    with cached(examples):
        LinearRegression(solver="normal", regParam=0.001).fit(examples).save(path)


def predict_durations(trips: DataFrame, path: str) -> DataFrame:
    seconds = clamp(exp("prediction"), 1, MAX_TRIP_DURATION.total_seconds())
    scored = LinearRegressionModel.load(path).transform(trips)
    return scored.select(
        "ride_id", "actual_seconds", seconds.alias("predicted_seconds")
    )


def build_labelled_requests(rides: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return requests with a ``completed`` label and features available at request time."""
    requests = rides.dropna(subset="requested_at").select(
        "ride_id",
        "service_id",
        "driver_id",
        "requested_at",
        is_completed().alias("completed"),
        route_km().alias("km"),
    )
    return _with_features(
        as_registered(
            requests, drivers, "driver_id", "requested_at", rating=col("rating")
        ),
        "requested_at",
        length=zero_if_null("km"),
        no_length=indicator(isnull("km")),
        rating_edge=clamp(zero_if_null(col("rating") - _TYPICAL_RATING), -5, 5),
        no_rating=indicator(isnull("rating")),
    )


def train_completion_model(requests: DataFrame, path: str) -> None:
    """Fit a logistic regression and save it to ``path``, which must not exist yet."""
    label = col("completed").cast("double").alias("label")
    examples = _with_placeholder_examples(
        requests.select("features", label), [0.0, 1.0]
    )
    LogisticRegression(regParam=0.02, tol=1e-4).fit(examples).save(path)


def predict_completion(requests: DataFrame, path: str) -> DataFrame:
    scored = LogisticRegressionModel.load(path).transform(requests)
    probability = vector_to_array(scored["probability"])[1]
    return scored.select("ride_id", "completed", probability.alias("probability"))


def _with_features(
    df: DataFrame, time_col: str, **numeric_features: Column
) -> DataFrame:
    """Add a ``features`` vector of the numeric features and hashed service, hour and day type."""
    categorical_features = {
        "service": col("service_id"),
        "hour": hour(time_col).cast("string"),
        # Individual night hours have too few rides to learn from, so they also share a category.
        "is_night": hour(time_col).isin(*NIGHT_HOURS),
        "is_weekend": is_weekend(time_col),
    }
    hasher = FeatureHasher(
        numFeatures=_CATEGORY_HASH_BUCKETS,
        inputCols=[*categorical_features],
        outputCol="slots",
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "slots"], outputCol="features"
    )
    hashed = hasher.transform(df.withColumns(numeric_features | categorical_features))
    return assembler.transform(hashed).select(*df.columns, "features")


def _with_placeholder_examples(
    examples: DataFrame, labels: Sequence[float]
) -> DataFrame:
    """Add one zero-vector example per label, so that a model can be fitted even on empty input."""
    num_features = examples.schema["features"].metadata["ml_attr"]["num_attrs"]
    placeholders = examples.sparkSession.range(1, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), num_features)),
        explode(lit(list(labels))),
    )
    return examples.union(placeholders)
