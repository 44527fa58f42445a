"""Query registry. Each query takes a session and a dataset directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rideflow.analytics import queries as analytics
from rideflow.models import queries as models
from rideflow.plans import queries as plans
from rideflow.quality import queries as quality
from rideflow.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, in definition order."""
    return {
        name: function
        for module in (plans, streaming, quality, analytics, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
