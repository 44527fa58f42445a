"""Lookups on driver, rider, vehicle and service registration logs, where ids are not unique."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from rideflow.operators.asof import join_as_of
from rideflow.operators.ranking import greatest_per_key


def get_latest_registrations(
    registrations: DataFrame, key: str, *columns: str, **aggregates: Column
) -> DataFrame:
    """Return the latest ``columns`` per key, plus ``aggregates`` over all of its registrations."""
    order_by = ("effective_at", "event_id")
    return greatest_per_key(
        registrations.select(key, *order_by, *columns), [key], order_by, **aggregates
    ).drop(*order_by)


def as_registered(
    df: DataFrame,
    registrations: DataFrame,
    key: str,
    time_col: str,
    **attributes: Column,
) -> DataFrame:
    """Add attributes from the registration in effect for each row's key as of ``time_col``."""
    return join_as_of(
        df, registrations, key, time_col, "effective_at", attributes, tie="event_id"
    )
