"""Helpers for sets of dates. Their size is bounded by the calendar, so they are safe to collect."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

# A date in Spark's string format. Rows with a null date are grouped under None.
Day = str | None


def distinct_days(df: DataFrame, date: Column) -> set[Day]:
    days = df.select(date.alias("day")).distinct()
    return {day for (day,) in days.select(col("day").cast("string")).collect()}


def is_on_days(date_col: str, days: Iterable[Day]) -> Column:
    """Return a predicate that is true when a date column equals one of ``days``.

    Uses equalities for predicate pushdown: when the column is the date of a timestamp, Spark
    rewrites each one as a time range that Parquet can use to skip data. It does not do that for
    ``isin``.
    """
    predicates = [
        f"{date_col} IS NULL" if day is None else f"{date_col} = DATE '{day}'"
        for day in days
    ]
    return expr(" OR ".join(predicates) or "false")


def overlaps_days(start_col: str, end_col: str, days: Iterable[str]) -> Column:
    """Return a predicate that is true when a timestamp interval overlaps one of ``days``."""
    predicates = [
        f"date({start_col}) <= DATE '{day}' AND date({end_col}) >= DATE '{day}'"
        for day in days
    ]
    return expr(" OR ".join(predicates) or "false")
