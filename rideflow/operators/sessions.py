"""Gap-based sessionization of time spans."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rideflow.functions.times import interval, time_slot


def merge_spans(
    spans: DataFrame, key: str, start_col: str, end_col: str, gap: timedelta
) -> DataFrame:
    """Merge each key's spans that are at most ``gap`` apart, summing all other columns.

    Sessions are spans too, so stored sessions can be merged incrementally with new rows. Spans
    that start in the same ``gap``-sized time slot always share a session and are pre-aggregated
    before the shuffle. The window therefore processes one row per slot, even for a hot key.
    """
    measure_cols = [
        column for column in spans.columns if column not in (key, start_col, end_col)
    ]
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(column).alias(column) for column in measure_cols),
    ]
    window = Window.partitionBy(key).orderBy(start_col)
    session_expiry = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval(gap)
    return (
        spans.groupBy(key, time_slot(start_col, gap))
        .agg(*agg_exprs)
        .withColumn(
            "_opens_session", when(col(start_col) <= session_expiry, 0).otherwise(1)
        )
        .withColumn("_session", F.sum("_opens_session").over(window))
        .groupBy(key, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
