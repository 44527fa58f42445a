"""Spatial grid index for proximity joins that handles the poles and the antimeridian."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    when,
)

from rideflow.functions.geo import EARTH_RADIUS_KM, coordinates

# Cell width as a multiple of the search radius. A search covers 1.5 cells per axis on average.
CELL_WIDTH = 4


class GlobeGrid:
    """Grid index on one location (e.g. pickup), using latitude bands with fewer cells poleward.

    Both public methods add the columns named in ``axes``. If two points are within the search
    radius, the cell containing one appears exactly once among the other's reachable cells.
    """

    def __init__(self, place: str, radius_km: float):
        self.axes = self._row, self._column = f"{place}_row", f"{place}_column"
        self._latitude, self._longitude = coordinates(place)
        # Search radius in degrees, padded so that floating-point error cannot exclude a cell.
        self._reach = math.degrees(radius_km / EARTH_RADIUS_KM) * 1.0001
        self._height = CELL_WIDTH * self._reach

    def with_own_cell(self, points: DataFrame) -> DataFrame:
        row = self._row_at(self._latitude)
        num_columns = self._columns_in(row)
        column = pmod(floor(self._longitude / 360 * num_columns), num_columns)
        return points.withColumns({self._row: row, self._column: column})

    def with_reachable_cells(self, points: DataFrame) -> DataFrame:
        """Explode each point into one row per cell that overlaps its search radius."""
        south, north = (
            self._row_at(self._latitude + sign * self._reach) for sign in (-1, 1)
        )
        num_columns = col("_columns")
        longitude_delta = col("_spread")
        west = floor((self._longitude - longitude_delta) / 360 * num_columns)
        east = floor((self._longitude + longitude_delta) / 360 * num_columns)
        capped_column_range = sequence(west, least(east, west + num_columns - 1))
        return (
            points.withColumn("_spread", self._reach_in_longitude())
            .withColumn(self._row, explode(sequence(south, north)))
            .withColumn("_columns", self._columns_in(col(self._row)))
            .withColumn(self._column, explode(capped_column_range))
            .withColumn(self._column, pmod(self._column, num_columns))
            .drop("_columns", "_spread")
        )

    def _row_at(self, latitude: Column) -> Column:
        return floor(latitude / self._height)

    def _columns_in(self, row: Column) -> Column:
        circumference = 360 * cos(radians((row + 0.5) * self._height))
        return greatest(floor(circumference / self._height), lit(1))

    def _reach_in_longitude(self) -> Column:
        sine = math.sin(math.radians(self._reach)) / cos(radians(self._latitude))
        includes_pole = F.abs(self._latitude) + self._reach >= 90
        return when(includes_pole, 180.0).otherwise(degrees(asin(sine)))
