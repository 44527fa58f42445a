"""Coordinates, grid cells and distances.

Locations are identified by column prefix: ``pickup`` refers to the columns ``pickup_latitude`` and
``pickup_longitude``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    concat,
    cos,
    floor,
    greatest,
    hypot,
    least,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0
ZONES_PER_DEGREE = 100


def coordinates(location: str) -> tuple[Column, Column]:
    return col(f"{location}_latitude"), col(f"{location}_longitude")


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are non-null and in range. Never returns null."""
    return coalesce((F.abs(latitude) <= 90) & (F.abs(longitude) <= 180), lit(False))


def has_valid_coordinates(location: str) -> Column:
    return is_valid_coordinate(*coordinates(location))


def is_null_island(location: str) -> Column:
    """Check whether the location is (0, 0), which a phone reports when it has no GPS fix."""
    latitude, longitude = coordinates(location)
    return latitude.eqNullSafe(0) & longitude.eqNullSafe(0)


def grid_cell(
    location: str, cells_per_degree: int = ZONES_PER_DEGREE
) -> tuple[Column, Column]:
    """Return the location's grid row and column at the given resolution."""
    latitude, longitude = coordinates(location)
    return floor(latitude * cells_per_degree), floor(longitude * cells_per_degree)


def zone(location: str) -> Column:
    """Return the 'row:column' ID of the location's zone, a grid cell about 1 km wide."""
    row, column = grid_cell(location)
    return concat(row, lit(":"), column)


def distance_km(origin: str, destination: str) -> Column:
    """Return the great-circle (haversine) distance, or null if any coordinate is null."""
    from_latitude, from_longitude = coordinates(origin)
    to_latitude, to_longitude = coordinates(destination)
    cos_lat_product = cos(radians(from_latitude)) * cos(radians(to_latitude))
    lat_haversine = _haversine(to_latitude - from_latitude)
    lon_haversine = _haversine(to_longitude - from_longitude)
    half_angle = asin(sqrt(lat_haversine + cos_lat_product * lon_haversine))
    # For antipodal points, floating-point error can push the sum above 1, making asin return NaN.
    return nanvl(half_angle, lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def unit_vector_columns(location: str) -> dict[str, Column]:
    """Return the location's Earth-centred unit vector columns, for ``is_within_distance``."""
    latitude, longitude = map(radians, coordinates(location))
    return {
        f"{location}_x": cos(latitude) * cos(longitude),
        f"{location}_y": cos(latitude) * sin(longitude),
        f"{location}_z": sin(latitude),
    }


def is_within_distance(origin: str, destination: str, max_distance_km: float) -> Column:
    """Check whether two locations are within the given great-circle distance.

    Uses their precomputed ``unit_vector_columns`` to avoid per-row trigonometry.
    """
    max_chord = 2 * math.sin(min(max_distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    dx, dy, dz = (
        col(f"{origin}_{axis}") - col(f"{destination}_{axis}") for axis in "xyz"
    )
    return dx * dx + dy * dy + dz * dz <= max_chord**2


def box_radius_km(south_west: str, north_east: str) -> Column:
    """Return an upper bound on the distance from a bounding box's centre to any point in it."""
    (south, west), (north, east) = coordinates(south_west), coordinates(north_east)
    widest_latitude = greatest(south, least(north, lit(0)))
    width = (east - west) * cos(radians(widest_latitude))
    return radians(hypot(north - south, width) / 2) * EARTH_RADIUS_KM


def _haversine(degrees: Column) -> Column:
    return F.pow(sin(radians(degrees) / 2), 2)
