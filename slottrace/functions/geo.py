"""Coordinate validation and distance calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Placeholder coordinates that the portal shows for centers with no location set.
DEFAULT_LATITUDE, DEFAULT_LONGITUDE = 54.0, -2.5


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are numbers within their valid range. Never returns null."""
    return F.coalesce(
        latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False)
    )


def is_default_position(latitude: Column, longitude: Column) -> Column:
    """Check whether the coordinates match the portal's placeholder."""
    return (latitude == DEFAULT_LATITUDE) & (longitude == DEFAULT_LONGITUDE)


def distance_km(start: tuple[Column, Column], end: tuple[Column, Column]) -> Column:
    """Compute the great-circle distance between two (latitude, longitude) pairs in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(start[0])) * F.cos(F.radians(end[0]))
    half_chord_sq = haversine(end[0] - start[0]) + cos_lat_product * haversine(
        end[1] - start[1]
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half_chord_sq, F.lit(1.0))))
