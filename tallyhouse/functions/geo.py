"""Geospatial column expressions. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Check that a coordinate is in range and not (0, 0), which geocoders return on failure."""
    lat, lng = as_column(lat), as_column(lng)
    return lat.between(-90, 90) & lng.between(-180, 180) & ((lat != 0) | (lng != 0))


def great_circle_km(
    lat1: ColumnOrName, lng1: ColumnOrName, lat2: ColumnOrName, lng2: ColumnOrName
) -> Column:
    """Return the haversine distance in km, or null if any coordinate is null."""
    lat1, lng1, lat2, lng2 = map(F.radians, (lat1, lng1, lat2, lng2))
    lat_term = F.sin((lat2 - lat1) / 2) ** 2
    lng_term = F.sin((lng2 - lng1) / 2) ** 2 * F.cos(lat1) * F.cos(lat2)
    haversine = lat_term + lng_term
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(haversine), F.sqrt(F.abs(1 - haversine)))
    )
