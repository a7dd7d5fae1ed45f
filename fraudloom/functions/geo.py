"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3959.0


def haversine_miles(
    from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column
) -> Column:
    """Return the great-circle distance between two points in degrees. Null if any coordinate is null; never NaN."""
    sin_half_dlat = F.sin(F.radians(to_lat - from_lat) / 2)
    sin_half_dlon = F.sin(F.radians(to_lon - from_lon) / 2)
    hav = F.pow(sin_half_dlat, 2) + F.cos(F.radians(from_lat)) * F.cos(
        F.radians(to_lat)
    ) * F.pow(sin_half_dlon, 2)
    # Rounding can push the value just outside [0, 1]: at antipodes, and for latitudes beyond the poles.
    clamped = F.least(F.greatest(hav, F.lit(0.0)), F.lit(1.0))
    has_coordinates = (from_lat + from_lon + to_lat + to_lon).isNotNull()
    return F.when(has_coordinates, 2 * EARTH_RADIUS_MILES * F.asin(F.sqrt(clamped)))
