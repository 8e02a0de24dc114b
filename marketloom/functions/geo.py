"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, cos, radians, sin, sqrt

# The mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0088


def haversine_km(
    lat_a: str, lng_a: str, lat_b: str, lng_b: str, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Return the great-circle distance between two points in degrees; null if any input is null."""
    sin_half_dlat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_half_dlng = sin(radians(col(lng_b) - col(lng_a)) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlng**2
    )
    # Floating-point error can push the haversine slightly outside [0, 1], hence the abs calls.
    return 2 * radius_km * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
