"""Coordinate and distance functions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

from contrail.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
MAX_DISTANCE_KM = math.pi * EARTH_RADIUS_KM


def is_valid_position(
    longitude: ColumnOrName = "longitude", latitude: ColumnOrName = "latitude"
) -> Column:
    """Return true if both coordinates are in range; false for NaN and null for null input."""
    return as_column(longitude).between(-180, 180) & as_column(latitude).between(
        -90, 90
    )


def wrap_degrees(angle: Column) -> Column:
    """Wrap an angle to [-180, 180). The input must be within 360 degrees of that range."""
    return (
        when(angle >= 180, angle - 360).when(angle < -180, angle + 360).otherwise(angle)
    )


def distance_km(
    from_longitude: ColumnOrName,
    from_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
    to_latitude: ColumnOrName,
) -> Column:
    """Compute the great-circle distance between two positions using the haversine formula."""
    sin_half_dlat = sin(radians(as_column(to_latitude) - as_column(from_latitude)) / 2)
    sin_half_dlon = sin(
        radians(as_column(to_longitude) - as_column(from_longitude)) / 2
    )
    cos_lat_product = cos(radians(from_latitude)) * cos(radians(to_latitude))
    half_chord = sqrt(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def cartesian_km(
    longitude: ColumnOrName = "longitude", latitude: ColumnOrName = "latitude"
) -> list[Column]:
    """Convert a position to Earth-centered Cartesian coordinates (x, y, z) in kilometers.

    Grids built on these axes need no special handling at the poles or the antimeridian.
    """
    axis_distance_km = EARTH_RADIUS_KM * cos(radians(latitude))
    return [
        axis_distance_km * cos(radians(longitude)),
        axis_distance_km * sin(radians(longitude)),
        EARTH_RADIUS_KM * sin(radians(latitude)),
    ]
