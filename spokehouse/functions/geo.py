"""Coordinate and distance helpers for a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, nanvl, pi, radians, sin, sqrt

from spokehouse.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000.0


def has_coordinates(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return true if both coordinates are non-null and not (0, 0), the sentinel for unknown."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & ((latitude != 0) | (longitude != 0))
    )


def has_valid_coordinates(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return true if the coordinates are present and within the valid range. Never null."""
    in_range = as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )
    return has_coordinates(latitude, longitude) & in_range


def distance_m(
    from_latitude: ColumnOrName,
    from_longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
) -> Column:
    """Return the great-circle distance in metres, using the haversine formula."""
    sin_half_dlat = sin(radians(as_column(to_latitude) - as_column(from_latitude)) / 2)
    sin_half_dlon = sin(
        radians(as_column(to_longitude) - as_column(from_longitude)) / 2
    )
    cos_lat_product = cos(radians(from_latitude)) * cos(radians(to_latitude))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    # For antipodal points, floating-point error can push the asin argument just above 1.
    return 2 * EARTH_RADIUS_M * nanvl(asin(sqrt(haversine)), pi() / 2)


def to_cartesian(latitude: ColumnOrName, longitude: ColumnOrName) -> dict[str, Column]:
    """Convert coordinates to Earth-centred x, y and z in metres.

    Euclidean distances between these points sort in the same order as great-circle distances and
    never exceed them. The poles and the antimeridian need no special handling.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    axis_distance = EARTH_RADIUS_M * cos(lat_rad)
    return {
        "x": axis_distance * cos(lon_rad),
        "y": axis_distance * sin(lon_rad),
        "z": EARTH_RADIUS_M * sin(lat_rad),
    }


def chord_length_m(arc_length_m: float) -> float:
    """Convert a great-circle distance to the corresponding chord length, in metres."""
    return (
        2 * EARTH_RADIUS_M * math.sin(min(arc_length_m / EARTH_RADIUS_M, math.pi) / 2)
    )
