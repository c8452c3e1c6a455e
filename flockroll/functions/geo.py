"""Map projection and great-circle distance expressions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    ln,
    radians,
    sin,
    sqrt,
    tan,
)

from flockroll.functions.values import ColumnOrName, column

EARTH_RADIUS_M = 6_371_000

# Web Mercator bounds: the map is 256 pixels square at zoom 0 and is clipped at this latitude.
WORLD_PIXELS = 256
MAX_LATITUDE = 85.0511287798


def has_valid_coordinates() -> Column:
    """Check that latitude and longitude are in range and nonzero. Zero is a geocoder placeholder value."""
    latitude = col("latitude")
    longitude = col("longitude")
    return (
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & (latitude != 0)
        & (longitude != 0)
    )


def pixel_x(longitude: ColumnOrName, zoom: int = 0) -> Column:
    """Project a longitude to Web Mercator pixels from the map's west edge."""
    return (column(longitude) + 180) / 360 * float(WORLD_PIXELS << zoom)


def pixel_y(latitude: ColumnOrName, zoom: int = 0) -> Column:
    """Project a latitude to Web Mercator pixels from the map's north edge, clamping polar latitudes."""
    phi = radians(greatest(lit(-MAX_LATITUDE), least(lit(MAX_LATITUDE), latitude)))
    return (0.5 - ln(tan(math.pi / 4 + phi / 2)) / (2 * math.pi)) * float(
        WORLD_PIXELS << zoom
    )


def to_cartesian(latitude: ColumnOrName, longitude: ColumnOrName) -> list[Column]:
    """Convert to Earth-centred Cartesian coordinates in metres, avoiding antimeridian and polar edge cases."""
    phi = radians(latitude)
    lam = radians(longitude)
    return [
        axis * EARTH_RADIUS_M
        for axis in (cos(phi) * cos(lam), cos(phi) * sin(lam), sin(phi))
    ]


def haversine_m(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance in metres."""
    sin_half_dlat = sin(radians(column(lat_b) - column(lat_a)) / 2)
    sin_half_dlon = sin(radians(column(lon_b) - column(lon_a)) / 2)
    half_chord_squared = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(half_chord_squared, lit(1.0))))


def chord_to_arc_m(chord_m: ColumnOrName) -> Column:
    """Convert a chord length to the corresponding great-circle distance in metres."""
    return (
        2
        * EARTH_RADIUS_M
        * asin(least(column(chord_m) / (2 * EARTH_RADIUS_M), lit(1.0)))
    )


def millimetres(distance_m: ColumnOrName) -> Column:
    """Convert metres to the nearest whole millimetre, so floating-point error does not affect rankings."""
    return floor(column(distance_m) * 1000 + 0.5)
