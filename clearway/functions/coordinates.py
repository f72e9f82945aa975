"""Geospatial expressions on latitude and longitude in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    bround,
    col,
    cos,
    greatest,
    least,
    lit,
    radians,
    rint,
    sin,
    sqrt,
    struct,
    tan,
    when,
)

from clearway.functions.values import is_missing

EARTH_RADIUS_MILES = 3958.8


def is_valid_coordinate(lat: Column, lng: Column) -> Column:
    """Check whether both coordinates are in range; never true for null or NaN."""
    return lat.between(-90, 90) & lng.between(-180, 180)


def round_degrees(degrees: Column, decimals: int, half_even: bool = False) -> Column:
    """Round a coordinate by its decimal representation, with ties away from zero by default.

    For example, 1.005 rounds to 1.01 although its binary value is slightly below 1.005. Spark's
    rounding functions do this through a slow string conversion, so they are only used near ties.
    """
    scaled = degrees * 10**decimals
    nearest = rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(degrees) <= 360)
    decimal_rounded = (bround if half_even else F.round)(degrees, decimals)
    # Adding zero normalizes -0.0 to 0.0.
    return when(use_fast_path, nearest / 10**decimals + 0.0).otherwise(decimal_rounded)


def grid_index(degrees: Column, decimals: int) -> Column:
    """Quantize a coordinate to an integer index in units of ``10**-decimals`` degrees."""
    return rint(round_degrees(degrees, decimals) * 10**decimals).cast("int")


def haversine_miles(
    lat: Column, lng: Column, other_lat: Column, other_lng: Column
) -> Column:
    """Return the haversine distance in miles, which is numerically stable for nearby points."""

    def haversine(degrees: Column) -> Column:
        return F.pow(sin(radians(degrees) / 2), 2)

    lng_term = cos(radians(lat)) * cos(radians(other_lat)) * haversine(lng - other_lng)
    return 2 * EARTH_RADIUS_MILES * asin(sqrt(haversine(lat - other_lat) + lng_term))


def map_tile(lat: Column, lng: Column, zoom: int) -> tuple[Column, Column]:
    """Return a point's Web Mercator tile (x, y), clamping polar points to the edge tiles."""
    x_fraction = (lng + 180) / 360
    y_fraction = (1 - asinh(tan(radians(lat))) / math.pi) / 2

    def to_tile_index(fraction: Column) -> Column:
        clamped = least(greatest(fraction * 2**zoom, lit(0)), lit(2**zoom - 1))
        return clamped.cast("int")

    return to_tile_index(x_fraction), to_tile_index(y_fraction)


def is_in_bounding_box(lat: Column, lng: Column, bbox: Column) -> Column:
    """Check whether a point is in a bounding box (inclusive); null if a coordinate is missing.

    ``bbox`` is a struct with the fields lat_lo, lat_hi, lng_lo and lng_hi.
    """
    is_inside = lat.between(bbox["lat_lo"], bbox["lat_hi"]) & lng.between(
        bbox["lng_lo"], bbox["lng_hi"]
    )
    return when(~is_missing(lat) & ~is_missing(lng), is_inside)


def starts_in_city_box() -> Column:
    """Apply ``is_in_bounding_box`` to an accident or report joined with its city profile."""
    bbox = struct("lat_lo", "lat_hi", "lng_lo", "lng_hi")
    return is_in_bounding_box(col("start_lat"), col("start_lng"), bbox)
