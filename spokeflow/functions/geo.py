"""Geospatial expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0


def haversine_metres(lat_a: str, lng_a: str, lat_b: str, lng_b: str) -> Column:
    """Return the haversine distance in metres. Arguments name coordinate columns in degrees."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lng_b} - {lng_a}) / 2), 2)"
    )
    return F.expr(f"asin(sqrt(least(1D, {haversine})))") * (2 * EARTH_RADIUS_METRES)


def unit_vector(lat: str, lng: str) -> Column:
    """Convert coordinates to a 3D unit vector, preserving great-circle distance ordering."""
    return F.expr(
        f"array(cos(radians({lat})) * cos(radians({lng})),"
        f" cos(radians({lat})) * sin(radians({lng})), sin(radians({lat})))"
    )
