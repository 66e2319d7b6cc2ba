"""Geospatial column expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371


def coordinate_text(coordinate_col: str) -> Column:
    """Format a coordinate as its shortest decimal string, without a trailing ``.0``."""
    return expr(f"regexp_replace(CAST({coordinate_col} AS STRING), '[.]0$', '')")


def great_circle_km(
    from_longitude: str, from_latitude: str, to_longitude: str, to_latitude: str
) -> Column:
    """Return the great-circle distance between two points in kilometres, using the haversine formula."""
    lat_term = f"pow(sin(radians({to_latitude} - {from_latitude}) / 2), 2)"
    lon_term = f"pow(sin(radians({to_longitude} - {from_longitude}) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({from_latitude})) * cos(radians({to_latitude})) * {lon_term}"
    return expr(
        f"2 * {EARTH_RADIUS_KM} * asin(sqrt(greatest(0, least(1, {haversine}))))"
    )
