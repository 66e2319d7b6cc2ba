"""String normalization for identifiers and names."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, ltrim, replace, translate


def strip_prefix(text_col: str, prefix: str) -> Column:
    """Remove every occurrence of a URI prefix. IDs contain slashes, so taking the last path segment would not work."""
    return replace(text_col, lit(prefix))


def trim_leading_zeros(text: Column) -> Column:
    """Strip leading zeros. Apps zero-pad the stop in a connection ID, but the timetable does not."""
    return ltrim(text, lit("0"))


def station_name(name_col: str) -> Column:
    """Normalize a station name by replacing each apostrophe with a space."""
    return translate(name_col, "'", " ")


def country_code(uri_col: str, prefix: str) -> Column:
    """Extract the country code from a country URI."""
    return translate(strip_prefix(uri_col, prefix), "/", "")


def train_type(route_col: str) -> Column:
    """Extract the uppercase letters of a route code, e.g. ``XP`` from ``XP130``. Empty if there are none."""
    return expr(f"regexp_replace({route_col}, '[^A-Z]', '')")
