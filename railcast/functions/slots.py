"""Timetable pages are named after their ten-minute *slot*: ``FEED/connections/YYYY-MM-DDTHH-MM.json``."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_replace,
    substring_index,
    translate,
    url_encode,
)

from railcast.functions.clock import timestamp_ntz_literal

SLOT_LENGTH = timedelta(minutes=10)

# The catch-all alternative rewrites any other file name to a string that fails the timestamp cast.
_PAGE_NAME_PATTERN = r"(?s)\A(?:(?!0000)(\d{4}-\d\d-\d\dT\d\d)-(\d\d)\.json|.*)\z"


def page_slot(path_col: str) -> Column:
    """Parse the slot timestamp from a file path; null if the file is not a timetable page."""
    return regexp_replace(
        substring_index(path_col, "/", -1), _PAGE_NAME_PATTERN, "$1:$2"
    ).try_cast("timestamp_ntz")


def page_feed(path_col: str) -> Column:
    """Return the feed name, which is the first directory of a page's path."""
    return substring_index(path_col, "/", 1)


def nth_slot(first_slot: datetime, offset: Column) -> Column:
    """Return the slot that is ``offset`` slots after ``first_slot``."""
    return timestamp_ntz_literal(first_slot) + lit(SLOT_LENGTH) * offset


def page_name(slot_col: str) -> Column:
    """Return the page file name for a slot."""
    return concat(translate(_format_iso_minute(slot_col), ":", "-"), lit(".json"))


def page_path(feed_col: str, file_name_col: str) -> Column:
    """Build a page's landing-zone path from its feed and file name."""
    return expr(f"concat({feed_col}, '/connections/', {file_name_col})")


def request_key(slot_col: str) -> Column:
    """Return the URL-encoded slot that a feed expects in a page request."""
    return url_encode(_format_iso_minute(slot_col))


def _format_iso_minute(slot_col: str) -> Column:
    return expr(f"replace(left(CAST({slot_col} AS STRING), 16), ' ', 'T')")
