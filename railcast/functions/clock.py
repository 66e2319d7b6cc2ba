"""Date and time functions for timestamps without a time zone (``TIMESTAMP_NTZ``).

Timetables use wall-clock times. ``date_format``, ``date_trunc`` and ``unix_timestamp`` convert through the
session time zone and shift times that fall in a daylight-saving gap, so this module avoids them.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc, when

# Inclusive (first hour, last hour) range of each commute period, Monday to Friday.
MORNING_COMMUTE = (7, 10)
EVENING_COMMUTE = (16, 19)

MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal that preserves the wall-clock time of ``timestamp``."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds, the unit of :func:`epoch_micros`."""
    return duration // timedelta(microseconds=1)


def epoch_micros(time_col: str) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00:00."""
    return expr(
        f"CAST(CAST({time_col} - {_EPOCH} AS DECIMAL(18, 6)) * {MICROS_PER_SECOND} AS BIGINT)"
    )


def from_epoch_micros(micros_col: str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return expr(f"{_EPOCH} + {micros_col} * INTERVAL '0.000001' SECOND")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds from ``start_col`` to ``end_col``, negative if ``end_col`` is earlier."""
    return expr(f"CAST(CAST({end_col} - {start_col} AS DECIMAL(18, 6)) AS DOUBLE)")


def calendar_day(time_col: str) -> Column:
    """Return the date part of ``time_col``."""
    return expr(f"CAST({time_col} AS DATE)")


def date_key(time_col: str) -> Column:
    """Format the date of ``time_col`` as a ``yyyyMMdd`` string."""
    return expr(f"replace(CAST(CAST({time_col} AS DATE) AS STRING), '-', '')")


def week_start(time_col: str) -> Column:
    """Return the Monday on or before ``time_col``."""
    return trunc(calendar_day(time_col), "week")


def day_of_week(time_col: str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return expr(f"dayofweek({time_col}) - 1")


def quarter_hour(time_col: str) -> Column:
    """Return the minute rounded down to 0, 15, 30 or 45."""
    return expr(f"minute({time_col}) - minute({time_col}) % 15")


def is_before_noon(time_col: str) -> Column:
    """Return whether the time is before 12:00."""
    return expr(f"hour({time_col}) < 12")


def is_commute(time_col: str, hours: tuple[int, int]) -> Column:
    """Return whether ``time_col`` falls on a weekday within ``hours``, including the whole last hour."""
    first_hour, last_hour = hours
    return expr(
        f"weekday({time_col}) < 5 AND hour({time_col}) BETWEEN {first_hour} AND {last_hour}"
    )


def daypart(time_col: str) -> Column:
    """Classify a timestamp as ``morning_commute``, ``evening_commute`` or ``other``."""
    return (
        when(is_commute(time_col, MORNING_COMMUTE), "morning_commute")
        .when(is_commute(time_col, EVENING_COMMUTE), "evening_commute")
        .otherwise("other")
    )
