"""Delay classification. All delays are in seconds."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit

LATE_AFTER_SECONDS = 300

# Class labels, ordered from on time to late.
DELAY_CLASSES = ("no_delay", "max_5min_delay", "more_than_5min_delay")


def is_late(delay_col: str, late_threshold: float = LATE_AFTER_SECONDS) -> Column:
    """Return whether the delay exceeds the threshold."""
    return expr(f"{delay_col} > {late_threshold}")


def delay_class_index(
    delay_col: str, late_threshold: float = LATE_AFTER_SECONDS
) -> Column:
    """Return the delay's index in ``DELAY_CLASSES``. Only a delay of 0 is on time; early departures are not."""
    return expr(
        f"CASE WHEN {delay_col} > {late_threshold} THEN 2 WHEN {delay_col} != 0 THEN 1 ELSE 0 END"
    )


def delay_class_name(index: Column) -> Column:
    """Return the label at ``index`` in ``DELAY_CLASSES``."""
    return get(lit(list(DELAY_CLASSES)), index)


def delay_category(
    delay_col: str, late_threshold: float = LATE_AFTER_SECONDS
) -> Column:
    """Return the class label for a delay."""
    return delay_class_name(delay_class_index(delay_col, late_threshold))
