"""Strict parsers for strings in landing-zone files. Each returns null unless the entire input is valid."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    regexp_extract,
    size,
    transform,
    when,
)

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-]\d\d:\d\d)?\z"
)
_NUMBER_PATTERN = r"\A(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_text"


def parse_time(text_col: str) -> Column:
    """Parse an ISO 8601 timestamp as wall-clock time. Any time zone suffix is dropped, not applied."""
    return regexp_extract(text_col, _TIMESTAMP_PATTERN, 1).try_cast("timestamp_ntz")


def parse_number(text_col: str) -> Column:
    """Parse a JSON number. A plain cast would also accept ``NaN``, ``1d`` and surrounding whitespace."""
    return regexp_extract(text_col, _NUMBER_PATTERN, 1).try_cast("double")


def parse_json_object(text_col: str, fields: str) -> Column:
    """Parse ``text_col`` into a struct of ``fields`` if it contains exactly one complete JSON object.

    On its own, ``from_json`` returns partial results for a truncated object and ignores trailing content.
    To reject both, the input is parsed as the first element of an array whose only other element is a sentinel.
    """
    json_array = concat(lit("["), text_col, lit(f', {{"{_SENTINEL_FIELD}": true}}]'))
    parsed = from_json(
        json_array,
        f"array<struct<{fields}, {_SENTINEL_FIELD}: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    # Bind the parsed array to a lambda variable so that its three references share a single parse.
    validated = transform(
        array(parsed),
        lambda items: when((size(items) == 2) & items[1][_SENTINEL_FIELD], items[0]),
    )
    return validated[0]
