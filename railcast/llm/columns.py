"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    transform,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Single spaces are already normalized; skipping them saves one replacement per word.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(col(text_col), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space, including leading and trailing runs."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside higher-order array functions.
    """
    return transform(array(value), lambda x: body(x))[0]


def array_sum(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
