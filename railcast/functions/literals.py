"""Literals that are too large to build element by element."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal. It is sent to the JVM as a single JSON string, which the optimizer parses once."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
