"""Discovery of built-in jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from railcast.plans import analytics, features, learning, loading, streams

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return this package's public functions whose first parameters are ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (loading, features, learning, analytics, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
