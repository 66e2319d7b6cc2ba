"""Helpers for creating and configuring Spark sessions and running jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_Result = TypeVar("_Result")

MAX_CONCURRENT_JOBS = 4

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Defaults tuned for these jobs. Results do not depend on them.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Hub stations and popular trains cause join skew; AQE splits the skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The live boards never evict old periods, so their unbounded state must be kept off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Timetable pages are small files, and the default would pack only about 30 into each task.
    "spark.sql.files.openCostInBytes": "1m",
    # Capturing the Python call site adds milliseconds to every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat many small plans, and streams clone the session. Both should hit the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "railcast", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(settings or {})})
        .getOrCreate()
    )


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext and SQL configuration, but without the temporary views."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        if spark.conf.isModifiable(key) or key.startswith("spark.railcast."):
            new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], _Result]
) -> list[_Result]:
    """Run independent jobs in a thread pool to use cores that would otherwise be idle between stages."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism. Use around file streams, or Spark starts a task per file to list each batch."""
    return default_settings(
        spark, {_LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)}
    )
