"""Named views for SQL users. Views are queries over stored tables and are never materialized."""

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CONNECTION_EVENTS_VIEW = "connection_events"
DELAY_FEATURES_VIEW = "delay_features"

# Source location of each view, per session, so that a warehouse can recreate its own views when it changes.
_view_sources: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


def publish_view(name: str, df: DataFrame, source: str) -> None:
    """Create or replace the temporary view ``name`` over the tables at ``source``."""
    df.createOrReplaceTempView(name)
    _view_sources.setdefault(df.sparkSession, {})[name] = source


def list_views(spark: SparkSession, source: str) -> list[str]:
    """Return the names of the session's views that read the tables at ``source``."""
    return [
        name
        for name, location in _view_sources.get(spark, {}).copy().items()
        if location == source
    ]


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """Refresh and read a view, picking up files added to its tables since it was published."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
