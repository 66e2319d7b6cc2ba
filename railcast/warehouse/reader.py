"""Serverless, read-only access to a warehouse from another session or process, such as a dashboard."""

from pyspark.sql import DataFrame, SparkSession

from railcast.warehouse.catalog import Warehouse


class WarehouseReader:
    """Registers the published tables and views of the warehouse at ``location`` in a Spark session.

    Each call to ``sql`` first picks up any writes completed since the last refresh. The reader never writes.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._warehouse = Warehouse(spark, location)
        self._seen: tuple | None = None
        self.refresh()

    def names(self) -> list[str]:
        """Return the names of the published tables and views."""
        return list(self._warehouse.published())

    def sql(self, query: str, **parameters) -> DataFrame:
        """Run a SQL query, binding ``parameters`` to its ``:name`` markers."""
        self.refresh()
        return self.spark.sql(query, parameters)

    def refresh(self) -> None:
        """Recreate the session's views if tables or definitions have changed, except during a full load."""
        definitions = self._warehouse.published()
        state = (
            definitions,
            [table.version() for table in self._warehouse.tables().values()],
        )
        if state != self._seen and not (
            self._seen and self._warehouse.full_loads.is_interrupted()
        ):
            self._warehouse.define_views(definitions)
            self._seen = state
