"""A Parquet dataset: snapshots of three tables, plus an archive of the raw files that landed after them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from railcast import schemas
from railcast.storage.files import Folder
from railcast.storage.table import MissingTableError

TABLE_SCHEMAS = {
    "rail_connections": schemas.SEQUENCED_CONNECTION_SCHEMA,
    "rail_stations": schemas.STATION_SCHEMA,
    "crowding_reports": schemas.REPORT_SCHEMA,
    "timetable_pages": schemas.PAGE_SCHEMA,
    "station_documents": schemas.STATION_DOCUMENT_SCHEMA,
    "feedback_lines": schemas.LOG_LINE_SCHEMA,
    "refetched_pages": schemas.PAGE_SCHEMA,
    "refetched_lines": schemas.LOG_LINE_SCHEMA,
}


class Dataset:
    """Read-only access to the ``NAME.parquet`` tables in ``folder``, using their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = Folder(spark, folder)

    def table(self, name: str) -> DataFrame:
        """Read a table listed in ``TABLE_SCHEMAS``."""
        if not self._folder.exists(f"{name}.parquet"):
            raise MissingTableError(
                f"The table {name} does not exist in {self._folder.path}"
            )
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self._folder.path}/{name}.parquet"
        )

    @cached_property
    def connections(self) -> DataFrame:
        """Stored connections, with their load order in ``load_seq``."""
        return self.table("rail_connections")

    @cached_property
    def stations(self) -> DataFrame:
        """The stored station list."""
        return self.table("rail_stations")

    @cached_property
    def reports(self) -> DataFrame:
        """Stored crowding reports."""
        return self.table("crowding_reports")

    @cached_property
    def pages(self) -> DataFrame:
        """Archived timetable files, one per row."""
        return self.table("timetable_pages")

    @cached_property
    def station_documents(self) -> DataFrame:
        """Archived station files, one per row."""
        return self.table("station_documents")

    @cached_property
    def log_lines(self) -> DataFrame:
        """The archived feedback log, one line per row."""
        return self.table("feedback_lines")
