"""A temporary workspace that mirrors the production layout, for running one job against a dataset."""

from pyspark.sql import DataFrame, SparkSession

from railcast.sources import archive
from railcast.sources.dataset import Dataset
from railcast.sources.landing import Landing
from railcast.storage.scratch import create_scratch_folder
from railcast.storage.table import Table
from railcast.warehouse.catalog import Warehouse


class Workspace:
    """An empty landing zone in shared scratch storage, a warehouse, and an output location.

    The warehouse and results are written to ``output_dir``, overwriting those of any previous run. If it is not
    set, they also go to scratch storage and last only for the lifetime of the application.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self._scratch = create_scratch_folder(spark, "workspace")
        self._output = output_dir or self._scratch
        self.warehouse = Warehouse(spark, self.path("warehouse"))
        self.landing = self._new_landing("landing")

    def path(self, name: str) -> str:
        """Return the output path for a result or model."""
        return f"{self._output}/{name}"

    def scratch(self, name: str) -> str:
        """Return a path for this run's temporary data, such as a stream's input and checkpoint."""
        return f"{self._scratch}/{name}"

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a result table to append to, truncating it if it already exists."""
        table = Table(self.spark, self.path(name), partition_by)
        if table.exists():
            table.replace(table.read().limit(0))
        return table

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a result table with ``df`` and read it back."""
        table = Table(self.spark, self.path(name))
        table.replace(df)
        return table.read()

    def land_pages(self) -> None:
        """Restore the archived timetable pages to the landing zone."""
        archive.restore_pages(self.data.pages, self.landing)

    def land_stations(self) -> None:
        """Restore the archived station lists to the landing zone."""
        archive.restore_station_documents(self.data.station_documents, self.landing)

    def land_reports(self) -> None:
        """Restore the archived feedback log to the landing zone."""
        archive.restore_log_lines(self.data.log_lines, self.landing)

    def land_numbered_reports(self) -> None:
        """Restore the archived feedback log to the landing zone, preserving line numbers."""
        archive.restore_numbered_lines(self.data.log_lines, self.landing)

    def land_refetch(self) -> Landing:
        """Restore the refetched pages and numbered log lines to a separate landing zone and return it."""
        refetch_landing = self._new_landing("refetched")
        archive.restore_pages(self.data.table("refetched_pages"), refetch_landing)
        archive.restore_numbered_lines(
            self.data.table("refetched_lines"), refetch_landing
        )
        return refetch_landing

    def copy_connections(self) -> None:
        """Seed the warehouse's connection table from the dataset."""
        self.warehouse.import_connections(self.data.connections)

    def copy_stations(self) -> None:
        """Seed the warehouse's station table from the dataset."""
        self.warehouse.station.replace(self.data.stations)

    def copy_reports(self) -> None:
        """Seed the warehouse's report table from the dataset."""
        self.warehouse.import_reports(self.data.reports)

    def _new_landing(self, name: str) -> Landing:
        landing = Landing(self.spark, self.scratch(name))
        landing.folder.create()
        return landing
