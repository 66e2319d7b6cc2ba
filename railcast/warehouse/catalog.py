"""Catalog of a warehouse's tables and views."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from railcast.features import tables as features
from railcast.features.events import connection_events
from railcast.features.profiles import compute_profiles_from_hops
from railcast.features.traffic import compute_total_traffic
from railcast.functions.clock import date_key
from railcast.schemas import CONNECTION_SCHEMA, HOP_SCHEMA, REPORT_SCHEMA
from railcast.storage.table import Table
from railcast.storage.versions import VersionStore
from railcast.warehouse import views

# Metadata key for the number of imported connections whose departure date does not match their departure time.
_MISDATED_KEY = "misdated"


class Warehouse:
    """The tables ``connection``, ``station``, ``occupancy`` (reports) and ``distance`` (hops) in one directory.

    Rows are stored with lineage columns in addition to the public schema. Connections have ``load_no`` (the table
    version that wrote the row), ``source_page`` and ``load_seq`` (the position within that page or import).
    Reports have ``log_path``. The path columns are null for imported rows.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.full_loads = VersionStore(spark, f"{location}/_full_loads")
        self.location = self.full_loads.path.rpartition("/")[0]
        self._published = VersionStore(spark, f"{location}/_views")
        self.connection = self._table("connection", partition_by="departuredate")
        self.station = self._table("station")
        self.occupancy = self._table("occupancy")
        self.distance = self._table("distance", partition_by="traveldate")

    def tables(self) -> dict[str, Table]:
        """Return the four tables, keyed by name."""
        return {
            name: getattr(self, name)
            for name in ("connection", "station", "occupancy", "distance")
        }

    def quarantine(self, table_name: str) -> Table:
        """Return the quarantine table that holds the records rejected while loading ``table_name``."""
        return Table(self.spark, f"{self.location}/quarantine/{table_name}")

    def connections(self) -> DataFrame:
        """Read the connections without lineage columns."""
        return self.connection.read().selectExpr(*CONNECTION_SCHEMA.names)

    def latest_connections(self) -> DataFrame:
        """Read a set of connections that includes the latest departure.

        Only the latest date partition is read, unless some imported rows have an inconsistent departure date.
        """
        if self.connection.progress(_MISDATED_KEY) > 0:
            return self.connections()
        return self.connections().filter(
            col("departuredate").isin(self.connection.partitions()[-1:])
        )

    def stations(self) -> DataFrame:
        """Read the stations."""
        return self.station.read()

    def reports(self) -> DataFrame:
        """Read the reports without lineage columns."""
        return self.occupancy.read().selectExpr(*REPORT_SCHEMA.names)

    def hops(self) -> DataFrame:
        """Read the hops."""
        return self.distance.read().selectExpr(*HOP_SCHEMA.names)

    def connection_events(self) -> DataFrame:
        """Build the dashboard rows from the stored connections."""
        return connection_events(self.connections(), self.stations())

    def occupancy_features(self) -> DataFrame:
        """Build the occupancy model's training data for the boardings in the hop table."""
        return self._features(features.occupancy_features)

    def delay_features(self) -> DataFrame:
        """Build the delay model's training data for the boardings in the hop table."""
        return self._features(features.delay_features)

    def import_connections(self, connections: DataFrame) -> None:
        """Overwrite the connection table with rows from an external system, preserving their ``load_seq`` order."""
        n_misdated = connections.filter(
            col("departuredate") != date_key("departuretime")
        ).count()
        df = self.with_lineage(connections, "CAST(NULL AS STRING)", "load_seq")
        self.connection.replace(
            df,
            {_MISDATED_KEY: n_misdated},
            arranged=self.connection.is_arranged(connections),
        )

    def import_reports(self, reports: DataFrame) -> None:
        """Overwrite the report table with rows from an external system."""
        self.occupancy.replace(
            reports.selectExpr(*REPORT_SCHEMA.names, "CAST(NULL AS STRING) AS log_path")
        )

    def with_lineage(
        self,
        entries: DataFrame,
        page_expr: str = "page_path",
        position_expr: str = "position",
    ) -> DataFrame:
        """Project valid page entries to the connection schema and add the lineage columns for the next write."""
        df = entries.selectExpr(
            *CONNECTION_SCHEMA.names,
            f"{page_expr} AS source_page",
            f"CAST({position_expr} AS BIGINT) AS load_seq",
        )
        return df.withColumn("load_no", lit(self.connection.version() + 1))

    def publish(self, *names: str) -> None:
        """Publish the named standard tables and views (all by default) to this session and to other sessions."""
        self._publish(
            {name: {"standard": name} for name in names or self._view_queries()}
        )

    def publish_sql(self, name: str, query: str) -> None:
        """Create or replace a published SQL view over the published standard tables and views."""
        self._publish({name: {"sql": query}})

    def published(self) -> dict[str, dict[str, str]]:
        """Return the persisted definition of each published view, keyed by name."""
        latest_version = self._published.latest()
        return latest_version.notes if latest_version else {}

    def define_views(self, definitions: Mapping[str, Mapping[str, str]]) -> None:
        """Register ``definitions`` as session views. They reflect this session's writes, and nothing is persisted."""
        for name, definition in sorted(
            definitions.items(), key=lambda item: "sql" in item[1]
        ):
            if "sql" in definition:
                view_df = self.spark.sql(definition["sql"])
            else:
                view_df = self._view_queries()[definition["standard"]]()
            views.publish_view(name, view_df, self.location)

    def _publish(self, definitions: dict[str, dict[str, str]]) -> None:
        existing = self.published()
        dependencies = (
            existing
            if any("sql" in definition for definition in definitions.values())
            else {}
        )
        self.define_views(dependencies | definitions)
        if existing | definitions != existing:
            self._published.complete(self._published.begin(), existing | definitions)

    def _view_queries(self) -> dict[str, Callable[[], DataFrame]]:
        return {
            "connection": self.connections,
            "station": self.stations,
            "occupancy": self.reports,
            "distance": self.hops,
            views.CONNECTION_EVENTS_VIEW: self.connection_events,
            views.DELAY_FEATURES_VIEW: self.delay_features,
        }

    def _republish(self) -> None:
        if active_views := views.list_views(self.spark, self.location):
            self.define_views(
                {
                    name: definition
                    for name, definition in self.published().items()
                    if name in active_views
                }
            )

    def _table(self, name: str, partition_by: str | None = None) -> Table:
        return Table(
            self.spark,
            f"{self.location}/{name}",
            partition_by,
            on_change=self._republish,
        )

    def _features(self, build_features: Callable[..., DataFrame]) -> DataFrame:
        connections = self.connections()
        stations = self.stations()
        profiles = compute_profiles_from_hops(
            self.hops(), compute_total_traffic(connections, stations)
        )
        return build_features(connections, stations, self.reports(), profiles)
