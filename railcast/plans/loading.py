"""Jobs that load and maintain the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from railcast.features.hops import hop_distances
from railcast.operators.joins import bloom_join
from railcast.operators.rows import union_all, ensure_min_parallelism
from railcast.plans.workspace import Workspace
from railcast.schemas import CONNECTION_SCHEMA, SEQUENCED_CONNECTION_SCHEMA
from railcast.session import clone_session, run_concurrently
from railcast.sources import records
from railcast.sources.database import Database
from railcast.sources.dataset import Dataset
from railcast.storage.scratch import cached
from railcast.warehouse import (
    corrections,
    exchange,
    load,
    maintenance,
    retention,
    status,
)
from railcast.warehouse.catalog import Warehouse
from railcast.warehouse.quarantine import count_violations
from railcast.warehouse.reader import WarehouseReader


def warehouse_full_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all four tables from the landing zone and return loaded and rejected row counts per table."""
    return status.summarize_load(_run_full_load(Workspace(spark, data_dir, output_dir)))


def feed_to_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw JSON into the warehouse and build the occupancy model's training table."""
    return _run_full_load(Workspace(spark, data_dir, output_dir)).occupancy_features()


def load_connections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the timetable pages into the connection table, keeping the first record for each id."""
    ws = Workspace(spark, data_dir, output_dir)
    ws.land_pages()
    with cached(ws.landing.connections()) as validated_df:
        load.replace_connections(ws.warehouse, validated_df)
    return ws.warehouse.connections()


def load_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the station lists into the station table."""
    ws = Workspace(spark, data_dir, output_dir)
    ws.land_stations()
    with cached(ws.landing.stations()) as validated_df:
        load.replace_stations(ws.warehouse, validated_df)
    return ws.warehouse.stations()


def load_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feedback log into the report table."""
    ws = Workspace(spark, data_dir, output_dir)
    ws.land_reports()
    with cached(ws.landing.reports()) as validated_df:
        load.replace_reports(ws.warehouse, validated_df)
    return ws.warehouse.reports()


def scan_new_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preview the incremental load: return the valid records from pages at or after the high-water mark."""
    ws = Workspace(spark, data_dir, output_dir)
    ws.land_pages()
    validated_df = ws.landing.connections(
        since=load.get_high_water_mark(ws.data.connections)
    )
    return records.filter_valid(validated_df).selectExpr(
        *records.PUBLICATION_ORDER, *CONNECTION_SCHEMA.names
    )


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run an incremental load on the existing connections and return the table with new rows flagged."""
    ws = _seed_connections_and_pages(Workspace(spark, data_dir, output_dir))
    warehouse = load.load_warehouse(
        spark, ws.landing.path, ws.warehouse.location, wipe=False
    )
    return warehouse.connection.read().selectExpr(
        *CONNECTION_SCHEMA.names, "source_page IS NOT NULL AS is_new"
    )


def late_page_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill connections that appear only in pages older than the high-water mark."""
    ws = _seed_connections_and_pages(Workspace(spark, data_dir, output_dir))
    backfilled_df = maintenance.backfill_late_pages(ws.landing, ws.warehouse)
    return backfilled_df.selectExpr(
        *CONNECTION_SCHEMA.names, "source_page AS page_path"
    )


def upsert_connections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest record for each connection from the pages and return every row's merge outcome."""
    ws = _seed_connections_and_pages(Workspace(spark, data_dir, output_dir))
    changes = maintenance.upsert_connections(ws.landing, ws.warehouse)
    return bloom_join(ws.warehouse.connections(), changes, ["id"], "left").fillna(
        {"outcome": "unchanged"}
    )


def dedup_last_physical(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate connections by stops and times, keeping the most recently loaded row."""
    ws = Workspace(spark, data_dir, output_dir)
    ws.copy_connections()
    maintenance.remove_duplicate_connections(ws.warehouse)
    return ws.warehouse.connection.read().selectExpr(*SEQUENCED_CONNECTION_SCHEMA.names)


def station_list_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the landed station lists into the station table and return every station's merge outcome."""
    ws = Workspace(spark, data_dir, output_dir)
    run_concurrently(spark, ws.copy_stations, ws.land_stations)
    outcomes = maintenance.merge_stations(ws.landing, ws.warehouse)
    return ws.warehouse.stations().join(outcomes, "id")


def hop_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new pages and reports into a populated warehouse, then refresh only the affected hops."""
    ws = Workspace(spark, data_dir, output_dir)
    run_concurrently(
        spark, ws.copy_connections, ws.copy_reports, ws.land_pages, ws.land_reports
    )
    load.rebuild_hops(ws.warehouse)
    run_concurrently(
        spark,
        lambda: load.load_warehouse(
            spark, ws.landing.path, ws.warehouse.location, wipe=False
        ),
        lambda: maintenance.append_reports(ws.landing, ws.warehouse),
    )
    maintenance.refresh_hops(ws.warehouse)
    return ws.warehouse.hops()


def quarantine_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pages and reports, replay quarantined records from the refetched data, and return their outcomes."""
    ws = Workspace(spark, data_dir, output_dir)
    refetch_landing, *_ = run_concurrently(
        spark, ws.land_refetch, ws.land_pages, ws.land_numbered_reports
    )
    with cached(ws.landing.connections()) as connections, cached(
        ws.landing.reports()
    ) as reports:
        load.replace_connections(ws.warehouse, connections)
        load.replace_reports(ws.warehouse, reports)
    return corrections.replay_quarantine(ws.landing, refetch_landing, ws.warehouse)


def refetch_reconcile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full load, apply updates and deletes from the refetched data, and count changes per train run."""
    ws = Workspace(spark, data_dir, output_dir)
    warehouse, refetch_landing = run_concurrently(
        spark, lambda: _run_full_load(ws), ws.land_refetch
    )
    return corrections.reconcile(ws.landing, refetch_landing, warehouse)


def warehouse_shared_access(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each table and view as read from another session, before and after an incremental load."""
    ws = Workspace(spark, data_dir, output_dir)
    warehouse, _ = run_concurrently(spark, lambda: _seed_warehouse(ws), ws.land_pages)
    warehouse.publish()
    reader = WarehouseReader(clone_session(spark), warehouse.location)
    summary_table = ws.table("seen_by_reader")
    summary_table.append(_with_stage("before", status.summarize_reader(reader)))
    load.load_warehouse(spark, ws.landing.path, warehouse.location)
    summary_table.append(_with_stage("after", status.summarize_reader(reader)))
    return summary_table.read()


def warehouse_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate, upsert and reload a warehouse, vacuuming after each step; compare live and on-disk row counts."""
    ws = Workspace(spark, data_dir, output_dir)
    run_concurrently(
        spark,
        lambda: _seed_warehouse(ws),
        ws.land_pages,
        ws.land_stations,
        ws.land_reports,
    )
    warehouse, vacuum_stats = ws.warehouse, {}
    maintenance.remove_duplicate_connections(warehouse)
    load.rebuild_hops(warehouse)
    vacuum_stats["dedup"] = retention.vacuum_warehouse(warehouse)
    maintenance.upsert_connections(ws.landing, warehouse)
    vacuum_stats["merge"] = retention.vacuum_warehouse(warehouse)
    load.load_warehouse(spark, ws.landing.path, warehouse.location, wipe=True)
    vacuum_stats["wipe"] = retention.vacuum_warehouse(warehouse)
    return union_all([_with_stage(stage, df) for stage, df in vacuum_stats.items()])


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count constraint violations in the raw files without writing anything."""
    dataset = Dataset(spark, data_dir)
    return count_violations(
        records.validate_pages(ensure_min_parallelism(dataset.pages)),
        records.validate_station_documents(dataset.station_documents),
        records.validate_log_lines(dataset.log_lines),
    )


def warehouse_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's size and the high-water mark. Raise ``MissingTableError`` if a table is missing."""
    dataset = Dataset(spark, data_dir)
    table_names = ("rail_connections", "rail_stations", "crowding_reports")
    return status.get_table_status({name: dataset.table(name) for name in table_names})


def database_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export missing rows to the configured SQL database, then query it for a per-station summary."""
    dataset = Dataset(spark, data_dir)
    database = Database.configured(spark)
    hops = hop_distances(dataset.connections, dataset.reports)
    exchange.send_tables(
        database, dataset.connections, dataset.stations, dataset.reports, hops
    )
    return exchange.station_overview(database)


def _run_full_load(ws: Workspace) -> Warehouse:
    run_concurrently(ws.spark, ws.land_pages, ws.land_stations, ws.land_reports)
    return load.load_warehouse(
        ws.spark, ws.landing.path, ws.warehouse.location, wipe=True
    )


def _seed_warehouse(ws: Workspace) -> Warehouse:
    run_concurrently(ws.spark, ws.copy_connections, ws.copy_stations, ws.copy_reports)
    load.rebuild_hops(ws.warehouse)
    return ws.warehouse


def _seed_connections_and_pages(ws: Workspace) -> Workspace:
    run_concurrently(ws.spark, ws.copy_connections, ws.land_pages)
    return ws


def _with_stage(stage: str, df: DataFrame) -> DataFrame:
    return df.select(lit(stage).alias("stage"), "*")
