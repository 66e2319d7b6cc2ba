"""Load files from the landing zone into the warehouse. Every load is safe to rerun after an interruption."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json

from railcast.features.hops import hop_distances
from railcast.operators.joins import find_new_rows
from railcast.operators.rows import first_per_key
from railcast.schemas import REPORT_SCHEMA, STATION_SCHEMA
from railcast.session import run_concurrently
from railcast.sources import records
from railcast.sources.landing import Landing
from railcast.sources.records import DEFAULT_PREFIXES, PUBLICATION_ORDER, Prefixes
from railcast.storage.scratch import cached
from railcast.warehouse.catalog import Warehouse
from railcast.warehouse.quarantine import (
    append_to_quarantine,
    overwrite_quarantine,
    require_valid,
)
from railcast.warehouse.views import CONNECTION_EVENTS_VIEW


def load_warehouse(
    spark: SparkSession,
    landing_dir: str,
    location: str,
    wipe: bool = False,
    strict: bool = False,
    prefixes: Prefixes = DEFAULT_PREFIXES,
) -> Warehouse:
    """Load ``landing_dir`` into the warehouse at ``location`` and publish the ``connection_events`` view.

    A full load overwrites all four tables. It runs if ``wipe`` is set, the connection table does not exist, or the
    last full load did not finish. Otherwise an incremental load appends only connections, from the pages at or after
    the high-water mark. Invalid input is quarantined; ``strict`` raises instead, before anything is written.
    """
    landing = Landing(spark, landing_dir, prefixes)
    warehouse = Warehouse(spark, location)
    if (
        wipe
        or not warehouse.connection.exists()
        or warehouse.full_loads.is_interrupted()
    ):
        _run_full_load(landing, warehouse, strict)
    else:
        _run_incremental_load(landing, warehouse, strict)
    if warehouse.station.exists():
        warehouse.publish(CONNECTION_EVENTS_VIEW)
    return warehouse


def get_high_water_mark(connections: DataFrame) -> datetime | None:
    """Return the latest scheduled departure time, or None if there are no connections."""
    return connections.agg(F.max("departuretime")).first()[0]


def replace_connections(warehouse: Warehouse, validated_df: DataFrame) -> None:
    """Overwrite the connection table with the first published record for each id."""
    overwrite_quarantine(
        warehouse.quarantine("connection"),
        records.filter_rejected(validated_df, "page_path"),
    )
    deduplicated_df = first_per_key(
        records.filter_valid(validated_df), ["id"], PUBLICATION_ORDER
    )
    warehouse.connection.replace(warehouse.with_lineage(deduplicated_df))


def insert_connections(
    warehouse: Warehouse,
    entries: DataFrame,
    order_by: Sequence[str] = PUBLICATION_ORDER,
) -> None:
    """Insert the first of the valid ``entries`` for each id that does not already exist in any partition."""
    with cached(first_per_key(entries, ["id"], order_by)) as deduplicated_df:
        new_df = (
            find_new_rows(deduplicated_df, warehouse.connection.read(), ["id"])
            if warehouse.connection.exists()
            else deduplicated_df
        )
        warehouse.connection.append(warehouse.with_lineage(new_df))


def validate_and_deduplicate_stations(
    warehouse: Warehouse, validated_df: DataFrame
) -> DataFrame:
    """Return the first valid entry for each station id, and quarantine invalid entries and duplicates."""
    entry_key = ["document_path", "position"]
    valid_df = records.filter_valid(validated_df)
    deduplicated_df = first_per_key(valid_df, ["id"], entry_key)
    duplicates_df = valid_df.join(
        deduplicated_df.select(entry_key), entry_key, "left_anti"
    ).withColumns(
        {
            "problems": records.single_violation("id", "repeated_key"),
            "raw": to_json(struct(STATION_SCHEMA.names)),
        }
    )
    overwrite_quarantine(
        warehouse.quarantine("station"),
        records.filter_rejected(
            validated_df.unionByName(duplicates_df), "document_path"
        ),
    )
    return deduplicated_df.select(STATION_SCHEMA.names)


def replace_stations(warehouse: Warehouse, validated_df: DataFrame) -> None:
    """Overwrite the station table."""
    warehouse.station.replace(
        validate_and_deduplicate_stations(warehouse, validated_df)
    )


def replace_reports(warehouse: Warehouse, validated_df: DataFrame) -> None:
    """Overwrite the report table with all valid log lines, including duplicates."""
    overwrite_quarantine(
        warehouse.quarantine("occupancy"),
        records.filter_rejected(validated_df, "log_path"),
    )
    warehouse.occupancy.replace(
        records.filter_valid(validated_df).selectExpr(*REPORT_SCHEMA.names, "log_path")
    )


def rebuild_hops(warehouse: Warehouse) -> None:
    """Rebuild the hop table and record the connection and report table versions it was computed from."""
    source_versions = {
        "connection": warehouse.connection.version(),
        "occupancy": warehouse.occupancy.version(),
    }
    warehouse.distance.replace(
        hop_distances(warehouse.connections(), warehouse.reports()), source_versions
    )


def _run_full_load(landing: Landing, warehouse: Warehouse, strict: bool) -> None:
    with (
        cached(landing.connections()) as connections,
        cached(landing.stations()) as stations,
        cached(landing.reports()) as reports,
    ):
        if strict:
            require_valid(stations, "document_path")
            require_valid(reports, "log_path")
            require_valid(connections, "page_path")
        load_version = warehouse.full_loads.begin()
        run_concurrently(
            warehouse.spark,
            lambda: replace_connections(warehouse, connections),
            lambda: replace_stations(warehouse, stations),
            lambda: replace_reports(warehouse, reports),
        )
    rebuild_hops(warehouse)
    warehouse.full_loads.complete(load_version, {"landing": landing.path})


def _run_incremental_load(landing: Landing, warehouse: Warehouse, strict: bool) -> None:
    with cached(
        landing.connections(since=get_high_water_mark(warehouse.latest_connections()))
    ) as validated_df:
        if strict:
            require_valid(validated_df, "page_path")
        # Quarantine rejected records first: inserting the connections advances the high-water mark past their pages.
        append_to_quarantine(
            warehouse.quarantine("connection"),
            records.filter_rejected(validated_df, "page_path"),
        )
        insert_connections(warehouse, records.filter_valid(validated_df))
