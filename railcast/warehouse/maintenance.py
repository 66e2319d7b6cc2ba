"""Idempotent maintenance jobs that update warehouse tables without a full reload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from railcast.features.hops import hop_distances, get_distinct_runs
from railcast.functions.clock import timestamp_ntz_literal
from railcast.functions.slots import page_slot
from railcast.operators.joins import split_by_bloom_filter, bloom_join
from railcast.operators.ordered import OrderedGroups
from railcast.operators.rows import first_per_key, last_per_key, repeat_rows
from railcast.schemas import (
    BOARDING_TO_STOP_CALL,
    CONNECTION_SCHEMA,
    REPORT_SCHEMA,
    RUN_KEY,
    STATION_SCHEMA,
)
from railcast.sources import records
from railcast.sources.landing import Landing
from railcast.sources.records import PUBLICATION_ORDER
from railcast.storage.scratch import cached, materialize
from railcast.warehouse.catalog import Warehouse
from railcast.warehouse.load import (
    validate_and_deduplicate_stations,
    get_high_water_mark,
    insert_connections,
    rebuild_hops,
)
from railcast.warehouse.quarantine import append_to_quarantine

# Coupled trains run under several route codes; these columns identify the physical movement.
CONNECTION_DEDUP_KEY = ["departurestop", "departuretime", "arrivalstop", "arrivaltime"]


def backfill_late_pages(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Insert and return connections that the incremental load skips because all their pages precede the high-water mark."""
    start_version = warehouse.connection.version()
    high_water_mark = get_high_water_mark(warehouse.latest_connections())
    if high_water_mark is not None:
        with cached(landing.connections()) as validated_df:
            is_late = col("slot") < timestamp_ntz_literal(high_water_mark)
            append_to_quarantine(
                warehouse.quarantine("connection"),
                records.filter_rejected(validated_df.filter(is_late), "page_path"),
            )
            # Records that the incremental load will read sort first, which excludes their ids from the backfill.
            deduplicated_df = first_per_key(
                records.filter_valid(validated_df),
                ["id"],
                [is_late, *PUBLICATION_ORDER],
            )
            insert_connections(warehouse, deduplicated_df.filter(is_late))
    return warehouse.connection.appended_since(start_version)


def upsert_connections(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest published record for each id, and return the ``id`` and ``outcome`` of the changed rows.

    Only the date partitions that contain an outdated row are rewritten.
    """
    with cached(landing.connections()) as validated_df:
        append_to_quarantine(
            warehouse.quarantine("connection"),
            records.filter_rejected(validated_df, "page_path"),
        )
        latest_df = warehouse.with_lineage(
            last_per_key(records.filter_valid(validated_df), ["id"], PUBLICATION_ORDER)
        )
        latest_df = materialize(latest_df)
    # The id lookup scans only two columns of the whole table; only the matching partitions are then read in full.
    incoming_ids = latest_df.select("id")
    matched_df = bloom_join(
        warehouse.connection.read(), incoming_ids, ["id"], "left_semi"
    )
    target_df = warehouse.connection.read_partitions(matched_df)
    existing_df = _pack_into_struct(
        bloom_join(target_df, incoming_ids, ["id"], "left_semi"),
        CONNECTION_SCHEMA.names,
        "old",
    )
    changes_df = materialize(
        latest_df.join(existing_df, "id", "left")
        .filter(~struct(CONNECTION_SCHEMA.names).eqNullSafe(col("old")))
        .selectExpr(*latest_df.columns, "old.departuredate AS old_date")
    )
    affected_dates = warehouse.connection.partitions_of(
        changes_df.selectExpr("old_date AS departuredate")
    )
    unchanged_df = bloom_join(
        target_df.filter(col("departuredate").isin(affected_dates)),
        changes_df.select("id"),
        ["id"],
        "left_anti",
    )
    warehouse.connection.replace_partitions(
        affected_dates, unchanged_df.unionByName(changes_df.drop("old_date"))
    )
    return changes_df.selectExpr(
        "id", "IF(old_date IS NULL, 'inserted', 'updated') AS outcome"
    )


def remove_duplicate_connections(warehouse: Warehouse) -> None:
    """Deduplicate connections with the same stops and times, keeping the most recently loaded record.

    A hash of the key identifies candidate duplicates. Only those are shuffled; other rows are rewritten as they are read.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("fingerprint", xxhash64(*CONNECTION_DEDUP_KEY))
        fingerprints = OrderedGroups(hashed_df, ["fingerprint"], ["id"]).gather(
            hashed_df.select("fingerprint")
        )
        duplicate_fingerprints = materialize(
            fingerprints.groupBy("fingerprint").count().filter("count > 1")
        )
        candidates_df, unique_df = (
            part.drop("fingerprint")
            for part in split_by_bloom_filter(
                hashed_df, duplicate_fingerprints, ["fingerprint"]
            )
        )
        # A single shuffle by time range both co-locates the duplicates and clusters the rows by date for the write.
        dedup_groups = OrderedGroups(df, CONNECTION_DEDUP_KEY, ["id"])
        clustered_df = dedup_groups.gather(
            candidates_df, along="departuretime"
        ).withColumn("slot", page_slot("source_page"))
        latest_df = last_per_key(
            clustered_df,
            CONNECTION_DEDUP_KEY,
            ["load_no", "slot", "source_page", "load_seq", "id"],
        ).drop("slot")
        return unique_df.unionByName(
            latest_df.hint("rebalance", "departuredate")
            if dedup_groups.is_split
            else latest_df
        )

    warehouse.connection.compact(keep=deduplicate, arranged=True)


def merge_stations(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Upsert the landed station lists into the station table, deleting nothing, and return each id's ``outcome``.

    The outcome is ``added``, ``changed``, ``unchanged``, or ``absent`` (not in the landed lists). ``previous_name``
    helps to identify renamed stations.
    """
    with cached(landing.stations()) as validated_df:
        incoming_df = _pack_into_struct(
            validate_and_deduplicate_stations(warehouse, validated_df),
            STATION_SCHEMA.names,
            "new",
        )
        merged_df = materialize(
            incoming_df.join(
                _pack_into_struct(warehouse.stations(), STATION_SCHEMA.names, "old"),
                "id",
                "full",
            )
        )
    warehouse.station.replace(
        merged_df.selectExpr("coalesce(new, old) AS station").select("station.*")
    )
    return merged_df.selectExpr(
        "id",
        """CASE WHEN old IS NULL THEN 'added'
                WHEN new IS NULL THEN 'absent'
                WHEN new = old THEN 'unchanged'
                ELSE 'changed' END AS outcome""",
        "old.stationname AS previous_name",
    )


def append_reports(landing: Landing, warehouse: Warehouse) -> None:
    """Append the valid log lines that have not been loaded yet.

    Reports have no primary key and may contain duplicates, so each report's count per file is compared with the
    stored count. This also picks up lines appended to a file since it was last read.
    """
    line_columns = [*REPORT_SCHEMA.names, "log_path"]
    with cached(landing.reports()) as validated_df:
        append_to_quarantine(
            warehouse.quarantine("occupancy"),
            records.filter_rejected(validated_df, "log_path"),
        )
        incoming_df = records.filter_valid(validated_df).selectExpr(
            *line_columns, "1 AS n"
        )
        existing_df = (
            warehouse.occupancy.read()
            .filter("log_path IS NOT NULL")
            .selectExpr(*line_columns, "-1 AS n")
        )
        missing_df = (
            incoming_df.union(existing_df)
            .groupBy(line_columns)
            .agg(F.sum("n").alias("n"))
            .filter("n > 0")
        )
        warehouse.occupancy.append(repeat_rows(missing_df, "n"))


def refresh_hops(warehouse: Warehouse) -> None:
    """Recompute the hops of the runs with new connections or reports since the hop table was last written.

    Falls back to a full rebuild if a source table had any change other than an append.
    """
    source_tables = {
        "connection": warehouse.connection,
        "occupancy": warehouse.occupancy,
    }
    source_versions = {name: table.version() for name, table in source_tables.items()}
    new_connections, new_reports = (
        table.appended_since(warehouse.distance.progress(name))
        for name, table in source_tables.items()
    )
    if new_connections is None or new_reports is None:
        rebuild_hops(warehouse)
        return

    affected_runs = materialize(
        get_distinct_runs(new_connections).union(get_distinct_runs(new_reports))
    )
    connection_run_keys = affected_runs.withColumnsRenamed(BOARDING_TO_STOP_CALL)
    connections = warehouse.connection.read_partitions(connection_run_keys).join(
        connection_run_keys, RUN_KEY, "left_semi"
    )
    reports = warehouse.reports().join(
        affected_runs, affected_runs.columns, "left_semi"
    )
    recomputed_df = materialize(hop_distances(connections, reports))
    # Appends can only add hops to a run, so every stale row is in a partition that also has recomputed rows.
    affected_dates = warehouse.distance.partitions_of(recomputed_df)
    unchanged_df = (
        warehouse.hops()
        .filter(col("traveldate").isin(affected_dates))
        .join(affected_runs, affected_runs.columns, "left_anti")
    )
    warehouse.distance.replace_partitions(
        affected_dates, unchanged_df.unionByName(recomputed_df), source_versions
    )


def _pack_into_struct(df: DataFrame, columns: Sequence[str], alias: str) -> DataFrame:
    return df.select("id", struct(*columns).alias(alias))
