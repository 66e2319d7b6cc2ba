"""Apply corrections from refetched pages and a refetched feedback log to the warehouse.

The ``refetched`` files have their own landing zone. A readable page there supersedes the ``original`` page with the
same path; an unreadable one does not. Both jobs are safe to rerun after an interruption at any point.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from railcast.features.hops import hop_distances
from railcast.operators.joins import find_new_rows, bloom_join
from railcast.operators.ordered import OrderedGroups
from railcast.operators.rows import first_per_key, union_all
from railcast.schemas import (
    BOARDING_KEY,
    BOARDING_TO_STOP_CALL,
    STOP_CALL_TO_BOARDING,
    CONNECTION_SCHEMA,
    HOP_SCHEMA,
    REPORT_SCHEMA,
    RUN_KEY,
)
from railcast.session import run_concurrently
from railcast.sources import records
from railcast.sources.landing import Landing
from railcast.sources.records import PUBLICATION_ORDER
from railcast.storage.scratch import materialize
from railcast.storage.table import Table
from railcast.warehouse.catalog import Warehouse
from railcast.warehouse.quarantine import overwrite_quarantine

_REPORT_RUN_KEY = ["vehicle", "traveldate"]


def replay_quarantine(
    original: Landing, refetched: Landing, warehouse: Warehouse
) -> DataFrame:
    """Reprocess quarantined pages (in full) and log lines from their latest version, without changing existing rows.

    Return one row per replayed entry, line or unreadable page, with an ``outcome`` of ``loaded``, ``duplicate``,
    ``invalid`` or ``unreadable``. Only the last two remain quarantined. A line can only be corrected if the log
    has line numbers.
    """
    return union_all(
        run_concurrently(
            warehouse.spark,
            lambda: _replay_pages(original, refetched, warehouse),
            lambda: _replay_lines(refetched, warehouse),
        )
    )


def reconcile(original: Landing, refetched: Landing, warehouse: Warehouse) -> DataFrame:
    """Update the tables to match a full load of the corrected pages and the refetched log, without wiping them.

    Return ``n_added``, ``n_removed`` and ``n_rows`` for each table and run that differs. All pages are read because
    any of them may hold the next duplicate of a removed connection, but only the date partitions of the changed
    runs are rewritten.
    """
    connections, reports = run_concurrently(
        warehouse.spark,
        lambda: _build_corrected_connections(original, refetched, warehouse),
        lambda: _build_corrected_reports(refetched, warehouse),
    )
    changes = {}
    changes["connection"], changes["occupancy"] = run_concurrently(
        warehouse.spark,
        lambda: _find_changed_runs(
            warehouse.connections(), connections, CONNECTION_SCHEMA.names
        ),
        lambda: _find_changed_runs(warehouse.reports(), reports, REPORT_SCHEMA.names),
    )
    affected_runs = materialize(
        union_all(list(changes.values())).select(_REPORT_RUN_KEY).distinct()
    )
    hops = materialize(
        hop_distances(
            connections,
            materialize(_filter_by_runs(reports.select(BOARDING_KEY), affected_runs)),
        )
    )
    changes["distance"] = _find_changed_runs(
        warehouse.hops(), hops, HOP_SCHEMA.names, among=affected_runs
    )

    # Write the hops first: once the other two tables are written, a retry can no longer detect the affected runs.
    _overwrite_runs(warehouse.distance, hops, changes["distance"])
    _overwrite_runs(warehouse.connection, connections, changes["connection"])
    if not changes["occupancy"].isEmpty():
        warehouse.occupancy.replace(reports)
    return union_all(
        [
            runs.select(lit(name).alias("table_name"), "*")
            for name, runs in changes.items()
        ]
    )


def _get_latest_pages(
    original: Landing, refetched: Landing, requested_paths: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the validated rows of each page's effective version, and the error rows of unreadable refetched pages."""
    # Track the paths separately because a readable page with no entries produces no validated rows.
    refetched_paths = materialize(refetched.files().select("page_path"))
    if requested_paths is not None:
        refetched_paths = refetched_paths.join(
            requested_paths, "page_path", "left_semi"
        )
    refetched_df = materialize(
        records.validate_pages(refetched.page_texts(refetched_paths), original.prefixes)
    )
    unreadable_df = refetched_df.filter("position < 0")
    original_texts = original.page_texts(
        requested_paths,
        without=refetched_paths.join(unreadable_df, "page_path", "left_anti"),
    )
    original_df = materialize(records.validate_pages(original_texts, original.prefixes))
    return original_df.unionByName(refetched_df.filter("position >= 0")), unreadable_df


def _replay_pages(
    original: Landing, refetched: Landing, warehouse: Warehouse
) -> DataFrame:
    quarantine = warehouse.quarantine("connection")
    quarantined_df = quarantine.read()
    quarantined_paths = materialize(
        quarantined_df.selectExpr("origin AS page_path").distinct()
    )
    validated_df, _ = _get_latest_pages(original, refetched, quarantined_paths)
    deduplicated_df = materialize(
        first_per_key(records.filter_valid(validated_df), ["id"], PUBLICATION_ORDER)
    )
    recovered_df = materialize(
        find_new_rows(deduplicated_df, warehouse.connection.read(), ["id"])
    )
    warehouse.connection.append(warehouse.with_lineage(recovered_df))

    # Retain the rejected records of pages that are no longer in the landing zone.
    replayed_paths = (
        original.files()
        .select("page_path")
        .union(validated_df.select("page_path"))
        .toDF("origin")
        .distinct()
    )
    orphaned_df = quarantined_df.join(replayed_paths, "origin", "left_anti")
    overwrite_quarantine(
        quarantine,
        records.filter_rejected(validated_df, "page_path").union(orphaned_df),
    )

    entry_key = ["page_path", "position"]
    entries = validated_df.join(
        recovered_df.selectExpr(*entry_key, "'loaded' AS outcome"), entry_key, "left"
    )
    outcome_expr = "IF(position < 0, 'unreadable', IF(size(problems) > 0, 'invalid', coalesce(outcome, 'duplicate')))"
    return entries.selectExpr(
        "'page' AS source",
        "page_path AS origin",
        "position",
        f"{outcome_expr} AS outcome",
        *_null_if_invalid(id="id", stop="departurestop", event_time="departuretime"),
    )


def _replay_lines(refetched: Landing, warehouse: Warehouse) -> DataFrame:
    quarantine = warehouse.quarantine("occupancy")
    quarantined_df = quarantine.read().selectExpr("origin AS log_path", "raw")
    corrected_df = refetched.numbered_lines().withColumn("is_corrected", lit(True))
    lines = quarantined_df.join(corrected_df, "log_path", "left")
    lines = lines.selectExpr(
        "log_path", "IF(is_corrected, line_json, raw) AS line_json"
    )
    validated_df = materialize(records.validate_log_lines(lines, refetched.prefixes))
    # Each line is stored with its line number, which keeps this append idempotent if an interrupted replay is rerun.
    warehouse.occupancy.append(
        find_new_rows(
            records.filter_valid(validated_df), warehouse.occupancy.read(), ["log_path"]
        )
    )
    overwrite_quarantine(quarantine, records.filter_rejected(validated_df, "log_path"))
    return validated_df.selectExpr(
        "'line' AS source",
        "log_path AS origin",
        "-1 AS position",
        "IF(size(problems) > 0, 'invalid', 'loaded') AS outcome",
        *_null_if_invalid(
            id="connectionid", stop="stationfrom", event_time="querytime"
        ),
    )


def _null_if_invalid(**columns: str) -> list[str]:
    return [
        f"IF(size(problems) = 0, {column}, NULL) AS {alias}"
        for alias, column in columns.items()
    ]


def _build_corrected_connections(
    original: Landing, refetched: Landing, warehouse: Warehouse
) -> DataFrame:
    validated_df, unreadable_df = _get_latest_pages(original, refetched, None)
    rejected_df = records.filter_rejected(validated_df, "page_path").union(
        records.filter_rejected(unreadable_df, "page_path")
    )
    overwrite_quarantine(warehouse.quarantine("connection"), rejected_df.distinct())
    return materialize(
        warehouse.with_lineage(
            first_per_key(records.filter_valid(validated_df), ["id"], PUBLICATION_ORDER)
        )
    )


def _build_corrected_reports(refetched: Landing, warehouse: Warehouse) -> DataFrame:
    validated_df = materialize(refetched.reports())
    overwrite_quarantine(
        warehouse.quarantine("occupancy"),
        records.filter_rejected(validated_df, "log_path"),
    )
    return records.filter_valid(validated_df).selectExpr(
        *REPORT_SCHEMA.names, "log_path"
    )


def _find_changed_runs(
    old_df: DataFrame,
    new_df: DataFrame,
    columns: Sequence[str],
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the runs whose rows differ, counting duplicates. If given, ``among`` holds the distinct runs to compare."""
    signed_df = old_df.selectExpr(*columns, "-1 AS sign").union(
        new_df.selectExpr(*columns, "1 AS sign")
    )
    signed_df = signed_df.withColumnsRenamed(STOP_CALL_TO_BOARDING)
    # A single shuffle by run serves both aggregations and keeps their hash tables small.
    run_groups = OrderedGroups(signed_df, _REPORT_RUN_KEY, ["sign"])
    signed_df = (
        run_groups.gather(signed_df)
        if among is None
        else run_groups.join(signed_df, among)
    )
    grouped_by_row = signed_df.groupBy(signed_df.drop("sign").columns)
    grouped_by_run = grouped_by_row.agg(
        F.sum("sign").alias("gain"), expr("count_if(sign > 0) AS n_rows")
    ).groupBy(_REPORT_RUN_KEY)
    agg_exprs = [
        "sum(greatest(gain, 0)) AS n_added",
        "sum(greatest(-gain, 0)) AS n_removed",
        "sum(n_rows) AS n_rows",
    ]
    return materialize(
        grouped_by_run.agg(*map(expr, agg_exprs)).filter("n_added + n_removed > 0")
    )


def _filter_by_runs(
    df: DataFrame, runs: DataFrame, how: str = "left_semi"
) -> DataFrame:
    if "route" in df.columns:
        return bloom_join(
            df,
            runs.withColumnsRenamed(BOARDING_TO_STOP_CALL).select(RUN_KEY),
            RUN_KEY,
            how,
        )
    return bloom_join(df, runs.select(_REPORT_RUN_KEY), _REPORT_RUN_KEY, how)


def _overwrite_runs(table: Table, source_df: DataFrame, runs: DataFrame) -> None:
    """Replace the rows of ``runs`` in a date-partitioned table with their rows from ``source_df``."""
    affected_dates = table.partitions_of(
        runs.withColumnRenamed("traveldate", table.partition_by)
    )
    unchanged_df = _filter_by_runs(
        table.read().filter(col(table.partition_by).isin(affected_dates)),
        runs,
        "left_anti",
    )
    table.replace_partitions(
        affected_dates, unchanged_df.unionByName(_filter_by_runs(source_df, runs))
    )
