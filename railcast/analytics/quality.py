"""Referential integrity and consistency checks on the stored tables, and their impact on model inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, count_distinct, expr, struct

from railcast.features.runs import HAS_TRIP, order_runs
from railcast.functions.clock import seconds_between
from railcast.operators.joins import skew_aware_join
from railcast.schemas import BOARDING_KEY, STOP_CALL_TO_BOARDING, REPORT_SCHEMA, RUN_KEY


def find_unmatched_reports(
    connections: DataFrame, stations: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the reports that produce no feature row, each with the first applicable ``reason``."""
    timetable = connections.withColumnsRenamed(STOP_CALL_TO_BOARDING)
    stop_calls = timetable.groupBy(BOARDING_KEY).agg(
        expr(f"bool_or({HAS_TRIP}) AS has_trip")
    )
    unmatched_reports = (
        skew_aware_join(reports, stop_calls, BOARDING_KEY, "left")
        .join(
            stations.selectExpr("id AS stationfrom", "true AS is_listed"),
            "stationfrom",
            "left",
        )
        .filter("(has_trip AND is_listed) IS NOT TRUE")
    )
    # The collected set stays small: at most one date per route and day of history.
    service_dates = timetable.groupBy("vehicle").agg(
        collect_set("traveldate").alias("dates")
    )
    return skew_aware_join(
        unmatched_reports, service_dates, ["vehicle"], "left"
    ).selectExpr(
        *REPORT_SCHEMA.names,
        """CASE WHEN dates IS NULL THEN 'unknown_vehicle'
                WHEN NOT array_contains(dates, traveldate) THEN 'no_run'
                WHEN has_trip IS NULL THEN 'stop_not_on_run'
                WHEN NOT has_trip THEN 'no_trip'
                ELSE 'unlisted_station' END AS reason""",
    )


def find_unknown_stops(
    connections: DataFrame, stations: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the timetable stops missing from the station list, with their connection and report counts."""
    endpoints = connections.selectExpr(
        "stack(2, departurestop, 1, arrivalstop, 0) AS (stop, departs)",
        "route",
        "departuretime",
    )
    unknown_stops = (
        endpoints.join(stations.selectExpr("id AS stop"), "stop", "left_anti")
        .groupBy("stop")
        .agg(
            F.sum("departs").alias("n_departures"),
            expr("sum(1 - departs) AS n_arrivals"),
            count_distinct("route").alias("n_routes"),
            F.min("departuretime").alias("first_seen"),
            F.max("departuretime").alias("last_seen"),
        )
    )
    report_counts = reports.groupBy(expr("stationfrom AS stop")).agg(
        count("*").alias("n_reports")
    )
    return unknown_stops.join(report_counts, "stop", "left").fillna({"n_reports": 0})


def find_run_discontinuities(connections: DataFrame) -> DataFrame:
    """Return connections that depart before the run's previous arrival, or from a different stop than that arrival."""
    lag_cols = {"previous": struct("id", "arrivalstop", "arrivaltime")}
    kind_sql = """CASE WHEN departurestop != previous.arrivalstop THEN 'stop_gap'
                   WHEN departuretime < previous.arrivaltime THEN 'time_overlap' END AS kind"""
    return (
        order_runs(connections)
        .look_back(connections, latest=lag_cols)
        .select(
            "id",
            *RUN_KEY,
            expr("previous.id AS previous_id"),
            expr(kind_sql),
            seconds_between("previous.arrivaltime", "departuretime").alias(
                "wait_seconds"
            ),
        )
        .filter("kind IS NOT NULL")
    )
