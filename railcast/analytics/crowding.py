"""Crowding analytics from passenger reports: label agreement, coverage, and occupancy by station and time of day.

Reports are pre-aggregated per boarding before the timetable join, so heavily reported trains do not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    map_from_entries,
    struct,
)

from railcast.features.hops import count_reports_per_connection
from railcast.functions.clock import daypart, epoch_micros
from railcast.functions.delays import delay_category
from railcast.functions.text import train_type
from railcast.operators.joins import skew_aware_join
from railcast.schemas import BOARDING_KEY, BOARDING_TO_STOP_CALL, STOP_CALL_KEY, RUN_KEY
from railcast.storage.scratch import materialize


def compute_report_consensus(reports: DataFrame) -> DataFrame:
    """Return the most frequent label and its agreement rate for each boarding. Duplicate reports count once.

    Ties are broken by the most recent report, then by the smallest label.
    """
    label_counts = (
        reports.distinct()
        .groupBy(*BOARDING_KEY, "occupancy")
        .agg(count("*").alias("n"), F.max(epoch_micros("querytime")).alias("latest"))
    )
    return label_counts.groupBy(BOARDING_KEY).agg(
        F.sum("n").alias("n_reports"),
        count("*").alias("n_labels"),
        expr("min_by(occupancy, struct(-n, -latest, occupancy)) AS consensus"),
        expr("max(n) / sum(n) AS agreement"),
    )


def compute_report_coverage(connections: DataFrame, reports: DataFrame) -> DataFrame:
    """Count the connections and runs with at least one report, per day and train type."""
    reported_calls = (
        reports.withColumnsRenamed(BOARDING_TO_STOP_CALL)
        .selectExpr(*STOP_CALL_KEY, "true AS reported")
        .distinct()
    )
    run_counts = (
        skew_aware_join(
            connections.select(STOP_CALL_KEY), reported_calls, STOP_CALL_KEY, "left"
        )
        .groupBy(RUN_KEY)
        .agg(count("*").alias("n"), count("reported").alias("reported"))
    )
    return run_counts.groupBy(
        "departuredate", train_type("route").alias("traintype")
    ).agg(
        F.sum("n").alias("n_connections"),
        F.sum("reported").alias("n_reported"),
        expr("sum(reported) / sum(n) AS coverage"),
        count("*").alias("n_runs"),
        expr("count_if(reported > 0) AS n_reported_runs"),
    )


def compute_crowding_by_station(
    connections: DataFrame, stations: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return the occupancy label distribution per known station and daypart (each commute period and off-peak)."""
    counts = (
        count_reports_per_connection(connections, reports, "occupancy")
        .groupBy(
            expr("departurestop AS stationfrom"),
            daypart("departuretime").alias("daypart"),
            "occupancy",
        )
        .agg(F.sum("n").alias("n"))
    )
    share = col("n") / F.sum("n").over(Window.partitionBy("stationfrom", "daypart"))
    return counts.join(
        stations.selectExpr("id AS stationfrom", "stationname"), "stationfrom"
    ).select(
        "stationfrom", "daypart", "occupancy", "stationname", "n", share.alias("share")
    )


def compute_crowding_vs_delay(connections: DataFrame, reports: DataFrame) -> DataFrame:
    """Cross-tabulate occupancy and delay class, with the ``expected`` count under independence and the ``lift``."""
    observed = materialize(
        count_reports_per_connection(connections, reports, "occupancy")
        .groupBy("occupancy", delay_category("departuredelay").alias("delay_category"))
        .agg(F.sum("n").alias("n"))
    )
    # These maps stay small: one entry per delay class, so at most three.
    counts_by_class = map_from_entries(collect_list(struct("delay_category", "n")))
    class_totals = (
        observed.groupBy("delay_category")
        .agg(F.sum("n").alias("n"))
        .agg(counts_by_class)
        .scalar()
    )
    return (
        observed.groupBy("occupancy")
        .agg(counts_by_class.alias("counts"), F.sum("n").alias("label_total"))
        .withColumns(
            {"class_totals": class_totals, "total": observed.agg(F.sum("n")).scalar()}
        )
        .selectExpr("*", "explode(class_totals) AS (delay_category, class_total)")
        .selectExpr(
            "occupancy",
            "delay_category",
            "coalesce(counts[delay_category], 0) AS n",
            "CAST(label_total AS DOUBLE) * class_total / total AS expected",
        )
        .withColumn("lift", expr("n / expected"))
    )


def find_frequent_journeys(
    reports: DataFrame, support_denominator: int = 1_000
) -> DataFrame:
    """Return origin-destination pairs found in at least ``1 / support_denominator`` of reports with a destination.

    There are few stop pairs relative to reports, and each task shuffles only its partial aggregates. Exact counts
    therefore cost no more than a sketch, so ``approx_reports`` is exact.
    """
    journeys = reports.filter("stationto != ''")
    return (
        journeys.groupBy("stationfrom", "stationto")
        .agg(count("*").alias("approx_reports"))
        .withColumn("n_total", journeys.agg(count("*")).scalar())
        .filter(f"approx_reports * {support_denominator} >= n_total")
    )
