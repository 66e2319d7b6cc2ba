"""Passenger-facing service metrics: end-to-end journeys, headways and missing runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    struct,
)

from railcast.functions.clock import (
    calendar_day,
    epoch_micros,
    duration_to_micros,
    seconds_between,
)
from railcast.schemas import RUN_ORDER

# A longer gap between consecutive departures of a route starts a new journey.
JOURNEY_GAP_THRESHOLD = timedelta(minutes=180)


def stitch_overnight_runs(
    connections: DataFrame, gap_threshold: timedelta = JOURNEY_GAP_THRESHOLD
) -> DataFrame:
    """Sessionize each route's connections into journeys, merging runs that the date key splits at midnight.

    Departures in the same time bucket of width ``gap_threshold`` always belong to the same journey. Connections are
    pre-aggregated per bucket, which leaves only a few rows per route and day regardless of traffic.
    """
    gap_micros = duration_to_micros(gap_threshold)
    buckets = (
        connections.withColumn("time", epoch_micros("departuretime"))
        .groupBy("route", "departuredate", expr(f"time - pmod(time, {gap_micros})"))
        .agg(
            F.min("time").alias("start"),
            F.max("time").alias("end"),
            F.min(struct(*RUN_ORDER, "departurestop")).alias("first"),
            F.max(struct(*RUN_ORDER, "arrivaltime", "arrivalstop")).alias("last"),
            count("*").alias("n"),
        )
    )
    route_window = Window.partitionBy("route").orderBy("start", "departuredate")
    idle_micros = col("start") - F.max("end").over(
        route_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("follows_pause", idle_micros > gap_micros)
        .withColumn("journey", count_if("follows_pause").over(route_window))
        .groupBy("route", "journey")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("n").alias("n_connections"),
            count_distinct("departuredate").alias("n_dates"),
        )
        .selectExpr(
            "route",
            "first.departuretime AS first_departure",
            "first.departurestop AS origin",
            "last.arrivaltime AS last_arrival",
            "last.arrivalstop AS destination",
            "n_connections",
            "n_dates",
        )
    )


def compute_station_headways(connections: DataFrame) -> DataFrame:
    """Compute scheduled headways per stop and day, and the expected wait for a passenger arriving at random.

    Simultaneous departures only add zero gaps, so they are aggregated first. The number of distinct departure times
    in a day then bounds the window partition size.
    """
    group_cols = ["departurestop", "departuredate"]
    headways = (
        connections.groupBy(*group_cols, "departuretime")
        .agg(count("*").alias("n"))
        .withColumn(
            "previous",
            lag("departuretime").over(
                Window.partitionBy(group_cols).orderBy("departuretime")
            ),
        )
        .withColumn("gap", seconds_between("previous", "departuretime"))
        .fillna({"gap": 0.0})
    )
    return headways.groupBy(group_cols).agg(
        F.sum("n").alias("n_departures"),
        expr("try_divide(sum(gap), sum(n) - 1) AS mean_gap"),
        expr("IF(sum(n) > 1, max(gap), NULL) AS max_gap"),
        expr("try_divide(sum(gap * gap), 2 * sum(gap)) AS mean_wait"),
    )


def find_missing_runs(connections: DataFrame) -> DataFrame:
    """Return the dates on which a route did not run although it usually runs on that day of the week.

    ``n_days`` counts that weekday's occurrences between the route's first and last day, and ``n_served`` those with
    departures, which must be the majority. ``usual_connections`` is the mean connection count over the served days.
    Connections are pre-aggregated per day, so the date range bounds the data held for each route.
    """
    daily_counts = connections.groupBy(
        "route", calendar_day("departuretime").alias("day")
    ).count()
    route_window = Window.partitionBy("route")
    regular_weekdays = (
        daily_counts.withColumns(
            {
                "opened": F.min("day").over(route_window),
                "closed": F.max("day").over(route_window),
            }
        )
        .groupBy(
            "route", expr("opened + datediff(day, opened) % 7 AS first_day"), "closed"
        )
        .agg(
            collect_list("day").alias("served"), avg("count").alias("usual_connections")
        )
        .selectExpr(
            "*",
            "datediff(closed, first_day) DIV 7 + 1 AS n_days",
            "bigint(size(served)) AS n_served",
        )
        .filter("2 * n_served > n_days")
    )
    missing_days_sql = "explode(array_except(sequence(first_day, closed, INTERVAL 7 DAYS), served)) AS travel_day"
    return regular_weekdays.selectExpr(
        "route", missing_days_sql, "n_days", "n_served", "usual_connections"
    )
