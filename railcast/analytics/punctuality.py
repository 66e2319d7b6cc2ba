"""Punctuality metrics by station, hour, track segment and route."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, expr, unix_date

from railcast.features.events import alias_station_columns
from railcast.functions.clock import calendar_day, seconds_between, week_start
from railcast.functions.delays import delay_class_index, is_late
from railcast.functions.geo import great_circle_km
from railcast.functions.text import train_type
from railcast.operators.rows import top_n_per_key

_CLASS_COUNT_COLUMNS = ("n_no_delay", "n_max_5min", "n_over_5min")


def compute_station_punctuality(
    connections: DataFrame, stations: DataFrame
) -> DataFrame:
    """Count departures by delay class for each known station, with country and network rollups."""
    delay_class = delay_class_index("departuredelay")
    stop_stats = connections.groupBy("departurestop").agg(
        count("*").alias("n_departures"),
        *[
            count_if(delay_class == index).alias(name)
            for index, name in enumerate(_CLASS_COUNT_COLUMNS)
        ],
        F.sum("departuredelay").alias("total_delay"),
        F.max("departuredelay").alias("max_delay"),
    )
    count_cols = ["n_departures", *_CLASS_COUNT_COLUMNS]
    return (
        stop_stats.join(
            stations.selectExpr("id AS departurestop", "country"), "departurestop"
        )
        .rollup("country", "departurestop")
        .agg(
            expr(
                "array('station', 'country', 'network')[bit_count(grouping_id())] AS scope"
            ),
            *[F.sum(name).alias(name) for name in (*count_cols, "total_delay")],
            F.max("max_delay").alias("max_delay"),
        )
        .selectExpr(
            "scope",
            "coalesce(departurestop, country, '') AS area",
            *count_cols,
            "total_delay / n_departures AS mean_delay",
            "max_delay",
        )
    )


def build_delay_heatmap(events: DataFrame) -> DataFrame:
    """Compute the mean delay, exact median delay and late share of connection events by train type, weekday and hour.

    The median comes from a histogram, so each window partition has one row per distinct delay, not per departure.
    """
    group_cols = ["traintype", "departure_dow", "departure_hour"]
    group_window = Window.partitionBy(group_cols)
    histogram = (
        events.groupBy(*group_cols, "departuredelay")
        .agg(count("*").alias("n"))
        .withColumns(
            {
                "up_to": F.sum("n").over(group_window.orderBy("departuredelay")),
                "total": F.sum("n").over(group_window),
                "is_late": is_late("departuredelay"),
            }
        )
    )
    # The median falls within one histogram bin or exactly between two, in which case they are averaged.
    return histogram.groupBy(group_cols).agg(
        F.sum("n").alias("n_departures"),
        expr("sum(departuredelay * n) / sum(n) AS mean_delay"),
        expr(
            "avg(departuredelay) FILTER (WHERE total BETWEEN 2 * (up_to - n) AND 2 * up_to) AS median_delay"
        ),
        expr("sum(IF(is_late, n, 0)) / sum(n) AS late_share"),
    )


def compute_segment_delays(connections: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the length, scheduled duration and added delay of each directed segment between known stations."""
    segments = (
        connections.withColumn("ride", seconds_between("departuretime", "arrivaltime"))
        .groupBy("departurestop", "arrivalstop")
        .agg(
            count("*").alias("n_connections"),
            expr("avg(arrivaldelay - departuredelay) AS mean_gain"),
            expr("count_if(arrivaldelay > departuredelay) / count(*) AS gain_share"),
            expr("avg(ride) FILTER (WHERE ride > 0) AS mean_ride_seconds"),
        )
    )
    length_km = great_circle_km(
        "departure_longitude",
        "departure_latitude",
        "arrival_longitude",
        "arrival_latitude",
    )
    return (
        segments.join(alias_station_columns(stations, "departure"), "departurestop")
        .join(alias_station_columns(stations, "arrival"), "arrivalstop")
        .select(
            *segments.columns[:2],
            "departure",
            "arrival",
            length_km.alias("length_km"),
            *segments.columns[2:],
        )
    )


def compute_route_rolling_punctuality(
    connections: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Compute each route's daily mean delay and rolling metrics over the preceding ``lookback_days`` calendar days."""
    daily_stats = connections.groupBy(
        "route", calendar_day("departuretime").alias("travel_day")
    ).agg(
        count("*").alias("departures"),
        F.sum("departuredelay").alias("delay"),
        count_if(is_late("departuredelay")).alias("late"),
    )
    lookback_window = (
        Window.partitionBy("route")
        .orderBy(unix_date("travel_day"))
        .rangeBetween(-lookback_days, -1)
    )
    rolling_sums = {
        f"prior_{name}": F.sum(name).over(lookback_window)
        for name in ("departures", "delay", "late")
    }
    return daily_stats.withColumns(rolling_sums).selectExpr(
        "route",
        "travel_day",
        "departures AS n_departures",
        "delay / departures AS mean_delay",
        "coalesce(prior_departures, 0) AS prior_departures",
        "prior_delay / prior_departures AS prior_mean_delay",
        "prior_late / prior_departures AS prior_late_share",
    )


def rank_worst_routes(connections: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` routes by late departures per week and train type, breaking ties by fewest departures."""
    weekly_stats = (
        connections.groupBy(week_start("departuretime").alias("week_start"), "route")
        .agg(
            count("*").alias("n_departures"),
            count_if(is_late("departuredelay")).alias("n_late"),
        )
        .filter("n_late > 0")
        .withColumn("traintype", train_type("route"))
    )
    ranked = top_n_per_key(
        weekly_stats,
        ["week_start", "traintype"],
        [desc("n_late"), "n_departures", "route"],
        top_n,
    )
    return ranked.select(
        "week_start", "traintype", "place", "route", "n_departures", "n_late"
    )
