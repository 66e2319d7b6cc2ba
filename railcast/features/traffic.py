"""Station traffic features, measured in number of departures.

The ``*_traffic`` functions return a ``freq`` for each ``departurestop`` in the stations table, ready to join to runs.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, lit

from railcast.operators.joins import broadcast_if_small
from railcast.storage.scratch import materialize


def compute_station_frequency(connections: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the name and total departure count of each known station."""
    departures = connections.groupBy("departurestop").agg(count("*").alias("freq"))
    station_names = stations.selectExpr("id AS departurestop", "stationname")
    return departures.join(station_names, "departurestop").select(
        "departurestop", "stationname", "freq"
    )


def compute_total_traffic(
    connections: DataFrame, stations: DataFrame, counting: Column | None = None
) -> DataFrame:
    """Count departures per station. If ``counting`` is given, count only matching rows, so ``freq`` may be 0."""
    freq = count("*") if counting is None else count_if(counting)
    traffic = _filter_known_stations(
        connections.groupBy("departurestop").agg(freq.alias("freq")), stations
    )
    return broadcast_if_small(traffic, bounded_by=stations)


def compute_prior_traffic(connections: DataFrame, stations: DataFrame) -> DataFrame:
    """Count each station's departures before each ``departuredate``, using only data known at the start of that day."""
    daily_counts = _filter_known_stations(
        connections.groupBy("departurestop", "departuredate").count(), stations
    )
    prior_days = (
        Window.partitionBy("departurestop")
        .orderBy("departuredate")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    traffic = daily_counts.withColumn(
        "freq", coalesce(F.sum("count").over(prior_days), lit(0))
    ).drop("count")
    return broadcast_if_small(materialize(traffic))


def _filter_known_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    return df.join(
        stations.selectExpr("id AS departurestop"), "departurestop", "left_semi"
    )
