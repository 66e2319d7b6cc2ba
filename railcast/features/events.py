"""Denormalized connection events for dashboards."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, hour, lit, month

from railcast.functions.clock import day_of_week
from railcast.functions.geo import coordinate_text
from railcast.functions.text import train_type
from railcast.schemas import CONNECTION_SCHEMA

# Stored timestamps are interpreted as Central European Time without daylight saving time.
STORED_UTC_OFFSET = timedelta(hours=1)


def connection_events(
    connections: DataFrame,
    stations: DataFrame,
    utc_offset: timedelta = STORED_UTC_OFFSET,
) -> DataFrame:
    """Enrich connections between known stations with both stations' attributes, calendar fields and train type.

    The ``_local`` timestamps and ``departure_hour`` use the stored time minus ``utc_offset``. The other
    calendar fields use the stored time.
    """
    arrival_stations = alias_station_columns(stations, "arrival")
    departure_stations = alias_station_columns(stations, "departure")
    local_times = {
        f"{time_col}_local": col(time_col) - lit(utc_offset)
        for time_col in ("departuretime", "arrivaltime")
    }
    return (
        connections.join(arrival_stations, "arrivalstop")
        .join(departure_stations, "departurestop")
        .withColumns(local_times)
        .select(
            *CONNECTION_SCHEMA.names,
            *local_times,
            *arrival_stations.columns[1:],
            month("departuretime").alias("departure_month"),
            dayofmonth("departuretime").alias("departure_day"),
            day_of_week("departuretime").alias("departure_dow"),
            hour("departuretime_local").alias("departure_hour"),
            *departure_stations.columns[1:],
            train_type("route").alias("traintype"),
        )
    )


def alias_station_columns(stations: DataFrame, prefix: str) -> DataFrame:
    """Alias the station columns with ``prefix`` ("arrival" or "departure"), placing the join key first."""
    return stations.selectExpr(
        f"id AS {prefix}stop",
        f"stationname AS {prefix}",
        *[
            f"{name} AS {prefix}_{name}"
            for name in ("longitude", "latitude", "country")
        ],
    ).withColumns(
        {
            f"{prefix}_{axis}_str": coordinate_text(f"{prefix}_{axis}")
            for axis in ("longitude", "latitude")
        }
    )
