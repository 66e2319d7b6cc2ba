"""Build feature tables by enriching connections with calendar fields, station names and run profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth, expr, hour, month

from railcast.features.hops import match_reports
from railcast.features.profiles import (
    PROFILE_COLUMNS,
    attach_connection_profiles,
    join_reports_with_profiles,
)
from railcast.features.traffic import compute_total_traffic
from railcast.functions import clock
from railcast.functions.delays import delay_category
from railcast.functions.text import train_type
from railcast.operators.joins import broadcast_if_small, skew_aware_join
from railcast.schemas import STOP_CALL_KEY, CONNECTION_SCHEMA

FEATURES = [
    *CONNECTION_SCHEMA.names,
    *("month", "day", "dow", "hour", "quarter"),
    *("departurename", "arrivalname", "traintype"),
    *PROFILE_COLUMNS,
    *("am_weighted_freqs", "before_noon", "morning_commute", "evening_commute"),
]
OCCUPANCY_FEATURES = ["occupancy", "useragent", *FEATURES]
DELAY_FEATURES = [*FEATURES, "delay_category"]


def occupancy_features(
    connections: DataFrame,
    stations: DataFrame,
    reports: DataFrame,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return one row per report and matching connection, labelled with the reported ``occupancy``.

    Duplicate reports are kept, and reports whose boarding has no profile are dropped. If ``profiles`` is
    omitted, it is computed from the input tables.
    """
    return _build_reported_departure_features(
        connections, stations, reports, profiles
    ).selectExpr(*OCCUPANCY_FEATURES)


def delay_features(
    connections: DataFrame,
    stations: DataFrame,
    reports: DataFrame,
    profiles: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of :func:`occupancy_features`, labelled with the connection's ``delay_category`` instead."""
    return _build_reported_departure_features(
        connections, stations, reports, profiles
    ).selectExpr(*DELAY_FEATURES)


def build_departure_features(
    connections: DataFrame,
    stations: DataFrame,
    profiles: DataFrame | None = None,
    require_trip: bool = False,
) -> DataFrame:
    """Build the :func:`delay_features` columns for every connection with a profile, whether reported or not.

    If ``profiles`` is omitted, this covers every departure from a known station, or with ``require_trip`` only those
    whose stop call has a trip. In that case, each output partition holds few dates.
    """
    if profiles is None:
        departures = attach_connection_profiles(
            connections, compute_total_traffic(connections, stations), require_trip
        )
    else:
        departures = skew_aware_join(connections, profiles, STOP_CALL_KEY)
    return _add_feature_columns(departures, stations).selectExpr(*DELAY_FEATURES)


def _build_reported_departure_features(
    connections: DataFrame,
    stations: DataFrame,
    reports: DataFrame,
    profiles: DataFrame | None,
) -> DataFrame:
    if profiles is None:
        return _add_feature_columns(
            join_reports_with_profiles(
                connections, reports, compute_total_traffic(connections, stations)
            ),
            stations,
        )
    return _add_feature_columns(
        skew_aware_join(match_reports(reports, connections), profiles, STOP_CALL_KEY),
        stations,
    )


def _add_feature_columns(departures: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the remaining feature columns to connections with a profile. Calendar fields use the stored time."""
    time_col = "departuretime"
    station_names = broadcast_if_small(stations.select("id", "stationname"))
    enriched = (
        departures.join(
            station_names.toDF("departurestop", "departurename"),
            "departurestop",
            "left",
        )
        .join(station_names.toDF("arrivalstop", "arrivalname"), "arrivalstop", "left")
        .withColumns(
            {
                "month": month(time_col),
                "day": dayofmonth(time_col),
                "dow": clock.day_of_week(time_col),
                "hour": hour(time_col),
                "quarter": clock.quarter_hour(time_col),
                "traintype": train_type("route"),
                "before_noon": clock.is_before_noon(time_col).cast("int"),
                "morning_commute": clock.is_commute(
                    time_col, clock.MORNING_COMMUTE
                ).cast("int"),
                "evening_commute": clock.is_commute(
                    time_col, clock.EVENING_COMMUTE
                ).cast("int"),
                "delay_category": delay_category("departuredelay"),
            }
        )
    )
    # Commuters travel towards busy stations before noon and away from them after. Subtracting from 0 avoids -0.0.
    return enriched.withColumn(
        "am_weighted_freqs",
        expr("IF(before_noon = 1, weighted_freqs, 0 - weighted_freqs)"),
    )
