"""Property-based tests comparing hop distances and profiles against a pure-Python reference implementation."""

from collections import Counter
from datetime import timedelta
from statistics import mean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railcast.features.hops import hop_distances
from railcast.features.profiles import (
    PROFILE_COLUMNS,
    compute_reported_profiles,
    compute_profiles_from_hops,
)
from railcast.features.traffic import compute_total_traffic
from tests.comparison import collect_sorted
from tests.railway import (
    make_timestamp,
    connection,
    create_connections_df,
    report,
    create_reports_df,
    station,
    create_stations_df,
)

KNOWN_STOPS = "ABCD"

# Tuples of (stop, route, minute, has_trip, is_reported). Small value ranges make repeated stops and ties common.
departures = st.tuples(
    st.sampled_from("ABCDX"),
    st.sampled_from("12"),
    st.integers(0, 5),
    st.booleans(),
    st.booleans(),
)
timetables = st.lists(departures, min_size=12, max_size=30).filter(
    lambda rows: any(all(row[3:]) for row in rows)
)


def _compute_reference_hops(
    legs: list[dict], reported_legs: list[dict]
) -> dict[tuple, list[tuple]]:
    """Map each reported (stop, route) that has a trip to the (stop, hop distance) of every departure on its route."""

    def get_stop_position(stop: str, route: str) -> int:
        stop_by_sort_key = {
            (leg["departuretime"], leg["id"]): leg["departurestop"]
            for leg in legs
            if leg["route"] == route
        }
        first_sort_key = min(
            sort_key
            for sort_key, leg_stop in stop_by_sort_key.items()
            if leg_stop == stop
        )
        return sum(sort_key < first_sort_key for sort_key in stop_by_sort_key)

    def get_stop_route_keys(rows: list[dict]) -> list[tuple]:
        return [(row["departurestop"], row["route"]) for row in rows]

    return {
        boarding: [
            (key[0], get_stop_position(*key) - get_stop_position(*boarding))
            for key in get_stop_route_keys(legs)
            if key[1] == boarding[1]
        ]
        for boarding in set(get_stop_route_keys(reported_legs))
        & set(get_stop_route_keys([leg for leg in legs if leg["trip"]]))
    }


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(timetables)
def test_hops_and_both_profile_implementations_match_reference(spark, timetable):
    legs = [
        connection(
            stop,
            "Z",
            make_timestamp("08:00") + timedelta(minutes=minute),
            route,
            id=str(i),
            trip="t" * has_trip,
        )
        for i, (stop, route, minute, has_trip, _) in enumerate(timetable)
    ]
    reported_legs = [
        leg for leg, (*_, is_reported) in zip(legs, timetable) if is_reported
    ]
    connections_df = create_connections_df(spark, legs)
    reports_df = create_reports_df(spark, list(map(report, reported_legs)))
    expected_hops = _compute_reference_hops(legs, reported_legs)
    departure_counts = Counter(leg["departurestop"] for leg in legs)

    hops_df = hop_distances(connections_df, reports_df)
    expected_hop_rows = sorted(
        (*boarding, *hop)
        for boarding, targets in expected_hops.items()
        for hop in targets
    )
    assert (
        collect_sorted(hops_df, "stationfrom", "vehicle", "stationto", "distance")
        == expected_hop_rows
    )

    expected_profiles = []
    for boarding, targets in sorted(
        item for item in expected_hops.items() if item[0][0] in KNOWN_STOPS
    ):
        known_targets = [
            (departure_counts[stop], distance)
            for stop, distance in targets
            if stop in KNOWN_STOPS
        ]
        traffic_ahead = sum(count for count, distance in known_targets if distance > 0)
        weighted_traffic = sum(
            count / distance for count, distance in known_targets if distance
        )
        weighted_traffic_ahead = sum(
            count / distance for count, distance in known_targets if distance > 0
        )
        profile = (
            traffic_ahead,
            weighted_traffic,
            weighted_traffic_ahead,
            mean(distance for _, distance in known_targets),
        )
        expected_profiles.append(pytest.approx((*boarding, *profile)))
    traffic_df = compute_total_traffic(
        connections_df, create_stations_df(spark, list(map(station, KNOWN_STOPS)))
    )
    for profiles_df in (
        compute_reported_profiles(connections_df, reports_df, traffic_df),
        compute_profiles_from_hops(hops_df, traffic_df),
    ):
        assert (
            collect_sorted(profiles_df, "departurestop", "route", *PROFILE_COLUMNS)
            == expected_profiles
        )
