"""Tests for the graph jobs, with dense brute-force reference implementations."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from railcast.analytics import network
from tests.comparison import collect_sorted
from tests.railway import make_timestamp, connection, create_connections_df

JOBS = [
    "network_min_hops",
    "station_importance",
    "network_islands",
    "earliest_arrivals",
]


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def connections(data_dir):
    return pq.read_table(f"{data_dir}/rail_connections.parquet").to_pylist()


def _build_adjacency_matrix(connections) -> tuple[list[str], np.ndarray]:
    stops = sorted(
        {
            row[column]
            for row in connections
            for column in ("departurestop", "arrivalstop")
        }
    )
    edge_counts = np.zeros((len(stops), len(stops)))
    for row in connections:
        edge_counts[
            stops.index(row["departurestop"]), stops.index(row["arrivalstop"])
        ] += 1
    return stops, edge_counts


def _compute_shortest_distances(adjacency: np.ndarray) -> np.ndarray:
    distances = np.where(adjacency > 0, 1, np.inf)
    np.fill_diagonal(distances, 0)
    for via in range(len(adjacency)):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])
    return distances


def test_earliest_arrival_prefers_later_express_over_earlier_slow_train(spark):
    timetable = [
        connection(
            "A", "B", make_timestamp("06:59"), arrivaltime=make_timestamp("07:01")
        ),
        connection(
            "A", "B", make_timestamp("07:00"), arrivaltime=make_timestamp("08:00")
        ),
        connection(
            "A", "B", make_timestamp("07:10"), arrivaltime=make_timestamp("07:30")
        ),
        connection(
            "B", "C", make_timestamp("07:30"), arrivaltime=make_timestamp("07:30")
        ),
        connection(
            "C", "D", make_timestamp("07:40"), arrivaltime=make_timestamp("07:39")
        ),
        connection(
            "C", "E", make_timestamp("23:50"), arrivaltime=make_timestamp("00:10", 1)
        ),
    ]
    arrivals_df = network.earliest_arrivals(
        create_connections_df(spark, timetable), origin="A"
    )
    expected = [
        ("B", make_timestamp("07:30")),
        ("C", make_timestamp("07:30")),
        ("E", make_timestamp("00:10", 1)),
    ]
    assert collect_sorted(arrivals_df, "stop", "earliest_arrival") == expected
