"""Tests for hop distances and features, covering hand-computed results and physical query plans."""

import re
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from railcast.analytics.feeds import build_fetch_plan
from railcast.features import export, matrix, tables
from railcast.features.events import connection_events
from railcast.features.hops import hop_distances
from railcast.plans import features as jobs
from railcast.plans.learning import mean_impute
from railcast.schemas import PAGE_SCHEMA
from railcast.sources.dataset import Dataset
from railcast.storage.table import Table
from railcast.warehouse import views
from tests.comparison import (
    assert_same_rows,
    run_reference_query,
    get_final_plan,
    collect_sorted,
)
from tests.railway import (
    make_timestamp,
    connection,
    create_connections_df,
    create_df,
    page_path,
    report,
    create_reports_df,
    make_train_run,
    station,
    create_stations_df,
    write_dataset,
)
from tests.running import stopped_at

# The run is A -> B -> A -> C -> D. Its stop list is A, B, A, C, because nothing departs from D.
RUN_WITH_REPEATED_STOP = make_train_run("ABACD", make_timestamp("07:40"))
REPORT_AT_B = report(RUN_WITH_REPEATED_STOP[1])


@pytest.fixture
def line(spark):
    return create_connections_df(spark, RUN_WITH_REPEATED_STOP)


@pytest.fixture
def stations(spark):
    return create_stations_df(spark, [station(stop) for stop in "ABCD"])


def test_repeated_stop_is_counted_twice_at_its_first_position(spark, line):
    hops_df = hop_distances(line, create_reports_df(spark, [REPORT_AT_B] * 2))
    assert collect_sorted(hops_df, "stationto", "distance") == [
        ("A", -1),
        ("A", -1),
        ("B", 0),
        ("C", 2),
    ]


def test_each_report_produces_expected_feature_row(spark, line, stations):
    features_df = tables.occupancy_features(
        line, stations, create_reports_df(spark, [REPORT_AT_B] * 2)
    )
    expected = {
        "distance": 0,
        "absolute_freqs": 1,
        "weighted_freqs": -3.5,
        "weighted_positive_freqs": 0.5,
    }
    expected |= {
        "am_weighted_freqs": -3.5,
        "month": 10,
        "day": 7,
        "dow": 1,
        "hour": 7,
        "quarter": 45,
    }
    expected |= {
        "before_noon": 1,
        "morning_commute": 1,
        "evening_commute": 0,
        "traintype": "XP",
        "arrivalname": "A",
    }
    assert [row.asDict() for row in features_df.select(*expected).collect()] == [
        expected
    ] * 2


def test_unknown_station_keeps_its_position_but_is_excluded_as_boarding_stop(
    spark, line
):
    stations_without_a_df = create_stations_df(spark, [station(stop) for stop in "BCD"])
    features_df = tables.occupancy_features(
        line,
        stations_without_a_df,
        create_reports_df(spark, list(map(report, RUN_WITH_REPEATED_STOP[:2]))),
    )
    assert collect_sorted(
        features_df, "departurestop", "arrivalname", "distance", "weighted_freqs"
    ) == [("B", None, 1, 0.5)]


def test_report_requires_trip_at_boarding_stop(spark):
    legs = [
        leg | {"trip": ""} if leg["departurestop"] == "B" else leg
        for leg in RUN_WITH_REPEATED_STOP
    ]
    assert hop_distances(
        create_connections_df(spark, legs), create_reports_df(spark, [REPORT_AT_B])
    ).isEmpty()


def test_hop_distances_are_antisymmetric(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    distances = {
        tuple(hop): distance
        for *hop, distance in hop_distances(
            dataset.connections, dataset.reports
        ).collect()
    }
    reverse_distances = {
        (target, origin, *rest): -distance
        for (origin, target, *rest), distance in distances.items()
    }
    bidirectional_hops = distances.keys() & reverse_distances.keys()
    assert any(distances[hop] for hop in bidirectional_hops)
    assert all(distances[hop] == reverse_distances[hop] for hop in bidirectional_hops)


def test_wide_matrix_has_nulls_or_fill_values_for_stops_on_other_lines(spark):
    other_line = make_train_run("EF", make_timestamp("09:00"), "LO2")
    hops_df = hop_distances(
        create_connections_df(spark, RUN_WITH_REPEATED_STOP + other_line),
        create_reports_df(spark, [REPORT_AT_B, report(*other_line)]),
    )
    hop_matrix = matrix.HopMatrix.build(
        hops_df,
        create_stations_df(spark, [station(stop, f"St. {stop}") for stop in "ABCDE"]),
    )
    assert collect_sorted(hop_matrix.vocabulary) == [
        (n, f"St. {stop}") for n, stop in enumerate("ABCE")
    ]
    assert collect_sorted(hop_matrix.wide(), "stationfrom", "distances") == [
        ("B", [-1, 0, 2, None]),
        ("E", [None, None, None, 0]),
    ]

    sparse_df = matrix.build_matrix_rows(hop_matrix.cells, "column_index").select(
        "stationfrom", "cells"
    )
    dense_df = matrix.densify_rows(
        sparse_df,
        hop_matrix.vocabulary.withColumn("fill_value", lit(-1e-7)).filter(
            "column_index > 1"
        ),
    )
    assert collect_sorted(dense_df) == [("B", [2, -1e-7]), ("E", [-1e-7, 0])]


def test_matrix_with_over_five_thousand_stations_is_stored_and_imputed(spark, tmp_path):
    # The long run is the training data. Ten days later, a short run visits its last stop and one unseen in training.
    stops = [f"{n:04}" for n in range(5_001)]
    long_run = [
        connection(stop, "end", make_timestamp("08:00") + timedelta(seconds=n))
        for n, stop in enumerate(stops)
    ]
    short_run = [
        connection(stop, "end", make_timestamp(time, 10))
        for stop, time in (("0", "08:00"), (stops[-1], "08:10"))
    ]
    input_tables = {
        "rail_connections": long_run + short_run,
        "crowding_reports": [report(long_run[0]), report(short_run[0])],
    }
    data_dir = write_dataset(
        tmp_path / "data",
        rail_stations=[station(stop) for stop in ["0", *stops]],
        **input_tables,
    )

    def read_sorted_rows(table_name: str, *columns: str) -> list[tuple]:
        return sorted(
            map(
                tuple,
                Table(spark, str(tmp_path / table_name))
                .read()
                .select(*columns)
                .collect(),
            )
        )

    jobs.distance_matrix(spark, data_dir, str(tmp_path))
    assert read_sorted_rows(
        "distance_matrix_vocabulary", "column_index", "stationname"
    ) == list(enumerate(["0", *stops]))
    expected = [("0", [0, *[None] * 5_000, 1]), ("0000", [None, *range(5_001)])]
    assert read_sorted_rows("distance_matrix", "stationfrom", "distances") == expected
    mean_impute(spark, data_dir, str(tmp_path))
    assert read_sorted_rows(
        "filled_matrix_vocabulary", "element", "stationname"
    ) == list(enumerate(stops))
    assert read_sorted_rows("filled_matrix", "is_train", "distances") == [
        (False, [*range(5_000), 1]),
        (True, [*range(5_001)]),
    ]


def test_export_contains_all_rows_in_sort_order(spark, awkward_dir):
    exported = (
        jobs.export_sorted_features(spark, awkward_dir).toArrow().sort_by("position")
    )
    sort_keys = [
        tuple(row.values())
        for row in exported.select(export.FEATURE_EXPORT_ORDER).to_pylist()
    ]
    assert exported["position"].to_pylist() == list(range(1, len(sort_keys) + 1))
    assert sort_keys == sorted(sort_keys)
    actual = exported.drop_columns("position")
    assert_same_rows(
        actual,
        run_reference_query("occupancy_features", awkward_dir).select(
            actual.column_names
        ),
    )


def test_export_distributes_skewed_sort_key_across_files(spark, tmp_path):
    export.export_sorted(
        spark.range(4_000).selectExpr("IF(id % 2 = 0, 1000, id) AS key"),
        ["key"],
        f"{tmp_path}/out",
    )
    parts = [
        pq.read_table(file) for file in sorted(Path(tmp_path, "out").glob("*/part-*"))
    ]
    sort_keys = pa.concat_tables(parts)["key"].to_pylist()
    assert sort_keys == sorted(sort_keys)
    assert max(part.num_rows for part in parts) < 1_000


def test_interrupted_export_keeps_previous_output_and_can_be_retried(spark, tmp_path):
    export.export_sorted(spark.range(1), ["id"], str(tmp_path))
    with stopped_at(f"file:{tmp_path}"):
        export.export_sorted(spark.range(5, 7), ["id"], str(tmp_path))
    assert collect_sorted(export.read_export(spark, str(tmp_path))) == [(1, 0)]
    export.export_sorted(spark.range(5, 7), ["id"], str(tmp_path))
    assert collect_sorted(export.read_export(spark, str(tmp_path))) == [(1, 5), (2, 6)]


def test_view_over_parquet_files_reflects_appended_data(
    spark, tmp_path, line, stations
):
    path = str(tmp_path / "connections")
    line.write.parquet(path)
    views.publish_view(
        views.CONNECTION_EVENTS_VIEW,
        connection_events(spark.read.parquet(path), stations),
        path,
    )
    line.write.mode("append").parquet(path)
    assert views.read_view(spark, views.CONNECTION_EVENTS_VIEW).count() == 8


def test_fetch_plan_respects_time_range_and_force_flag(spark):
    pages_df = create_df(
        spark,
        [
            {
                "page_path": page_path(make_timestamp("00:10")),
                "landed_at": make_timestamp("00:20"),
            }
        ],
        PAGE_SCHEMA,
    )
    assert collect_sorted(
        build_fetch_plan(pages_df, make_timestamp("00:00"), make_timestamp("00:21")),
        "slot",
    ) == [(make_timestamp("00:00"),), (make_timestamp("00:20"),)]
    assert collect_sorted(
        build_fetch_plan(
            pages_df, make_timestamp("00:00"), make_timestamp("00:20"), force=True
        ),
        "slot",
    ) == [(make_timestamp("00:00"),), (make_timestamp("00:10"),)]
    assert build_fetch_plan(
        pages_df, make_timestamp("00:20"), make_timestamp("00:00")
    ).isEmpty()


def test_run_profile_prunes_columns_and_shuffles_each_input_once(
    spark, small_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(jobs.run_profile(spark, small_dir))
    run_exchanges = re.findall(r"Exchange hashpartitioning\([^)]*route", plan)
    assert len(run_exchanges) == 2, "once the connections and once the reports"
    assert not re.search("arrivaltime|Python|Cartesian|NestedLoop", plan)


def test_feature_table_shuffles_connections_once(spark, small_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_final_plan(jobs.occupancy_features(spark, small_dir))
    scans = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert (
        sum("route" in columns for columns in scans) == 1
    ), "the only other scan counts departures per stop"
    assert not re.search(r"Exchange hashpartitioning\(arrivalstop", plan)


def test_skewed_boarding_key_triggers_skew_join_with_reports(
    spark, small_dir, eager_skew_splitting
):
    dataset = Dataset(spark, small_dir)
    hot_row = tables.occupancy_features(
        dataset.connections, dataset.stations, dataset.reports
    ).first()
    boarding_key = {
        "stationfrom": hot_row.departurestop,
        "vehicle": hot_row.route,
        "traveldate": hot_row.departuredate,
    }
    skewed_df = dataset.reports.withColumns(
        {name: lit(value) for name, value in boarding_key.items()}
    )
    skewed_df = skewed_df.withColumn(
        "useragent",
        expr("explode(transform(sequence(1, 20), n -> md5(n || querytime)))"),
    )
    reports_df = dataset.reports.union(skewed_df).repartition(8)
    plan = get_final_plan(
        tables.occupancy_features(dataset.connections, dataset.stations, reports_df)
    )
    assert re.search(r"Join\(skew=true\) \[_fingerprint", plan)
