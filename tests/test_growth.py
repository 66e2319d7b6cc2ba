"""Scalability tests for shuffle volume and rows per task when no join side is small enough to broadcast."""

from datetime import timedelta

import pytest

from railcast.operators import joins, ordered
from railcast.plans.catalog import discover_jobs
from railcast.storage import table
from tests.comparison import assert_same_rows, run_reference_query
from tests.railway import (
    make_timestamp,
    make_connections_page,
    page_path,
    report,
    make_train_run,
    station,
    write_dataset,
)
from tests.running import StageMetrics, recorded_stages

STOPS = "ABCDEFGHIJ"
TIMETABLE = [
    leg | {"departuredelay": 200.0 * (train % 3)}
    for day in (0, 1, 10)
    for train in range(60)
    for leg in make_train_run(
        "ABCDEFGHAIJ",
        make_timestamp("05:00", day) + timedelta(minutes=7 * (train % 58)),
        f"XP{train}",
    )
]
ROWS_PER_TASK = 50


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    revised_page = make_connections_page(
        TIMETABLE[-1] | {"departuredelay": 1.0},
        TIMETABLE[-2],
        TIMETABLE[-3] | {"id": "new"},
    )
    return write_dataset(
        tmp_path_factory.mktemp("timetable"),
        rail_connections=TIMETABLE,
        rail_stations=[station(stop) for stop in STOPS],
        crowding_reports=[report(leg) for leg in TIMETABLE[::73]],
        timetable_pages=[
            {
                "page_path": page_path(make_timestamp("08:00", 10)),
                "landed_at": make_timestamp("08:10", 10),
                "page_json": revised_page,
            }
        ],
    )


@pytest.fixture
def stages_of(spark, data_dir, configure, monkeypatch):
    """Return a helper that runs a job, checks it against an optional reference query and returns its stage metrics."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", len(STOPS))

    def collect_stage_metrics(
        job_name: str, query_name: str | None
    ) -> list[StageMetrics]:
        with recorded_stages(spark) as stages:
            result = discover_jobs()[job_name](spark, data_dir).toArrow()
        assert result.num_rows
        if query_name:
            assert_same_rows(result, run_reference_query(query_name, data_dir))
        return stages

    return collect_stage_metrics


def get_shuffle_ratio(stages: list[StageMetrics]) -> float:
    return sum(stage.rows_shuffled for stage in stages) / len(TIMETABLE)


def get_max_rows_per_task(stages: list[StageMetrics]) -> float:
    return max(stage.rows_received / stage.tasks for stage in stages if stage.tasks)


def test_deduplication_shuffles_once_with_bounded_task_size(stages_of):
    stages = stages_of("dedup_last_physical", "dedup_last_physical")
    _import_stage, *dedup_stages = [
        stage for stage in stages if stage.rows_received > len(TIMETABLE) / 2
    ]
    assert len(dedup_stages) == 1
    assert get_max_rows_per_task(dedup_stages) <= ROWS_PER_TASK


def test_upsert_shuffles_only_import_and_rewritten_date_partition(
    stages_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert (
        1
        <= get_shuffle_ratio(stages_of("upsert_connections", "upsert_connections"))
        < 1.5
    )


def test_retention_shuffles_timetable_once_per_rewrite(stages_of, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    # The import, deduplication and two hop tables each shuffle the timetable once; the merge shuffles one date.
    assert get_shuffle_ratio(stages_of("warehouse_retention", None)) < 5


def test_retention_does_not_shuffle_clustered_import_or_unreported_runs(
    stages_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(table, "MIN_ROWS_PER_FILE", 100)
    full_shuffles = [
        stage
        for stage in stages_of("warehouse_retention", None)
        if get_shuffle_ratio([stage]) > 0.5
    ]
    assert len(full_shuffles) == 1, "only the fingerprints of the movements"


def test_hop_distances_shuffle_only_reported_runs(stages_of):
    assert get_shuffle_ratio(stages_of("hop_distances", "hop_distances")) < 0.5


def test_transfers_shuffle_each_connection_arrival_and_departure_once(stages_of):
    assert (
        3 <= get_shuffle_ratio(stages_of("missed_transfers", "missed_transfers")) < 3.6
    )


@pytest.mark.parametrize(
    "name",
    ["station_vocabulary", "distance_matrix", "attach_distance_matrix", "mean_impute"],
)
def test_hop_matrix_task_count_scales_with_timetable_size(stages_of, name):
    full_timetable_stages = [
        stage
        for stage in stages_of(name, name)
        if stage.rows_received >= len(TIMETABLE)
    ]
    assert get_max_rows_per_task(full_timetable_stages) < 1.1 * ROWS_PER_TASK


def test_scoring_departures_adds_no_shuffle_after_feature_computation(stages_of):
    stages = stages_of("crowding_for_all_departures", None)
    n_large_shuffles = sum(
        stage.rows_shuffled > 0.8 * len(TIMETABLE) for stage in stages
    )
    assert (
        n_large_shuffles == 2
    ), "once for the training rows and once for all departures"


def test_departure_features_task_count_scales_with_timetable_size(stages_of):
    stages = stages_of("all_departure_features", "all_departure_features")
    assert 1 <= get_shuffle_ratio(stages) < 1.1
    assert get_max_rows_per_task(stages) <= ROWS_PER_TASK
