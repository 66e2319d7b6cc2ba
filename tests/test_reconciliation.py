"""Tests for the correctness and shuffle cost of reconciling a small refetch. The malformed page is synthetic."""

from datetime import timedelta

from railcast.operators import joins
from railcast.plans.loading import refetch_reconcile
from tests.comparison import assert_same_rows, run_reference_query, collect_sorted
from tests.railway import (
    make_timestamp,
    log_line,
    make_connections_page,
    page_path,
    report,
    make_train_run,
    write_dataset,
)
from tests.running import recorded_stages

START_TIMES = [
    make_timestamp("05:00") + timedelta(minutes=10 * train) for train in range(40)
]
TRAIN_RUNS = [
    make_train_run("ABCDEFGHIJK", start, f"XP{train}")
    for train, start in enumerate(START_TIMES)
]


def pages(payloads: list[str]) -> list[dict]:
    return [
        {
            "page_path": page_path(start_time),
            "landed_at": start_time,
            "page_json": payload,
        }
        for start_time, payload in zip(START_TIMES, payloads)
    ]


def make_log_rows(legs: list[dict]) -> list[dict]:
    return [
        {"line_no": line_no, "line_json": log_line(report(leg))}
        for line_no, leg in enumerate(legs)
    ]


def test_empty_refetched_page_deletes_its_run_and_joins_skip_unchanged_runs(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    data_dir = write_dataset(
        tmp_path,
        timetable_pages=pages([make_connections_page(*legs) for legs in TRAIN_RUNS]),
        feedback_lines=make_log_rows([TRAIN_RUNS[0][0], TRAIN_RUNS[5][0]]),
        refetched_pages=pages(
            [
                make_connections_page(),
                "<html>",
                make_connections_page(*TRAIN_RUNS[2][1:]),
            ]
        ),
        refetched_lines=make_log_rows(
            [TRAIN_RUNS[0][0], TRAIN_RUNS[5][0], TRAIN_RUNS[2][3], TRAIN_RUNS[2][3]]
        ),
    )
    with recorded_stages(spark) as stages:
        changes_df = refetch_reconcile(spark, data_dir)
    assert_same_rows(changes_df, run_reference_query("refetch_reconcile", data_dir))
    assert collect_sorted(
        changes_df.filter("table_name = 'connection'"), "vehicle", "n_removed"
    ) == [("XP0", 10), ("XP2", 1)]
    assert sum(stage.rows_shuffled for stage in stages) / sum(map(len, TRAIN_RUNS)) < 10
