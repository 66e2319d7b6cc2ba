"""End-to-end tests of typical command-line workflows."""

from pathlib import Path

import pandas as pd
import pytest

from railcast.cli import main
from railcast.sources.database import Database
from railcast.storage.table import Table
from tests.comparison import collect_sorted
from tests.railway import (
    make_timestamp,
    make_jsonld_document,
    land,
    log_line,
    make_connections_page,
    page_path,
    report,
    make_train_run,
    station,
    station_entry,
)

pytestmark = pytest.mark.usefixtures("spark")

FIRST, SECOND, THIRD = make_train_run("ABCD", make_timestamp("08:00"))


@pytest.fixture
def output_of(tmp_path):
    def run_command(command: str, *args: str) -> pd.DataFrame:
        main([command, *args, "--output", str(tmp_path / command)])
        return pd.read_parquet(tmp_path / command)

    return run_command


@pytest.fixture
def options(tmp_path):
    """Land and load two connections with crowding reports, and return a builder for CLI directory options."""
    files = {
        page_path(make_timestamp("08:10")): make_connections_page(FIRST, SECOND),
        "stations/stations.json": make_jsonld_document(
            *[station_entry(station(stop)) for stop in "ABCD"]
        ),
        "feedback/monday.ndjson": "\n".join(
            log_line(report(leg)) for leg in (FIRST, SECOND)
        ),
    }
    land(tmp_path / "landing", files)

    def build_options(*names: str) -> list[str]:
        return [f"--{name}={tmp_path / name}" for name in names]

    main(["load", *build_options("landing", "warehouse"), "--strict"])
    return build_options


def test_train_then_score_departures_incrementally(spark, tmp_path, options, output_of):
    output_of("train-delay", *options("warehouse", "model"))
    assert (
        list(output_of("score-delay", *options("warehouse", "model"))["predicted"])
        == ["no_delay"] * 2
    )
    assert len(output_of("crowding-experiment", *options("warehouse"))) == 2
    main(["score-new", *options("warehouse", "model", "predictions")])

    land(
        tmp_path / "landing",
        {
            page_path(make_timestamp("08:20")): make_connections_page(
                THIRD, FIRST | {"departuredelay": 60}
            )
        },
    )
    main(["follow", *options("landing", "warehouse", "checkpoint")])
    assert list(output_of("upsert", *options("landing", "warehouse"))["outcome"]) == [
        "updated"
    ]
    main(["score-new", *options("warehouse", "model", "predictions")])
    predictions_df = Table(spark, str(tmp_path / "predictions")).read()
    assert collect_sorted(predictions_df, "id", "predicted") == [
        (leg["id"], "no_delay") for leg in (FIRST, SECOND, THIRD)
    ]


def test_maintain_warehouse_and_export_to_database(spark, tmp_path, options, output_of):
    missing_pages = output_of(
        "plan-fetch",
        *options("landing"),
        "--start=2024-10-07T08:00",
        "--end=2024-10-07T08:20",
    )
    assert list(missing_pages["page_name"]) == ["2024-10-07T08-00.json"]
    late_files = {
        page_path(make_timestamp("08:00")): make_connections_page(
            THIRD, THIRD | {"id": "coupled"}
        ),
        "stations/stations.json": make_jsonld_document(
            station_entry(station("A", "Renamed"))
        ),
        "south/stations/stations.json": "",
        "feedback/tuesday.ndjson": log_line(report(THIRD)),
    }
    land(tmp_path / "landing", late_files)
    assert output_of("check", *options("landing")).values.tolist() == [
        ["station", "*", "unreadable", 1]
    ]
    assert len(output_of("backfill", *options("landing", "warehouse"))) == 2
    assert sorted(
        output_of("merge-stations", *options("landing", "warehouse"))["outcome"]
    )[2:] == ["absent", "changed"]
    main(["deduplicate", *options("warehouse")])
    main(["refresh-hops", *options("landing", "warehouse")])
    row_counts = output_of("status", *options("warehouse")).set_index("table_name")[
        "n_rows"
    ]
    assert row_counts.to_dict() == {
        "connection": 3,
        "station": 4,
        "occupancy": 3,
        "distance": 9,
    }

    database = Database.configured(spark)
    main(["send", *options("warehouse"), f"--url={database.url}"])
    assert database.read("rail_connections").count() == 3


def test_reconcile_warehouse_and_query_published_view(tmp_path, options, output_of):
    land(
        tmp_path / "refetched",
        {
            page_path(make_timestamp("08:10")): make_connections_page(
                FIRST, SECOND, THIRD
            )
        },
    )
    assert output_of("replay", *options("landing", "refetched", "warehouse")).empty
    changes = output_of(
        "reconcile", *options("landing", "refetched", "warehouse")
    ).set_index("table_name")
    assert changes["n_rows"].to_dict() == {
        "connection": 3,
        "occupancy": 0,
        "distance": 0,
    }
    assert sorted(output_of("obsolete", *options("warehouse"))["table_name"]) == [
        "connection",
        "distance",
        "occupancy",
    ]
    main(
        [
            "publish",
            *options("warehouse"),
            "--view=legs=SELECT count(*) AS n FROM connection",
        ]
    )
    assert list(output_of("sql", "SELECT n FROM legs", *options("warehouse"))["n"]) == [
        3
    ]


def test_fetch_downloads_missing_files_and_reports_failures(tmp_path, output_of):
    # Simulate the remote feed with local files. The 08:20 page is deliberately missing.
    remote_uri = Path(
        land(
            tmp_path / "remote",
            {"2024-10-07T08:00": "a", "2024-10-07T08:10": "b", "list": "c"},
        )
    ).as_uri()
    landing_dir = Path(
        land(
            tmp_path / "landing", {page_path(make_timestamp("08:00")): "landed before"}
        )
    )
    args = [
        f"--landing={landing_dir}",
        f"--feed=north={remote_uri}/",
        f"--file=stations/stations.json={remote_uri}/list",
    ]
    args += ["--start=2024-10-07T08:00", "--end=2024-10-07T08:30"]

    def read_landed_files() -> list[str]:
        return [
            file.read_text()
            for file in sorted(landing_dir.rglob("*"))
            if file.is_file()
        ]

    assert list(output_of("fetch", *args)["path"]) == [
        page_path(make_timestamp("08:20"))
    ]
    assert read_landed_files() == ["landed before", "b", "c"]
    main(["fetch", *args, "--force"])
    assert read_landed_files() == ["a", "b", "c"]


def test_run_prints_builtin_job_output(small_dir, capsys):
    main(["run", "warehouse_status", "--data", small_dir])
    assert "rail_connections" in capsys.readouterr().out


def test_keep_option_persists_job_tables_and_rerun_overwrites_them(
    spark, small_dir, tmp_path
):
    row_counts = []
    for _ in range(2):
        main(
            [
                "run",
                "approx_station_routes",
                "--data",
                small_dir,
                "--keep",
                str(tmp_path),
            ]
        )
        row_counts.append(Table(spark, str(tmp_path / "route_sketches")).read().count())
    assert row_counts[0] == row_counts[1] > 0
    with pytest.raises(SystemExit, match="stores nothing"):
        main(["run", "warehouse_status", "--data", small_dir, "--keep", str(tmp_path)])


def test_unknown_prefix_kind_error_lists_valid_kinds(capsys):
    with pytest.raises(SystemExit):
        main(["check", "--landing=anywhere", "--prefix=platform=p://"])
    assert "KIND is one of" in capsys.readouterr().err
