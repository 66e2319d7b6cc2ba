"""Tests for atomic table writes and shared scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from railcast.storage import files, scratch
from railcast.storage import table as table_module
from railcast.storage.table import ConcurrentWriteError, MissingTableError, Table
from railcast.storage.versions import VersionStore
from tests.comparison import get_final_plan, collect_sorted
from tests.running import stopped_at


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), partition_by="day")


@pytest.fixture
def days(spark):
    return lambda *rows: spark.sql(
        f"VALUES {', '.join(map(str, rows))} AS given (day, n)"
    )


def test_missing_table_raises_and_empty_table_keeps_schema(table, days):
    with pytest.raises(MissingTableError):
        table.read()
    table.ensure(days(("1", 1)).schema)
    assert table.read().dtypes == [("day", "string"), ("n", "int")]
    assert table.read().isEmpty()


def test_partition_values_round_trip(table, days):
    rows = [("", 1), ("007", 2), ("a/b=c", 3)]
    table.replace(days(*rows))
    assert collect_sorted(table.read()) == rows


def test_overwriting_table_from_itself_keeps_earlier_snapshot_readable(table, days):
    table.replace(days(("1", 1), ("2", 2)))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("n = 2"))
    assert collect_sorted(table.read()) == [("2", 2)]
    assert snapshot_df.count() == 2
    assert [Path(folder).name for folder in table.obsolete_folders()] == ["version=1"]


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(table, days):
    table.replace(days(("1", 1), ("2", 2), ("3", 3)))
    table.replace_partitions(["1", "2"], days(("2", 20), ("3", 30)))
    table.append(days(("1", 100)))
    assert collect_sorted(table.read()) == [("1", 100), ("2", 20), ("3", 3), ("3", 30)]


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_interrupted_write_commits_neither_rows_nor_progress(table, days, write):
    table.replace(days(("1", 1)), {"feed": 1})
    with stopped_at(table.path):
        write(table, days(("2", 2)), {"feed": 2})
    assert table.progress("feed") == 1
    table.append(days(("3", 3)))
    assert collect_sorted(table.read()) == [("1", 1), ("3", 3)]


def test_appended_since_returns_new_rows_unless_existing_rows_changed(table, days):
    table.replace(days(("1", 1)))
    table.append(days(("1", 2)))
    assert collect_sorted(table.appended_since(1)) == [("1", 2)]
    table.replace_partitions(["1"], days(("1", 3)))
    assert table.appended_since(2) is None


def test_compaction_preserves_rows_partitioning_and_progress(spark, table, days):
    for batch_id in range(3):
        table.append(days(("1", batch_id)), {"feed": batch_id})
    Table(spark, table.path).compact()
    assert collect_sorted(table.read(), "n") == [(0,), (1,), (2,)]
    assert [Path(file).parent.name for file in table.read().inputFiles()] == ["day=1"]
    assert table.progress("feed") == 2


def test_partial_compaction_does_not_rewrite_older_versions(table, days):
    table.replace(days(("1", 1), ("2", 2)))
    table.append(days(("1", 3), ("2", 4)))
    table.replace_partitions(["2"], days(("2", 5)))
    table.compact(after=1)
    assert collect_sorted(table.read_versioned()) == [
        ("1", 1, 1),
        ("1", 3, 4),
        ("2", 5, 4),
    ]


@pytest.mark.parametrize("partition_by", ["day", None])
def test_empty_append_commits_only_progress(spark, tmp_path, days, partition_by):
    table = Table(spark, str(tmp_path), partition_by)
    empty_df = days(("1", 1)).limit(0)
    table.append(empty_df)
    table.append(empty_df)
    assert [folder.name for folder in tmp_path.iterdir()] == ["version=1"]
    table.append(empty_df, {"feed": 7})
    assert table.progress("feed") == 7


def test_auto_compaction_limits_folder_count_without_rewriting_base_version(
    table, days, monkeypatch
):
    monkeypatch.setattr(table_module, "WRITES_PER_COMPACTION", 3)
    for batch_id in range(12):
        table.append(days(("1", batch_id)))
        table.compact_when_due()
    assert collect_sorted(table.read(), "n") == [(n,) for n in range(12)]
    assert [
        n for _, n in collect_sorted(table.read_versioned().groupBy("version").count())
    ] == [1, 9, 1, 1]


def test_replaced_partitions_are_listed_as_obsolete_and_cleaned_up(table, days):
    table.replace(days(("old", 0)))
    table.replace(days(("", 1), ("a/b", 2), ("3", 3)))
    table.replace_partitions(["", "a/b"], days(("a/b", 20)))
    obsolete_paths = sorted(
        folder.removeprefix(table.path) for folder in table.obsolete_folders()
    )
    assert obsolete_paths == [
        "/version=1",
        "/version=2/day=__HIVE_DEFAULT_PARTITION__",
        "/version=2/day=a%2Fb",
    ]
    assert (table.partitions(), table.count_rows_on_disk()) == (["3", "a/b"], 5)
    assert table.free_obsolete() > 0
    assert (
        table.free_obsolete(),
        table.obsolete_folders(),
        table.count_rows_on_disk(),
    ) == (0, [], 2)
    assert collect_sorted(table.read()) == [("3", 3), ("a/b", 20)]


def test_cleanup_only_deletes_folders_written_by_current_process(
    table, days, monkeypatch
):
    table.replace(days(("1", 1)))
    monkeypatch.setattr(files, "_own_folders", set())
    table.replace(days(("1", 2)))
    table.replace(days(("1", 3)))
    table.free_obsolete()
    assert [Path(folder).name for folder in table.obsolete_folders()] == ["version=1"]


def test_concurrent_write_is_detected(spark, table, days, monkeypatch):
    original_begin = VersionStore.begin

    def begin_after_concurrent_write(version_store):
        monkeypatch.undo()
        Table(spark, table.path).replace(days(("rival", 0)))
        return original_begin(version_store)

    monkeypatch.setattr(VersionStore, "begin", begin_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        table.append(days(("1", 1)))
    assert collect_sorted(table.read()) == [("rival", 0)]


def test_read_partitions_prunes_unless_partition_limit_is_exceeded(
    table, days, monkeypatch
):
    table.replace(days(("1", 1), ("2", 2), ("3", 3)))
    partition_keys_df = days(("1", 0), ("2", 0))
    assert collect_sorted(table.read_partitions(partition_keys_df)) == [
        ("1", 1),
        ("2", 2),
    ]
    assert "PartitionFilters: []" not in get_final_plan(
        table.read_partitions(partition_keys_df)
    )
    monkeypatch.setattr(table_module, "MAX_LISTED_PARTITIONS", 1)
    assert table.read_partitions(partition_keys_df).count() == 3


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert collect_sorted(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get(scratch.CHECKPOINT_CONF_KEY) in file
        for file in materialized_df.inputFiles()
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_CONF_KEY):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
