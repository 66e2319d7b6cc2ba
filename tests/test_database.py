"""Tests for JDBC reads and writes, using a database embedded in the test JVM."""

import pytest
from pyspark.sql import DataFrameWriter

from railcast.features.hops import hop_distances
from railcast.sources.database import URL_CONF_KEY, Database
from tests.comparison import assert_same_rows, collect_sorted
from tests.railway import station, create_stations_df


@pytest.fixture(scope="module")
def database(spark):
    return Database.configured(spark)


def test_insert_preserves_existing_rows_and_views_are_readable(spark, database):
    old_df = create_stations_df(spark, [station("A", "Old")])
    new_df = create_stations_df(spark, [station("A"), station("B")])
    database.ensure_table("station", old_df)
    database.execute('CREATE VIEW names AS SELECT "stationname" FROM station')
    database.insert_if_absent("station", old_df)
    database.insert_if_absent("station", new_df)
    assert collect_sorted(database.read("names")) == [("B",), ("Old",)]


def test_task_retry_after_commit_does_not_duplicate_rows(spark, database, monkeypatch):
    stations_df = create_stations_df(spark, [station(stop) for stop in "ABCD"])
    original_jdbc = DataFrameWriter.jdbc
    database.ensure_table("repeated", stations_df)

    def write_with_simulated_retry(writer, *args, **kwargs):
        monkeypatch.undo()
        original_jdbc(stations_df.filter("id = 'A'").write, *args, **kwargs)
        original_jdbc(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_with_simulated_retry)
    database.insert_if_absent("repeated", stations_df)
    assert_same_rows(database.read("repeated"), stations_df)


def test_database_url_is_read_from_session_config(spark, configure):
    # Placeholder URL; no connection is opened.
    configure({URL_CONF_KEY: "jdbc:postgresql://database.example/rail"})
    assert Database.configured(spark).url == "jdbc:postgresql://database.example/rail"
