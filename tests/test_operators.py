"""Tests that the generic operators match naive implementations and handle skewed keys."""

from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from railcast.operators import joins, ordered
from railcast.operators.joins import find_new_rows, bloom_prefilter, skew_aware_join
from railcast.operators.ordered import SLICE, OrderedGroups, add_row_numbers
from railcast.operators.rows import (
    first_per_key,
    last_per_key,
    repeat_rows,
    with_random_key,
)
from tests.comparison import get_final_plan, collect_sorted

N_ROWS = 6_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one key and a sixth have a null key."""
    return spark.range(N_ROWS).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 500) END AS key",
        "xxhash64(id) AS time",
        "IF(id % 211 = 0, id, NULL) AS rare",
        "id % 7 AS amount",
    )


@pytest.fixture
def small_slices(monkeypatch):
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 100)


@pytest.mark.parametrize("split", [False, True])
def test_look_back_matches_sequential_loop(request, skewed, split):
    if split:
        request.getfixturevalue("small_slices")
    groups = OrderedGroups(skewed, ["key"], ["time"])
    result_df = groups.look_back(
        skewed, totals={"total": col("amount")}, latest={"seen": col("rare")}
    )

    expected = []
    for _, rows in groupby(collect_sorted(skewed), key=lambda row: row[0]):
        running_total, last_non_null = 0, None
        for key, time, rare, amount in rows:
            expected.append((key, time, rare, amount, running_total, last_non_null))
            running_total = running_total + amount
            last_non_null = last_non_null if rare is None else rare
    assert groups.is_split == split
    assert collect_sorted(result_df) == expected


@pytest.mark.usefixtures("small_slices")
def test_only_oversized_groups_are_split(skewed):
    slice_counts_df = (
        OrderedGroups(skewed, ["key"], ["time"])
        .with_slice(skewed)
        .groupBy("key", SLICE)
        .count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < N_ROWS / 10
    assert collect_sorted(
        slice_counts_df.groupBy("key").count().filter("count > 1"), "key"
    ) == [(None,), ("hot",)]


@pytest.mark.usefixtures("small_slices")
def test_global_row_numbering_avoids_single_partition(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = add_row_numbers(skewed, ["time"], "n").select("time", "n")
    assert [n for _, n in collect_sorted(numbered_df)] == list(range(N_ROWS))
    task_counts_df = numbered_df.groupBy(spark_partition_id()).agg(count_distinct("n"))
    assert max(n for _, n in collect_sorted(task_counts_df)) < N_ROWS / 3


def test_first_and_last_per_key_apply_group_limit_before_shuffle(skewed):
    first_df = first_per_key(skewed, ["key"], ["time"])
    last_df = last_per_key(skewed, ["key"], ["time"])
    assert collect_sorted(first_df, "key", "time") == collect_sorted(
        skewed.groupBy("key").min("time")
    )
    assert collect_sorted(last_df, "key", "time") == collect_sorted(
        skewed.groupBy("key").max("time")
    )
    assert "row_number(), 1, Partial" in get_final_plan(first_df)


def test_repeat_rows_distributes_copies_across_tasks(spark):
    copies_df = repeat_rows(spark.range(1).selectExpr("20500 AS n"), "n").withColumn(
        "task", spark_partition_id()
    )
    assert collect_sorted(copies_df, "copy") == [(copy,) for copy in range(20_500)]
    assert max(n for _, n in collect_sorted(copies_df.groupBy("task").count())) <= 3_000


def test_random_keys_are_unique_for_duplicate_rows_and_independent_of_partitioning(
    skewed,
):
    df = skewed.select("key", "amount")
    keyed_rows = collect_sorted(with_random_key(df))
    assert len({random_key for *_, random_key in keyed_rows}) == N_ROWS
    assert collect_sorted(with_random_key(df.repartition(3))) == keyed_rows


def test_skewed_key_is_split_when_joined_to_aggregate(skewed, eager_skew_splitting):
    joined_df = skew_aware_join(skewed, skewed.groupBy("key").count(), ["key"], "left")
    assert "skew=true" in get_final_plan(joined_df)
    assert joined_df.count() == N_ROWS


@pytest.mark.parametrize("filter_words", [1, 1_024])
def test_existing_keys_are_bloom_filtered_when_batch_is_too_large_to_broadcast(
    spark, configure, monkeypatch, filter_words
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    incoming_df = spark.range(95_000, 100_002)
    existing_df = spark.range(100_000)
    assert collect_sorted(find_new_rows(incoming_df, existing_df, ["id"])) == [
        (100_000,),
        (100_001,),
    ]
    if filter_words > 1:
        filtered_df = bloom_prefilter(existing_df, incoming_df, ["id"])
        assert 5_000 <= filtered_df.count() < 7_500
        assert "hashpartitioning(id" not in get_final_plan(filtered_df)


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_bloom_join_matches_regular_join_with_null_and_duplicate_keys(
    skewed, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "FILTER_WORDS", 16)
    left_df = skewed.select("key", "time")
    right_df = skewed.filter("rare IS NOT NULL").select("key", "rare")
    assert collect_sorted(
        joins.bloom_join(left_df, right_df, ["key"], how)
    ) == collect_sorted(left_df.join(right_df, "key", how))


def test_group_split_sample_size_is_independent_of_table_size(spark, monkeypatch):
    dataframe_cls = type(spark.range(1))
    sample_sizes = []
    original_sample = dataframe_cls.sample

    def spy_sample(df, fraction, seed):
        sample_sizes.append(fraction * df.count())
        return original_sample(df, fraction=fraction, seed=seed)

    monkeypatch.setattr(dataframe_cls, "sample", spy_sample)
    assert all(
        OrderedGroups(spark.range(n_rows), [], ["id"]).is_split
        for n_rows in (10**6, 10**7)
    )
    assert sample_sizes[0] == pytest.approx(sample_sizes[1])
