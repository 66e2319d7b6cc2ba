"""Tests for train/test splitting and classifier evaluation on synthetic data."""

from dataclasses import replace

import pytest

from railcast.ml import split
from railcast.ml.evaluation import confusion_matrix
from tests.comparison import collect_sorted


@pytest.fixture(scope="module")
def examples(spark):
    return spark.range(600).selectExpr(
        "string(id) AS id",
        "id % 24 AS hour",
        "1 AS same",
        "IF(id % 5 = 0, '', 'express') AS kind",
        "CASE WHEN kind = '' THEN '' WHEN hour < 12 THEN 'high' ELSE 'low' END AS label",
    )


def test_split_depends_on_share_and_seed_but_not_row_order(spark):
    df = spark.range(20_000).selectExpr("string(id % 10000) AS id")
    assignments = collect_sorted(split.mark_training_rows(df))
    assert sum(is_train for _, is_train in assignments) == pytest.approx(
        14_000, abs=500
    )
    assert len(set(assignments)) == 10_000
    assert collect_sorted(split.mark_training_rows(df.repartition(3))) == assignments
    assert collect_sorted(split.mark_training_rows(df, seed=8)) != assignments
    train_df, test_df = split.split_train_test(split.mark_training_rows(df, share=0.2))
    assert (train_df.count(), train_df.count() + test_df.count()) == (
        pytest.approx(4_000, abs=500),
        20_000,
    )


def test_confusion_matrix_includes_zero_count_cells(spark):
    predictions_df = spark.sql(
        "VALUES ('a', 'a'), ('a', 'a'), ('a', 'b'), ('a', 'a') AS given (label, predicted)"
    )
    expected = [
        ("a", "a", 3, 0.75),
        ("a", "b", 1, 0.75),
        ("b", "a", 0, 0.75),
        ("b", "b", 0, 0.75),
    ]
    assert collect_sorted(confusion_matrix(predictions_df, "label")) == expected
