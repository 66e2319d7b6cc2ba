"""Tests that the model jobs score the correct rows and beat the majority-class baseline on held-out data."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when
from railcast.ml.delay import forward_backtest
from railcast.ml.split import is_before_last_week
from railcast.sources.dataset import Dataset
from railcast.storage.table import Table
from tests.comparison import run_reference_query, collect_sorted

# Minimum accuracy gain over the majority-class baseline for each model.
CROWDING_MARGIN, DELAY_MARGIN = 0.15, 0.05


@pytest.fixture(scope="module")
def kept(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("kept")


@pytest.fixture(scope="module")
def features(medium_dir) -> pd.DataFrame:
    features_df = run_reference_query("reported_features", medium_dir).to_pandas()
    last_day = (
        pd.read_parquet(f"{medium_dir}/rail_connections.parquet")["departuretime"]
        .max()
        .normalize()
    )
    return features_df.assign(
        is_past=features_df["departuretime"] < last_day - timedelta(days=6)
    )


def _count_rows(df: pd.DataFrame, *columns: str) -> Counter:
    return Counter(df[list(columns)].itertuples(index=False))


def _compute_accuracy_over_baseline(df: pd.DataFrame, label_col: str) -> float:
    assert len(df) >= 500
    return (df[label_col] == df["predicted"]).mean() - df[label_col].value_counts(
        normalize=True
    ).max()


def _expand_confusion_matrix(matrix: pd.DataFrame) -> pd.DataFrame:
    return matrix.loc[matrix.index.repeat(matrix["n"])]


def test_holdout_week_delays_do_not_leak_into_predictions(spark, small_dir):
    dataset = Dataset(spark, small_dir)
    perturbed_delay = when(
        is_before_last_week(dataset.connections), col("departuredelay")
    ).otherwise(999.0)
    timetables = (
        dataset.connections,
        dataset.connections.withColumn("departuredelay", perturbed_delay),
    )
    original_df, perturbed_df = (
        forward_backtest(timetable_df, dataset.stations, dataset.reports)
        for timetable_df in timetables
    )
    assert collect_sorted(original_df, "id", "predicted") == collect_sorted(
        perturbed_df, "id", "predicted"
    )
