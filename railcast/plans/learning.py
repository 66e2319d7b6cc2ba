"""Jobs for feature preprocessing and for training, evaluating and scoring the occupancy and delay models."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from railcast.features.hops import compute_hop_counts
from railcast.features.matrix import attach_cells, compute_hop_cells, densify_rows
from railcast.features.tables import build_departure_features
from railcast.ml import delay, encoding, evaluation, occupancy, selection, split, tuning
from railcast.ml.classifier import Classifier
from railcast.ml.importance import permutation_importance
from railcast.ml.imputation import fit_imputation_values
from railcast.ml.specs import (
    CATEGORICAL_INPUTS,
    DEFAULT_SEED,
    DELAY_MODEL,
    OCCUPANCY_MODEL,
)
from railcast.ml.training import fit_and_evaluate, report_evaluation, stored_examples
from railcast.operators.ordered import add_row_numbers
from railcast.plans.features import delay_features, build_hop_matrix, occupancy_features
from railcast.plans.workspace import Workspace
from railcast.schemas import STOP_CALL_KEY, STOP_CALL_TO_BOARDING
from railcast.session import run_concurrently
from railcast.sources.dataset import Dataset
from railcast.storage.scratch import materialize
from railcast.warehouse.load import load_warehouse


def one_hot_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical occupancy features and save the vocabulary."""
    features = _materialize_categorical_inputs(spark, data_dir)
    vocabulary = encoding.Vocabulary.of(features, CATEGORICAL_INPUTS)
    Workspace(spark, data_dir, output_dir).store("indicators", vocabulary.indicators())
    return encoding.one_hot_encode(features, vocabulary).select(
        "id", "useragent", "hot", "width"
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label encode the categorical occupancy features, assigning integer codes in sorted order."""
    encoded_df = encoding.label_encode(
        _materialize_categorical_inputs(spark, data_dir), CATEGORICAL_INPUTS
    )
    return encoded_df.select(
        "id", "useragent", *[f"{column}_code" for column in CATEGORICAL_INPUTS]
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    share: float = split.TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly split the occupancy feature rows into training and test sets, flagged by ``is_train``."""
    split_df = split.mark_training_rows(
        occupancy_features(spark, data_dir), share, seed
    )
    return split_df.select("id", "useragent", "occupancy", "is_train")


def mean_impute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute the hop matrix with means fitted before the last week, save it, and return its column metadata."""
    ws = Workspace(spark, data_dir, output_dir)
    matrix = build_hop_matrix(ws.data)
    features = attach_cells(
        occupancy_features(spark, data_dir), matrix.cells, "column_index"
    )
    is_train = split.is_before_last_week(ws.data.connections).alias("is_train")
    features = materialize(
        features.select("id", "useragent", "occupancy", is_train, "cells")
    )
    fill_values = materialize(
        matrix.vocabulary.join(fit_imputation_values(features), "column_index")
    )
    vocabulary = ws.store(
        "filled_matrix_vocabulary",
        add_row_numbers(fill_values, ["column_index"], "element"),
    )
    ws.store("filled_matrix", densify_rows(features, vocabulary))
    return vocabulary.drop("column_index", "element")


def delay_select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the delay model's 13 features and flag the top five."""
    return selection.rank_numeric_inputs(
        _build_delay_examples(spark, data_dir), DELAY_MODEL
    )


def occupancy_select_k_best(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the occupancy model's numeric, one-hot and station features and flag the top 200."""
    dataset = Dataset(spark, data_dir)
    spec = replace(OCCUPANCY_MODEL, uses_cells=True)
    cells = compute_hop_cells(
        compute_hop_counts(dataset.connections, dataset.reports), dataset.stations
    )
    examples = stored_examples(
        attach_cells(occupancy_features(spark, data_dir), cells), spec
    )
    return selection.mark_selected(selection.score_inputs(examples, spec), spec).drop(
        "fill_value"
    )


def baseline_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a majority-class baseline per route and stop on the last week and return its confusion matrix."""
    is_train = split.is_before_last_week(Dataset(spark, data_dir).connections).alias(
        "is_train"
    )
    df = materialize(
        occupancy_features(spark, data_dir).select(
            "route", "departurestop", "occupancy", is_train
        )
    )
    predictions = evaluation.predict_majority_label(
        *split.split_train_test(df), "occupancy"
    )
    return evaluation.confusion_matrix(predictions, "occupancy")


def occupancy_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the occupancy model on 70% of the feature rows, report test metrics, and score all rows."""
    examples = split.mark_training_rows(_build_occupancy_examples(spark, data_dir))
    result = fit_and_evaluate(examples, OCCUPANCY_MODEL)
    report_evaluation(
        result.evaluation, Workspace(spark, data_dir, output_dir).table("evaluation")
    )
    return result.model.predict(examples).select(
        "id", "useragent", "occupancy", "is_train", "predicted"
    )


def occupancy_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the occupancy model with and without the per-station hop counts."""
    dataset = Dataset(spark, data_dir)
    hops = compute_hop_counts(dataset.connections, dataset.reports)
    return occupancy.distance_experiment(
        occupancy_features(spark, data_dir), hops, dataset.stations
    )


def top_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate several occupancy random forests, save the per-fold scores and return the top three."""
    fold_scores = tuning.cross_validate(
        _build_occupancy_examples(spark, data_dir), OCCUPANCY_MODEL
    )
    return tuning.top_models(
        Workspace(spark, data_dir, output_dir).store("fold_scores", fold_scores)
    )


def occupancy_input_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the permutation importance (drop in accuracy) of each occupancy model feature."""
    train_df, test_df = split.split_train_test(
        split.mark_training_rows(_build_occupancy_examples(spark, data_dir))
    )
    return permutation_importance(
        Classifier.fit(train_df, OCCUPANCY_MODEL), test_df, OCCUPANCY_MODEL
    )


def crowding_for_all_departures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict and save the occupancy of every departure, including those without reports."""
    ws = Workspace(spark, data_dir, output_dir)
    departures = build_departure_features(ws.data.connections, ws.data.stations)
    predictions = occupancy.predict_all_departures(
        occupancy_features(spark, data_dir), departures, ws.path("model")
    )
    return ws.store("predictions", predictions)


def delay_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the delay model on 70% of the feature rows, save it, and return the test set confusion matrix."""
    result = fit_and_evaluate(
        split.mark_training_rows(_build_delay_examples(spark, data_dir)), DELAY_MODEL
    )
    result.model.save(spark, Workspace(spark, data_dir, output_dir).path("model"))
    return result.evaluation


def delay_train_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the delay features, train and save the model, then reload it and score every row."""
    ws = Workspace(spark, data_dir, output_dir)
    examples = split.mark_training_rows(
        _build_delay_examples(spark, data_dir, *STOP_CALL_KEY)
    )
    result = fit_and_evaluate(examples, DELAY_MODEL)
    report_evaluation(result.evaluation, ws.table("evaluation"))
    result.model.save(spark, ws.path("model"))
    scored_df = (
        Classifier.load(spark, ws.path("model"))
        .predict(examples)
        .withColumnsRenamed(STOP_CALL_TO_BOARDING)
    )
    return scored_df.select(
        "id",
        "stationfrom",
        "traveldate",
        "vehicle",
        "delay_category",
        "is_train",
        "predicted",
    )


def delay_forward_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the delay model out of time: train on earlier data and predict the last week."""
    ws = Workspace(spark, data_dir, output_dir)
    dataset = ws.data
    forecast = ws.store(
        "forecast",
        delay.forward_backtest(dataset.connections, dataset.stations, dataset.reports),
    )
    report_evaluation(delay.evaluate_backtest(forecast), ws.table("evaluation"))
    return forecast


def delay_score_new_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the daily job: load new pages and predict each new departure's delay class with a saved model."""
    ws = Workspace(spark, data_dir, output_dir)

    def train_model() -> None:
        Classifier.fit(_build_delay_examples(spark, data_dir), DELAY_MODEL).save(
            spark, ws.path("model")
        )

    run_concurrently(
        spark, train_model, ws.copy_connections, ws.copy_stations, ws.land_pages
    )
    warehouse = load_warehouse(
        spark, ws.landing.path, ws.warehouse.location, wipe=False
    )
    predictions_table = ws.table("predictions")
    delay.score_new_connections(warehouse, ws.path("model"), predictions_table)
    return predictions_table.read()


def _materialize_categorical_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        occupancy_features(spark, data_dir).select("id", *CATEGORICAL_INPUTS)
    )


def _build_occupancy_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_examples(occupancy_features(spark, data_dir), OCCUPANCY_MODEL)


def _build_delay_examples(
    spark: SparkSession, data_dir: str, *keeping: str
) -> DataFrame:
    """Publish the ``delay_features`` view and materialize the model's columns plus those in ``keeping``."""
    return stored_examples(delay_features(spark, data_dir), DELAY_MODEL, *keeping)
