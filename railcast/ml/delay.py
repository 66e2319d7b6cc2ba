"""Delay model jobs: backtesting and incremental scoring of newly loaded departures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from railcast.features.profiles import compute_all_profiles, compute_reported_profiles
from railcast.features.tables import delay_features, build_departure_features
from railcast.features.traffic import compute_total_traffic
from railcast.ml.classifier import Classifier
from railcast.ml.evaluation import majority_label, confusion_matrix
from railcast.ml.specs import DELAY_MODEL, ModelSpec
from railcast.ml.split import is_before_last_week, split_train_test
from railcast.ml.training import stored_examples
from railcast.operators.joins import find_new_rows, skew_aware_join
from railcast.operators.rows import union_all
from railcast.schemas import STOP_CALL_KEY, RUN_KEY, RUN_ORDER
from railcast.storage.scratch import materialize
from railcast.storage.table import Table
from railcast.warehouse.catalog import Warehouse


def forward_backtest(
    connections: DataFrame,
    stations: DataFrame,
    reports: DataFrame,
    spec: ModelSpec = DELAY_MODEL,
) -> DataFrame:
    """Train on data before the last week and return that week's actual, ``predicted`` and ``baseline`` labels.

    Station traffic is also computed from the training period only, to prevent leakage from the holdout week.
    """
    is_train = is_before_last_week(connections)
    profiles_df = compute_reported_profiles(
        connections,
        reports,
        compute_total_traffic(connections, stations, counting=is_train),
    )
    features_df = delay_features(
        connections, stations, reports, profiles_df
    ).withColumn("is_train", is_train)
    train_df, test_df = split_train_test(stored_examples(features_df, spec, "is_train"))
    forecast_df = Classifier.fit(train_df, spec).predict(test_df)
    return forecast_df.select(
        "id",
        spec.label,
        "predicted",
        majority_label(train_df, spec.label).alias("baseline"),
    )


def evaluate_backtest(
    forecast_df: DataFrame, spec: ModelSpec = DELAY_MODEL
) -> DataFrame:
    """Return the confusion matrices and accuracies for a backtest's ``model`` and ``baseline``."""
    return union_all(
        [
            confusion_matrix(forecast_df, spec.label, column).select(
                lit(name).alias("predictor"), "*"
            )
            for name, column in (("model", "predicted"), ("baseline", "baseline"))
        ]
    )


def score_new_connections(
    warehouse: Warehouse, model_path: str, predictions: Table
) -> None:
    """Append a prediction for each departure from a listed station that was loaded since the last call.

    The table stores the last processed load as a watermark, so reruns and restarts neither duplicate nor skip rows.
    Imported history is not scored, and only runs with new connections are profiled.
    """
    watermark = warehouse.connection.version()
    connections = warehouse.connection.read()
    stations = warehouse.stations()
    new_df = materialize(
        connections.filter(
            f"source_page IS NOT NULL AND load_no > {predictions.progress('connection')}"
        )
    )
    if predictions.exists():
        # An upsert or full reload rewrites existing ids, so exclude those already scored.
        new_df = materialize(find_new_rows(new_df, predictions.read(), ["id"]))
    affected_runs_df = skew_aware_join(
        warehouse.connection.read_partitions(new_df),
        new_df.select(RUN_KEY).distinct(),
        RUN_KEY,
    )
    # Materialize because profiling scans the runs three times: to count, sample and sort them.
    affected_runs_df = materialize(
        affected_runs_df.select(*STOP_CALL_KEY, *RUN_ORDER, "trip")
    )
    features_df = build_departure_features(
        new_df,
        stations,
        compute_all_profiles(
            affected_runs_df, compute_total_traffic(connections, stations)
        ),
    )
    scored_df = Classifier.load(warehouse.spark, model_path).predict(features_df)
    predictions.append(
        scored_df.select("id", "route", "delay_category", "predicted"),
        {"connection": watermark},
    )
