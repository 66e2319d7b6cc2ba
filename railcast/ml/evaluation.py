"""Evaluation metrics and majority-class baselines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, coalesce, collect_set, expr

from railcast.operators.joins import skew_aware_join
from railcast.operators.rows import get_shuffle_partitions
from railcast.storage.scratch import materialize


def accuracy(label_col: str, prediction_col: str = "predicted") -> Column:
    """Return an aggregate for the fraction of correct predictions; null if there are no rows or predictions."""
    return expr(f"avg(CAST({label_col} = {prediction_col} AS DOUBLE))")


def confusion_matrix(
    predictions_df: DataFrame,
    label_col: str,
    prediction_col: str = "predicted",
    extra_labels_df: DataFrame | None = None,
) -> DataFrame:
    """Return the count ``n`` per ``actual`` and ``predicted`` label pair, including zeros, and overall ``accuracy``.

    The matrix covers every actual or predicted label, plus any labels in ``extra_labels_df``.
    """
    label_pairs = predictions_df.selectExpr(
        f"{label_col} AS actual", f"{prediction_col} AS predicted", "1 AS n"
    )
    if extra_labels_df is not None:
        label_pairs = label_pairs.union(
            extra_labels_df.selectExpr(label_col, label_col, "0")
        )
    pair_counts = materialize(
        label_pairs.groupBy("actual", "predicted").agg(F.sum("n").alias("n"))
    ).dropna()
    # Collecting the labels into one array is safe: its length is only the square root of the output row count.
    summary = pair_counts.agg(
        array_union(collect_set("actual"), collect_set("predicted")).alias("labels"),
        expr("try_divide(sum(IF(actual = predicted, n, 0)), sum(n)) AS accuracy"),
    )
    actual_labels = summary.selectExpr("*", "explode(labels) AS actual").repartition(
        get_shuffle_partitions(pair_counts), "actual"
    )
    all_pairs = actual_labels.selectExpr("*", "explode(labels) AS predicted")
    return all_pairs.join(pair_counts, ["actual", "predicted"], "left").selectExpr(
        "actual", "predicted", "coalesce(n, 0) AS n", "accuracy"
    )


def majority_label(train_df: DataFrame, label_col: str) -> Column:
    """Return the most frequent training label, breaking ties by the smallest; null if there are no rows."""
    return (
        train_df.groupBy(label_col)
        .count()
        .agg(_most_frequent_label(label_col))
        .scalar()
    )


def predict_majority_label(
    train_df: DataFrame, df: DataFrame, label_col: str
) -> DataFrame:
    """Add ``predicted``: the majority label per route and departure stop, falling back to the global majority."""
    group_keys = ["route", "departurestop"]
    group_majority = (
        train_df.groupBy(*group_keys, label_col)
        .count()
        .groupBy(group_keys)
        .agg(_most_frequent_label(label_col).alias("predicted"))
    )
    global_majority = majority_label(train_df, label_col)
    return skew_aware_join(df, group_majority, group_keys, "left").withColumn(
        "predicted", coalesce("predicted", global_majority)
    )


def _most_frequent_label(label_col: str) -> Column:
    return expr(f"min_by({label_col}, struct(-count, {label_col}))")
