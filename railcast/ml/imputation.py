"""Mean imputation of missing hop matrix values, fitted on the training set."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, count_if, expr, var_pop

from railcast.features.profiles import ZERO_TOLERANCE


def fit_imputation_values(df: DataFrame) -> DataFrame:
    """Return the training mean and post-imputation statistics for each ``column_index`` in the ``cells`` maps.

    ``df`` must have an ``is_train`` column; matrix columns with no training value are omitted. The statistics are
    derived from the moments of the observed values, so the dense matrix is not needed. Pass the result to
    :func:`railcast.features.matrix.densify_rows` to build it.
    """
    column_stats = (
        df.selectExpr("is_train", "explode(cells) AS (column_index, value)")
        .groupBy("column_index")
        .agg(
            expr("avg(value) FILTER (WHERE is_train) AS mean_learned"),
            count_if("is_train").alias("n_learned"),
            count("*").alias("n"),
            avg("value").alias("mean"),
            var_pop("value").alias("variance"),
        )
        .filter("n_learned > 0")
        .withColumn("n_rows", df.agg(count("*")).scalar())
    )
    # Standard deviation of a mixture of the observed values and the constant fill value.
    stddev_expr = (
        "sqrt(n / n_rows * (variance + (1 - n / n_rows) * pow(mean - mean_learned, 2)))"
    )
    return column_stats.selectExpr(
        "column_index",
        f"IF(abs(mean_learned) <= {ZERO_TOLERANCE}, 0, mean_learned) AS fill_value",
        "n_learned",
        "n_rows - n AS n_filled",
        f"IF({stddev_expr} <= {ZERO_TOLERANCE}, 0, {stddev_expr}) AS stddev_after",
    )
