"""Train/test splits and cross-validation folds for feature rows.

Random assignment uses a hash of the connection id. It is independent of row order and partitioning, is
deterministic across task retries, and keeps all rows of a connection in the same split to prevent leakage.
"""

from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from railcast.functions.clock import timestamp_ntz_literal
from railcast.ml.specs import DEFAULT_SEED

TRAIN_FRACTION = 0.70

_HASH_BUCKETS = 1 << 32


def mark_training_rows(
    df: DataFrame, share: float = TRAIN_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add an ``is_train`` column that is true with probability ``share``."""
    if not 0 <= share <= 1:
        raise ValueError(f"The training share must lie between 0 and 1, not {share}")
    return df.withColumn("is_train", _uniform_hash(seed) < share)


def split_train_test(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and test sets by ``is_train``. Each row appears in exactly one set."""
    return df.filter("is_train"), df.filter("NOT is_train")


def assign_folds(df: DataFrame, num_folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a ``fold`` column, uniformly distributed from 0 to ``num_folds - 1``."""
    return df.withColumn("fold", (_uniform_hash(seed) * num_folds).cast("int"))


def is_before_last_week(connections: DataFrame) -> Column:
    """Return a predicate for rows that depart before the last seven calendar days of the timetable."""
    last_departure = connections.agg(F.max("departuretime")).first()[0]
    if last_departure is None:
        return lit(False)
    return col("departuretime") < timestamp_ntz_literal(
        datetime.combine(last_departure.date() - timedelta(days=6), time.min)
    )


def _uniform_hash(seed: int) -> Column:
    return expr(f"pmod(xxhash64({seed}L, id), {_HASH_BUCKETS}) / {_HASH_BUCKETS}")
