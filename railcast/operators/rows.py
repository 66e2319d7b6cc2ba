"""Helpers for deduplicating, replicating, sampling and repartitioning rows."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, expr, lit, row_number

# Maximum number of copies of a row generated from a single chunk.
COPIES_PER_CHUNK = 1_000

MAX_CACHED_ROWS_PER_TASK = 500_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compute_task_count(
    df: DataFrame,
    n_rows: int,
    min_rows_per_task: int,
    max_rows_per_task: int = MAX_CACHED_ROWS_PER_TASK,
) -> int:
    """Return a task count for in-memory data: up to one per core, or more to stay within ``max_rows_per_task``."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(math.ceil(n_rows / min_rows_per_task), num_cores),
        math.ceil(n_rows / max_rows_per_task),
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key by ``order``, with a one-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``limit`` rows per input task.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        f"{rank_col} <= {limit}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ascending ``order``. ``dropDuplicates`` keeps an arbitrary one."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row in ascending ``order``."""
    return first_per_key(df, keys, [desc(name) for name in order])


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, replacing that column with a zero-based ``copy`` index.

    Large counts are split into chunks and repartitioned, so that no single task generates all copies of a row.
    """
    chunk_starts = f"sequence(0L, greatest({count_col} - 1, 0L), {COPIES_PER_CHUNK}L)"
    chunks_df = df.filter(f"{count_col} > 0").selectExpr(
        "*", f"explode({chunk_starts}) AS _first"
    )
    return (
        chunks_df.repartition(get_shuffle_partitions(df))
        .selectExpr(
            "*",
            f"explode(sequence(_first, least(_first + {COPIES_PER_CHUNK}, {count_col}) - 1)) AS copy",
        )
        .drop(count_col, "_first")
    )


def with_random_key(
    df: DataFrame, predicate: Callable[[Column], Column] = lambda random_key: lit(True)
) -> DataFrame:
    """Add ``lot``, a pseudorandom key hashed from the row's content that differs even between duplicate rows.

    Unlike ``rand()``, it is deterministic across partitionings and task retries.
    Only rows whose key satisfies ``predicate`` are kept; unique rows that fail it are dropped before replication.
    """
    hash_inputs = [
        f"map_entries({name})" if dtype.startswith("map") else name
        for name, dtype in df.dtypes
    ]
    first_copy_key, random_key = (
        expr(f"xxhash64({copy_index}, {', '.join(hash_inputs)})")
        for copy_index in ("0L", "copy")
    )
    counts_df = (
        df.groupBy(df.columns)
        .count()
        .filter((col("count") > 1) | predicate(first_copy_key))
    )
    return (
        repeat_rows(counts_df, "count")
        .select(*df.columns, random_key.alias("lot"))
        .filter(predicate(col("lot")))
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than there are cores. Larger inputs are returned unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df
