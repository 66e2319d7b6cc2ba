"""Upsample and downsample documents so that each source makes up its target share of a corpus.

Each source is assigned a target size, which determines its sampling rate. A document is emitted floor(rate) times,
plus once more with probability equal to the rate's fractional part. The random draw is a hash of ``doc_id``, so
results are deterministic across reruns and task retries.

A null source is treated as a separate source, and a null text has size 0. A source of size 0 has target 0 and is
dropped. Rows with duplicate or null ids each count towards their source's size but share the same random draw.
Empty input produces empty output.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    isnull,
    least,
    lit,
    pmod,
    sha2,
    try_divide,
    when,
    xxhash64,
)

from railcast.llm.columns import text_or_empty, word_count
from railcast.llm.documents import wrap_rows, unwrap_rows
from railcast.operators.joins import broadcast_if_small
from railcast.operators.ordered import add_row_numbers
from railcast.storage.scratch import materialize

_RANDOM_RANGE = 1 << 53


@dataclass(frozen=True)
class Mixture:
    """Sampling weights and limits for mixing sources.

    ``weights`` maps sources to weights; unlisted sources get 0. A list of weights is assigned round-robin to the
    sources in code-point order, nulls last. The targets sum to ``budget`` times the corpus size, but each is capped at
    ``max_repeats`` times its source's size, with the excess redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 4.0
    seed: int = 0


def mix_sources(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Resample ``docs`` according to ``mixture``, emitting each row once per sampled copy with all columns unchanged.

    ``size`` is the document size expression and defaults to the word count. The texts are not shuffled unless there
    are too many sources to broadcast.
    """
    rates = compute_sampling_rates(docs.select("source", _document_size(size)), mixture)
    with_counts = _with_copy_counts(
        wrap_rows(docs, "doc_id", "source"), rates, mixture.seed
    )
    return unwrap_rows(
        with_counts.withColumn(
            "copy", explode(array_repeat(lit(0), col("copies").cast("int")))
        )
    )


def count_copies(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Return the number of copies of each row that ``mix_sources`` emits.

    The output columns are ``doc_id``, ``size``, ``source_size``, ``target`` and ``copies``.
    """
    doc_sizes = materialize(docs.select("doc_id", "source", _document_size(size)))
    with_counts = _with_copy_counts(
        doc_sizes, compute_sampling_rates(doc_sizes, mixture), mixture.seed
    )
    return with_counts.select("doc_id", "size", "source_size", "target", "copies")


def compute_sampling_rates(doc_sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute ``source_size``, ``target`` and ``rate`` for each ``source`` from rows with a ``size`` column."""
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = materialize(_with_weights(source_sizes, mixture.weights))
    target = least(
        col("source_size") * float(mixture.max_repeats),
        col("weight") * _solve_target_per_weight(sources, mixture),
    )
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _document_size(size: Column | None) -> Column:
    return (
        word_count(text_or_empty())
        if size is None
        else coalesce(size.cast("long"), lit(0))
    ).alias("size")


def _with_weights(
    source_sizes: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = when(lit(False), 0.0)
        for source, value in weights.items():
            weight = weight.when(col("source").eqNullSafe(source), float(value))
        return source_sizes.withColumn("weight", weight.otherwise(0.0))
    ranked = add_row_numbers(
        source_sizes.withColumn("unnamed", isnull("source")),
        ["unnamed", "source"],
        "place",
    )
    index = (col("place") % len(weights)).cast("int")
    return ranked.select(
        *source_sizes.columns,
        get(lit([float(value) for value in weights]), index).alias("weight")
    )


def _solve_target_per_weight(sources: DataFrame, mixture: Mixture) -> float:
    """Solve for the target size per unit of weight, raising it until no additional source reaches its cap."""
    target_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = (
            col("source_size") * float(mixture.max_repeats)
            <= col("weight") * target_per_weight
        )
        stats = sources.agg(
            count_if(is_capped).alias("n_full"),
            F.sum("source_size").alias("size"),
            F.sum(when(is_capped, col("source_size")).otherwise(0)).alias("full_size"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
        ).first()
        if stats.n_full <= n_capped or not stats.open_weight:
            return target_per_weight
        target_per_weight = (
            mixture.budget * stats.size - mixture.max_repeats * stats.full_size
        ) / stats.open_weight
        n_capped = stats.n_full


def _with_copy_counts(df: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    # Hash to a fixed-width join key so that the row count bounds the broadcast size and null sources still match.
    join_key = coalesce(sha2(col("source").cast("string"), 256), lit(""))
    joined = df.withColumn("source", join_key).join(
        broadcast_if_small(rates.withColumn("source", join_key)), "source"
    )
    random_value = (
        pmod(xxhash64(lit(seed), "doc_id"), lit(_RANDOM_RANGE)) / _RANDOM_RANGE
    )
    return joined.withColumn(
        "copies", floor("rate") + (random_value < col("rate") % 1).cast("long")
    )
