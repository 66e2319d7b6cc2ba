"""Size-aware and skew-aware join strategies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, lit, xxhash64

# Broadcast tables hold only a few key and numeric columns, and stored strings are short, so row count bounds size.
MAX_BROADCAST_ROWS = 500_000

# Number of 64-bit words in the Bloom filter, which bounds its broadcast size. The false positive rate is about 1%
# at 10 million keys and a third at 50 million.
FILTER_WORDS = 1 << 21

# Pack several words per row; with one word per row, the key and row header would dominate the size.
BLOOM_WORDS_PER_ROW = 16


def fits_broadcast(n_rows: int) -> bool:
    """Return whether ``n_rows`` is within the broadcast threshold."""
    return n_rows <= MAX_BROADCAST_ROWS


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Runs a count, so ``df`` should be materialized or cached."""
    return fits_broadcast(df.count())


def broadcast_if_small(df: DataFrame, bounded_by: DataFrame | None = None) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is small enough; otherwise the join shuffles.

    ``bounded_by`` is counted instead, if given. It should be cheaper to count and have at least as many rows.
    """
    return (
        broadcast(df)
        if is_broadcastable(df if bounded_by is None else bounded_by)
        else df
    )


def skew_aware_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed partition only when both sides come directly from a shuffle, which is not the case after
    an aggregation or join on the same keys. Adding a hash to the join keys forces a dedicated shuffle.
    """
    key_hash = xxhash64(*keys)
    left, right = (df.withColumn("_fingerprint", key_hash) for df in (left, right))
    return left.join(right, ["_fingerprint", *keys], how).drop("_fingerprint")


def bloom_prefilter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``build_df``, plus some false positives, without shuffling ``df``.

    The keys of ``build_df`` are hashed into a blocked Bloom filter, represented as a bounded-size table of words.
    """
    return (
        _probe_bloom_filter(df, build_df, keys, "inner")
        .filter("_set & _bits = _bits")
        .select(df.columns)
    )


def split_by_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that pass :func:`bloom_prefilter` and the rest. Rows with equal keys stay together."""
    probed_df = _probe_bloom_filter(df, build_df, keys, "left")
    might_match = expr("coalesce(_set, 0) & _bits = _bits")
    return probed_df.filter(might_match).select(df.columns), probed_df.filter(
        ~might_match
    ).select(df.columns)


def bloom_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a ``left``, ``left_semi`` or ``left_anti`` join where few left rows match. Both sides should be materialized.

    If ``right`` is too large to broadcast, only the left rows that pass a Bloom filter of its keys are shuffled.
    """
    if is_broadcastable(right):
        return left.join(broadcast(right), list(keys), how)
    candidates_df, unmatched_df = split_by_bloom_filter(left, right, keys)
    if how == "left":
        return candidates_df.join(right, list(keys), how).unionByName(
            unmatched_df, allowMissingColumns=True
        )
    # Use an outer join and a match flag: Spark would push a semi or anti join down below the Bloom filter.
    flagged_df = candidates_df.join(
        right.select(*keys).distinct().withColumn("_found", lit(True)),
        list(keys),
        "left",
    )
    is_matched = coalesce("_found", lit(False))
    if how == "left_semi":
        return flagged_df.filter(is_matched).drop("_found")
    return flagged_df.filter(~is_matched).drop("_found").unionByName(unmatched_df)


def find_new_rows(
    offered: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``offered`` whose key is not in ``existing_df``. Cache ``offered``; it is read more than once.

    Existing keys are Bloom-filtered during the scan, so the shuffle size scales with the incoming batch.
    """
    return offered.join(
        bloom_prefilter(existing_df.select(*keys), offered, keys),
        list(keys),
        "left_anti",
    )


def _probe_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Add each key's bit mask as ``_bits`` and its word in the Bloom filter of ``build_df`` as ``_set``."""
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"int(pmod(shiftright({key_hash}, 18), {FILTER_WORDS}))"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_exprs = [
        f"{word_index} div {BLOOM_WORDS_PER_ROW} AS _row",
        f"{word_index} % {BLOOM_WORDS_PER_ROW} AS _word",
        f"{bit_mask} AS _bits",
    ]
    word_aggs = ", ".join(
        f"bit_or(IF(_word = {i}, _bits, 0))" for i in range(BLOOM_WORDS_PER_ROW)
    )
    filter_df = (
        build_df.selectExpr(*bloom_exprs)
        .groupBy("_row")
        .agg(expr(f"array({word_aggs}) AS _words"))
    )
    return (
        df.selectExpr("*", *bloom_exprs)
        .join(broadcast(filter_df), "_row", how)
        .selectExpr("*", "_words[_word] AS _set")
    )
