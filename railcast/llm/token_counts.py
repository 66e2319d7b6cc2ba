"""Count tokens using a persistent cache, so duplicated or recrawled texts are tokenized only once."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from railcast.llm.columns import collapse_whitespace, text_or_empty
from railcast.llm.documents import fetch_texts, doc_key
from railcast.llm.tasks import map_text_batches
from railcast.llm.tokenizer import BroadcastTokenizer
from railcast.operators.rows import first_per_key
from railcast.storage.scratch import materialize
from railcast.storage.table import Table

CACHE_SCHEMA = (
    StructType()
    .add("digest", BinaryType())
    .add("n_tokens", LongType())
    .add("tokenizer", StringType())
)


def count_tokens(
    docs: DataFrame, tokenizer: BroadcastTokenizer, cache_dir: str
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row's full text.

    The cache at ``cache_dir`` is keyed by tokenizer version and the SHA-256 of the text. Whitespace is normalised
    before hashing if the tokenizer also normalises it. Cache misses are deduplicated, tokenized and appended
    atomically. Concurrent writers are not supported.

    Null text is treated as empty and has zero tokens. Each input row produces one output row, including duplicates
    and rows with a null id. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    cache = Table(docs.sparkSession, cache_dir, partition_by="tokenizer")
    cache.ensure(CACHE_SCHEMA)
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    digests_df = materialize(
        docs.select(
            doc_key(),
            n_bytes,
            unhex(sha2(_normalized_text(tokenizer), 256)).alias("digest"),
        )
    )

    deduped_df = first_per_key(
        digests_df.select("digest", "handle"), ["digest"], ["handle"]
    )
    cache_misses_df = materialize(
        deduped_df.join(_read_cached_counts(cache, tokenizer), "digest", "left_anti")
    )
    if not cache_misses_df.isEmpty():
        texts_df = fetch_texts(docs, cache_misses_df).select("digest", "text")
        counts_df = map_text_batches(
            texts_df,
            partial(_count_batch_tokens, tokenizer),
            "digest binary, n_tokens long",
        )
        cache.append(
            counts_df.distinct().withColumn("tokenizer", lit(tokenizer.version))
        )
    return digests_df.join(_read_cached_counts(cache, tokenizer), "digest").select(
        "handle.doc_id", "n_bytes", "n_tokens"
    )


def _normalized_text(tokenizer: BroadcastTokenizer) -> Column:
    return (
        collapse_whitespace(text_or_empty())
        if tokenizer.ignores_spacing
        else text_or_empty()
    )


def _read_cached_counts(cache: Table, tokenizer: BroadcastTokenizer) -> DataFrame:
    return cache.read().filter(col("tokenizer") == tokenizer.version).drop("tokenizer")


def _count_batch_tokens(
    tokenizer: BroadcastTokenizer, batch: pa.RecordBatch
) -> pa.RecordBatch:
    _, offsets = tokenizer.encode(batch["text"])
    return pa.record_batch({"digest": batch["digest"], "n_tokens": np.diff(offsets)})
