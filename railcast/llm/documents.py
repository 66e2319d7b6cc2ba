"""Helpers for processing documents without shuffling their text, regardless of their other columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from railcast.llm.columns import text_or_empty
from railcast.operators.joins import is_broadcastable, bloom_prefilter

DOC_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with the empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def doc_key() -> Column:
    """Return a compact join key for a document, aliased as ``handle``.

    Unlike ``doc_id`` alone, it identifies the text even when IDs are null or duplicated.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    text_hash = xxhash64(text_or_empty()).alias("text_hash")
    return struct(doc_id, text_hash).alias("handle")


def fetch_texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Join ``text`` onto ``keys`` by ``handle``, producing one row per matching row of ``docs``.

    ``keys`` must be materialized and have fixed-width rows. If it is small, it is broadcast and matched during the
    scan. Otherwise, texts that pass a Bloom filter go through a shuffle hash join, which avoids a sort.
    """
    texts = docs.select(doc_key(), text_or_empty().alias("text"))
    if is_broadcastable(keys):
        return texts.join(broadcast(keys), "handle")
    return bloom_prefilter(texts, keys, ["handle"]).join(
        keys.hint("shuffle_hash"), "handle"
    )


def wrap_rows(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Nest each row in a struct column so that ``extra_cols`` can be added without name collisions."""
    return docs.select(struct("*").alias("box"), *extra_cols)


def unwrap_rows(df: DataFrame) -> DataFrame:
    """Restore the original rows nested by :func:`wrap_rows`."""
    return df.select("box.*")
