"""Skew-aware exact deduplication that handles the most duplicated texts separately to keep hot keys out of shuffles.

A Misra-Gries summary identifies candidate heavy-hitter digests. These are counted exactly, and the ID to keep for each
confirmed heavy hitter is broadcast, so its duplicates are resolved map-side. All other digests, each covering a
small fraction of the rows, go through a regular shuffle.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. Null text is
treated as empty. The smallest ``doc_id`` is kept; a null ID is kept only if the text has no non-null ID.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    sha2,
    unhex,
)

from railcast.llm.columns import collapse_whitespace, text_or_empty
from railcast.llm.documents import wrap_rows, unwrap_rows
from railcast.llm.tasks import map_batches
from railcast.operators.rows import first_per_key, get_shuffle_partitions
from railcast.storage.scratch import materialize

# With this many counters, any shuffled digest fills at most a quarter of an average partition.
COUNTERS_PER_PARTITION = 4
MIN_COUNTERS = 1_024
# Caps the broadcast at about 20 MB.
MAX_COUNTERS = 400_000


def find_duplicate_groups(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return each row's ``doc_id``, the ``keep_id`` for its text, ``group_size``, ``kept`` and SHA-256 ``digest``.

    Identical rows count towards the group size, and all are marked ``kept`` if their ID is the ``keep_id``. Other
    columns are ignored, and empty input gives empty output. ``counters`` sets the size of the Misra-Gries summary
    and does not affect the result.
    """
    digests = materialize(docs.select("doc_id", _text_digest()))
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    digest_window = Window.partitionBy("digest")
    infrequent = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.min("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    combined = digests.join(heavy_hitters, "digest").unionByName(infrequent)
    return combined.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Keep one row per distinct text, even among identical rows. All columns are preserved regardless of name."""
    heavy_hitters = broadcast(
        find_heavy_hitters(materialize(docs.select("doc_id", _text_digest())), counters)
    )
    wrapped = wrap_rows(docs, "doc_id", _text_digest()).join(
        heavy_hitters, "digest", "left"
    )
    candidates = wrapped.filter("group_size IS NULL OR doc_id <=> keep_id")
    return unwrap_rows(
        first_per_key(candidates, ["digest"], [asc_nulls_last("doc_id")])
    )


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return ``keep_id`` and ``group_size`` for each duplicated ``digest`` in over 1 / (``counters`` + 1) of the rows.

    The result has at most ``counters`` rows.
    """
    counters = counters or min(
        max(COUNTERS_PER_PARTITION * get_shuffle_partitions(digests), MIN_COUNTERS),
        MAX_COUNTERS,
    )
    summarise = partial(misra_gries, counters=counters)
    summaries = map_batches(
        digests.select("digest"), summarise, "digest binary, weight long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = merged.orderBy(desc("weight"), "digest").limit(counters)
    exact_counts = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return materialize(
        exact_counts.filter(
            col("group_size") > max(1, digests.count() // (counters + 1))
        )
    )


def misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Yield a Misra-Gries summary of at most ``counters`` digests.

    Each ``weight`` underestimates the true count by at most rows / (``counters`` + 1).
    """
    tracked = pa.array([], pa.binary())
    weights = np.zeros(0, np.int64)
    for batch in batches:
        encoded = pa.concat_arrays(
            [tracked, batch["digest"].cast(pa.binary())]
        ).dictionary_encode()
        weights = np.bincount(
            encoded.indices.to_numpy(), np.append(weights, np.ones(len(batch)))
        ).astype(np.int64)
        if len(weights) > counters:
            weights -= np.partition(weights, -counters - 1)[-counters - 1]
        tracked = encoded.dictionary.filter(weights > 0)
        weights = weights[weights > 0]
    yield pa.record_batch({"digest": tracked, "weight": weights})


def _text_digest() -> Column:
    return unhex(sha2(collapse_whitespace(text_or_empty()), 256)).alias("digest")
