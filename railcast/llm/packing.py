"""Pack tokenized documents into as few training sequences as possible, splitting only those that do not fit in one.

Apply ``tokenize_and_chunk``, ``pack_chunks`` and ``assemble_sequences`` in that order.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from railcast.llm import bin_completion
from railcast.llm.documents import wrap_rows, select_id_and_text
from railcast.llm.tasks import to_binary_array, map_groups, map_text_batches
from railcast.llm.tokenizer import BroadcastTokenizer
from railcast.operators.ordered import add_row_numbers
from railcast.storage.scratch import materialize

CHUNKS_PER_SHARD = 20_000
STEPS_PER_CHUNK = 2
MIN_STEPS = 5_000


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: BroadcastTokenizer, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into chunks of ``capacity`` tokens; the first may be shorter.

    Each chunk has ``doc_id``, ``piece`` (the chunk index), ``start`` (its token offset in the document), ``length``
    and ``ids`` (token ids as little-endian uint32). A null or empty text yields only ``end_id``. Every row is chunked,
    including duplicates and rows with a null id; other columns are ignored.
    """
    chunk_fn = partial(_chunk_batch, tokenizer, capacity, end_id)
    return map_text_batches(
        select_id_and_text(docs),
        chunk_fn,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(
    chunks: DataFrame, capacity: int, pieces_per_shard: int = CHUNKS_PER_SHARD
) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to chunks with a ``length`` of 1 to ``capacity``, preserving other columns.

    Chunks are sorted by length and sharded round-robin, so every shard has roughly the corpus's length distribution
    and little efficiency is lost by packing shards independently. Each shard is packed with bin completion, which is
    never worse than best-fit decreasing. Chunks of equal length are ordered by a content hash, so results are
    deterministic. Empty input produces empty output.
    """
    chunks = chunks.drop("sequence_id", "offset")
    # The serial number breaks ties between identical rows. It is materialized before anything depends on it.
    tiebreakers = [
        xxhash64("*").alias("lot"),
        monotonically_increasing_id().alias("serial"),
    ]
    wrapped = materialize(wrap_rows(chunks, "length", *tiebreakers))
    n_shards = max(1, -(-wrapped.count() // pieces_per_shard))
    ranked = add_row_numbers(wrapped, ["length", "lot", "serial"], "place")
    sharded = ranked.selectExpr(
        "box", "length", "place", f"place % {n_shards} AS shard"
    )
    schema = f"{wrapped.select('box').schema.toDDL()}, sequence_id long, offset long"
    packed = map_groups(
        sharded, "shard", partial(_pack_shard, capacity, pieces_per_shard), schema
    )
    return packed.select("box.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and the chunk ``offsets`` for attention masking."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    offsets = col("parts.offset").alias("offsets")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select("sequence_id", token_ids.alias("ids"), offsets)
    )


def _chunk_batch(
    tokenizer: BroadcastTokenizer, capacity: int, end_id: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    token_ids, offsets = tokenizer.encode(batch["text"])
    token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False)
    n_tokens = np.diff(offsets) + 1
    n_chunks = -(-n_tokens // capacity)
    doc_index = np.repeat(np.arange(len(batch)), n_chunks)
    remaining_chunks = np.cumsum(n_chunks)[doc_index] - 1 - np.arange(len(doc_index))
    end = n_tokens[doc_index] - remaining_chunks * capacity
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": (n_chunks[doc_index] - 1 - remaining_chunks).astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": to_binary_array(
                token_ids, token_ids.itemsize * np.append(0, np.cumsum(length))
            ),
        }
    )


def _pack_shard(capacity: int, pieces_per_shard: int, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("place")
    lengths = shard["length"].to_numpy().tolist()
    bins = bin_completion.pack_bins(
        lengths, capacity, MIN_STEPS + STEPS_PER_CHUNK * len(lengths)
    )
    sizes = np.array([size for items in bins for size in items])
    bin_index = np.repeat(np.arange(len(bins)), [len(items) for items in bins])
    shard_offset = np.cumsum(sizes) - sizes
    offset = shard_offset - shard_offset[np.searchsorted(bin_index, bin_index)]
    size_order = np.argsort(sizes, kind="stable")
    base_id = shard["shard"][0].as_py() * pieces_per_shard
    return pa.table(
        {
            "box": shard["box"],
            "sequence_id": base_id + bin_index[size_order],
            "offset": offset[size_order],
        }
    )
