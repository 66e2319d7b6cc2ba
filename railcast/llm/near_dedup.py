"""Near-duplicate detection with b-bit MinHash that avoids enumerating all pairs within a duplicate group.

1. Documents with identical shingle sets are linked and reduced to one representative.
2. Documents that match on an LSH band share a *bucket*. Each is compared with the bucket's most central member,
   which connects a typical duplicate group with a few comparisons per document.
3. Buckets that still span several connected components are searched exhaustively in tiles, skipping pairs within the
   largest component. Skewed buckets, such as when many documents quote the same passage, are first pruned of
   documents that provably have no further matches.

Every edge is verified against the full shingle sets, and bucket sizes are not capped.

Documents with no words or a null text are never linked. Neither are documents with a null id, whose component is
null. Rows with the same id are treated as one document, which is linked if any of its texts matches. Empty input
produces empty output.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    shiftright,
    struct,
    when,
    xxhash64,
)

from railcast.llm.columns import text_or_empty
from railcast.llm.components import find_component_roots
from railcast.llm.documents import DOC_KEY_TYPE, wrap_rows, doc_key, unwrap_rows
from railcast.llm.minhash import MinHash
from railcast.llm.tasks import map_text_batches
from railcast.llm.tiles import confirmed_links, with_shingles
from railcast.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    skew_aware_join,
)
from railcast.operators.rows import first_per_key
from railcast.storage.scratch import materialize

# A tile is a pair of blocks. On average, a block holds at most this many documents and shingles.
BLOCK_DOCUMENTS = 256
SHINGLES_PER_BLOCK = 500_000

# Above this many blocks to compare pairwise, it is worth counting a bucket's shingles and pruning it first.
SKEW_THRESHOLD_BLOCKS = 4


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and ``kept``. Other input
    columns are ignored.
    """
    sketches = _compute_sketches(docs, minhash)
    roots = _find_duplicate_roots(sketches, docs, minhash).toDF("doc_id", "root")
    joined = sketches.select("handle.doc_id", "n_shingles").join(
        roots, "doc_id", "left"
    )
    return joined.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(root, doc_id) AS component_id",
        "root IS NULL AS kept",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the rows with the smallest id in each component, preserving all columns regardless of their names."""
    duplicates = _find_duplicate_roots(
        _compute_sketches(docs, minhash), docs, minhash
    ).selectExpr("node AS doc_id")
    duplicates = (
        broadcast(duplicates)
        if is_broadcastable(duplicates)
        else duplicates.hint("shuffle_hash")
    )
    return unwrap_rows(
        wrap_rows(docs, "doc_id").join(duplicates, "doc_id", "left_anti")
    )


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    schema = f"handle {DOC_KEY_TYPE}, n_shingles long, digest binary, signature binary, bands array<long>"
    texts = docs.select(doc_key(), text_or_empty().alias("text"))
    return materialize(map_text_batches(texts, partial(_sketch_batch, minhash), schema))


def _sketch_batch(minhash: MinHash, batch: pa.RecordBatch) -> pa.RecordBatch:
    shingle_sets = minhash.shingle_sets(batch["text"])
    min_hashes = minhash.minima(shingle_sets)
    return pa.record_batch(
        {
            "handle": batch["handle"],
            "n_shingles": np.array(
                [len(shingles) for shingles in shingle_sets], np.int64
            ),
            "digest": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "signature": [
                signature.tobytes() for signature in minhash.signatures(min_hashes)
            ],
            "bands": list(minhash.band_keys(min_hashes)),
        }
    )


def _find_duplicate_roots(
    sketches: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return ``node`` and its component ``root`` for every id that is not the smallest in its component."""
    valid_sketches = sketches.filter("n_shingles > 0 AND handle.doc_id IS NOT NULL")
    unique_sketches = materialize(first_per_key(valid_sketches, ["digest"], ["handle"]))
    exact_edges = valid_sketches.selectExpr("digest", "handle.doc_id AS one").join(
        unique_sketches.selectExpr("digest", "handle.doc_id AS other"), "digest"
    )
    members = _find_shared_buckets(unique_sketches)
    hub_edges = confirmed_links(
        _build_hub_tiles(members), unique_sketches, docs, minhash
    )
    roots = find_component_roots(hub_edges.unionByName(exact_edges.drop("digest")))

    labeled = members.join(roots, col("handle.doc_id") == col("node"), "left")
    labeled = materialize(
        labeled.select(
            *members.columns, coalesce("root", "handle.doc_id").alias("component")
        )
    )
    mixed_buckets = _find_multi_component_buckets(labeled)
    if (
        skewed_buckets := mixed_buckets.filter(
            col("n_open") > SKEW_THRESHOLD_BLOCKS
        ).select("bucket")
    ).count():
        labeled = _prune_skewed_buckets(labeled, skewed_buckets, docs, minhash)
        mixed_buckets = _find_multi_component_buckets(labeled)
    new_edges = materialize(
        confirmed_links(
            _build_remaining_tiles(labeled, mixed_buckets),
            unique_sketches,
            docs,
            minhash,
        )
    )
    return find_component_roots(roots.union(new_edges)) if new_edges.count() else roots


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per document and non-singleton ``bucket``. ``load`` is the block capacity the document uses."""
    load = greatest(
        lit(SHINGLES_PER_BLOCK // BLOCK_DOCUMENTS),
        least("n_shingles", lit(SHINGLES_PER_BLOCK)),
    )
    members = sketches.select(
        "handle",
        "n_shingles",
        load.alias("load"),
        posexplode("bands").alias("band", "bucket"),
    )
    shared_buckets = materialize(
        members.groupBy("bucket")
        .agg(count("*").alias("n_members"))
        .filter("n_members > 1")
    )
    return materialize(members.join(broadcast_if_small(shared_buckets), "bucket"))


def _build_hub_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each bucket's *hub* with its other members.

    The hub is the member with the most LSH collisions across all its buckets. When duplicates are edits of one text
    and differ more from each other than from it, the hub is the original or close to it. When they extend a common
    passage, it is the one that adds the least.
    """
    rank = struct(
        -F.sum("n_members").over(Window.partitionBy("handle")), "n_shingles", "handle"
    )
    hubs = (
        members.withColumn("rank", rank)
        .groupBy("bucket")
        .agg(F.min("rank")["handle"].alias("hub"))
    )
    hub_pairs = skew_aware_join(members, hubs, ["bucket"]).filter("handle != hub")
    hub_pairs = materialize(hub_pairs.select("hub", "handle", "load").distinct())
    block_counts = hub_pairs.groupBy("hub").agg(
        _blocks(F.sum("load")).alias("n_blocks")
    )
    tile = _tile_key("hub", pmod(xxhash64("handle"), "n_blocks")).alias("tile")
    endpoints = skew_aware_join(hub_pairs, block_counts, ["hub"]).select(
        tile, posexplode(array("hub", "handle")).alias("end", "handle")
    )
    return endpoints.distinct().selectExpr(
        "tile",
        "handle",
        "end = 0 AS is_probe",
        "end = 1 AS is_target",
        "handle.doc_id AS component",
        "0 AS band",
    )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that span multiple components, with their block counts.

    *Open* blocks are compared with themselves and every other block. If a bucket needs more than one block, its
    largest component is marked ``closed`` and gets dedicated blocks that are not compared with each other. When there
    are few open documents, the closed blocks can be smaller, which balances the load at little cost.
    """
    is_large = F.sum("load") > SHINGLES_PER_BLOCK
    closed_load = when(is_large, F.max("load")).otherwise(0)
    open_load = F.sum("load") - closed_load
    closed_block_size = least(
        greatest(open_load, lit(SHINGLES_PER_BLOCK // 4)), lit(SHINGLES_PER_BLOCK)
    )
    return materialize(
        members.groupBy("bucket", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("bucket")
        .agg(
            count("*").alias("n_components"),
            when(is_large, F.max(struct("load", "component"))["component"]).alias(
                "closed"
            ),
            _blocks(open_load).alias("n_open"),
            ceil(closed_load / closed_block_size).alias("n_closed"),
        )
        .filter("n_components > 1")
    )


def _prune_skewed_buckets(
    members: DataFrame, skewed_buckets: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Remove documents from ``skewed_buckets`` that cannot match another component in the same bucket.

    A document's overlap with another component is bounded by the number of its shingles that occur outside its own
    component. If that bound is too low even against the bucket's smallest member, no comparison can succeed. Runs in
    time linear in the total text size.
    """
    skewed_members = skew_aware_join(members, skewed_buckets, ["bucket"])
    shingle_sets = with_shingles(
        skewed_members.select("handle", "component").distinct(), docs, minhash
    )
    occurrences = materialize(shingle_sets).select(
        "handle", "component", explode("shingles").alias("shingle")
    )
    shingle_flags = occurrences.groupBy("shingle").agg(
        expr("min(component) != max(component) AS is_spread")
    )
    bounds = (
        skew_aware_join(occurrences, shingle_flags.filter("is_spread"), ["shingle"])
        .groupBy("handle")
        .count()
    )

    max_overlap = col("count")
    size = col("n_shingles")
    candidates = materialize(
        skewed_members.join(bounds, "handle").filter(
            minhash.are_alike(max_overlap, size, max_overlap)
        )
    )
    min_sizes = candidates.groupBy("bucket").agg(F.min("n_shingles").alias("smallest"))
    retained = skew_aware_join(candidates, min_sizes, ["bucket"]).filter(
        minhash.are_alike(max_overlap, size, col("smallest"))
    )
    unskewed_members = skew_aware_join(members, skewed_buckets, ["bucket"], "left_anti")
    return materialize(retained.select(members.columns).unionByName(unskewed_members))


def _build_remaining_tiles(members: DataFrame, mixed_buckets: DataFrame) -> DataFrame:
    """Build tiles covering every pair of documents that share a bucket but belong to different components."""
    block_expr = "IF(component <=> closed, n_open + pmod(xxhash64(handle), n_closed), pmod(xxhash64(handle), n_open))"
    return (
        skew_aware_join(members, mixed_buckets, ["bucket"])
        .selectExpr("*", f"{block_expr} AS block")
        .selectExpr(
            "*",
            "explode(sequence(0L, n_open - 1 + IF(block < n_open, n_closed, 0))) AS met",
        )
        .withColumn(
            "tile",
            _tile_key(
                "bucket", expr("greatest(block, met) * n_open + least(block, met)")
            ),
        )
        .selectExpr(
            "tile",
            "handle",
            "block <= met AS is_probe",
            "block >= met AS is_target",
            "component",
            "band",
        )
    )


def _tile_key(group_col: str, tile_index: Column) -> Column:
    """Assign consecutive keys to the tiles of a hub or bucket, so that a hot key's tiles are distributed evenly."""
    return shiftright(xxhash64(group_col), 1) + tile_index


def _blocks(load: Column) -> Column:
    return ceil(load / SHINGLES_PER_BLOCK)
