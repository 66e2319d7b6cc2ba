"""Find near-duplicate links between documents in the same *tile*, a group small enough for one task.

A tile's *probes* are compared with its *targets*. MinHash signatures filter out most pairs, and only the documents
in the remaining candidate pairs are re-read for exact verification. A link is emitted only if it merges two separate
connected components, so a tile yields fewer links than it has documents.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from railcast.llm.documents import DOC_KEY_TYPE, fetch_texts
from railcast.llm.minhash import MinHash
from railcast.llm.tasks import to_bytes_and_offsets, map_groups, map_text_batches
from railcast.operators.rows import first_per_key
from railcast.storage.scratch import materialize

_PROBES_PER_STEP = 64


def confirmed_links(
    tiles: DataFrame, sketches: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified near-duplicate id pairs (``one``, ``other``) forming a spanning forest within each tile.

    ``tiles`` has the columns ``tile``, ``handle``, ``is_probe``, ``is_target``, the document's current ``component``
    and an LSH ``band``. Pairs that also collide in an earlier band are skipped, as that band's tiles cover them.
    """
    sketched_df = tiles.join(
        sketches.select("handle", "n_shingles", "signature", "bands"), "handle"
    )
    schema = f"tile long, handle {DOC_KEY_TYPE}, component long, slot int, partners array<int>"
    candidates_df = materialize(
        map_groups(sketched_df, "tile", partial(_find_candidates, minhash), schema)
    )

    shingled_df = with_shingles(candidates_df, docs, minhash)
    return map_groups(
        shingled_df,
        "tile",
        partial(_verify_candidates, minhash),
        "one long, other long",
    )


def with_shingles(df: DataFrame, docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Add the hashed ``shingles`` of the document identified by each row's ``handle``.

    The join carries texts rather than shingle sets: texts compress well, and this join can reuse the shuffle from
    a large text fetch.
    """
    texts_df = fetch_texts(docs, materialize(df.select("handle").distinct()))
    joined_df = df.join(first_per_key(texts_df, ["handle"], ["handle"]), "handle")
    return map_text_batches(
        joined_df,
        partial(_shingle_batch, minhash),
        f"{joined_df.drop('text').schema.toDDL()}, shingles array<long>",
    )


def _find_candidates(minhash: MinHash, tile: pa.Table) -> pa.Table:
    """Return the documents in candidate pairs, each with its tile row index (``slot``) and its ``partners``' slots."""
    is_probe, is_target, component, band, sizes = (
        tile[name].to_numpy()
        for name in ("is_probe", "is_target", "component", "band", "n_shingles")
    )
    signatures = (
        to_bytes_and_offsets(tile["signature"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(tile), -1)
    )
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
    probes = np.flatnonzero(is_probe)
    targets = np.flatnonzero(is_target)
    is_both = is_probe & is_target

    partners = [targets[:0]] * len(tile)
    is_candidate = np.zeros(len(tile), bool)
    for start in range(0, len(probes), _PROBES_PER_STEP):
        probe_batch = probes[start : start + _PROBES_PER_STEP]
        pair_mask = (
            minhash.estimate(signatures[probe_batch], signatures[targets])
            >= minhash.least_estimate
        )
        pair_mask &= component[probe_batch, None] != component[targets]
        for row in np.flatnonzero(pair_mask.any(axis=1)):
            probe = probe_batch[row]
            candidates = targets[pair_mask[row]]
            is_reverse_pair = (
                is_both[probe] & is_both[candidates] & (candidates < probe)
            )
            shares_earlier_band = (
                bands[candidates, : band[probe]] == bands[probe, : band[probe]]
            ).any(axis=1)
            passes_size_filter = minhash.are_alike(
                np.minimum(sizes[probe], sizes[candidates]),
                sizes[probe],
                sizes[candidates],
            )
            partners[probe] = candidates[
                passes_size_filter & ~is_reverse_pair & ~shares_earlier_band
            ]
            is_candidate[partners[probe]] = True
            is_candidate[probe] |= len(partners[probe]) > 0

    slots = np.flatnonzero(is_candidate)
    return (
        tile.select(["tile", "handle", "component"])
        .take(slots)
        .append_column("slot", pa.array(slots, pa.int32()))
        .append_column(
            "partners",
            pa.array(
                [partners[slot].astype(np.int32) for slot in slots],
                pa.list_(pa.int32()),
            ),
        )
    )


def _shingle_batch(minhash: MinHash, batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["text"].dictionary_encode()
    shingle_sets = pa.array(
        [shingles.view(np.int64) for shingles in minhash.shingle_sets(texts.dictionary)]
    )
    return batch.drop_columns("text").append_column(
        "shingles", shingle_sets.take(texts.indices)
    )


def _verify_candidates(minhash: MinHash, tile: pa.Table) -> pa.Table:
    shingles = tile["shingles"].combine_chunks()
    encoded = shingles.flatten().dictionary_encode()
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    shingle_sets = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    slots = tile["slot"].to_numpy()
    component = tile["component"].to_numpy().copy()
    slot_to_row = np.zeros(slots.max() + 1, np.int64)
    slot_to_row[slots] = np.arange(len(tile))

    links = []
    is_in_probe = np.zeros(len(encoded.dictionary), bool)
    for probe, partners in enumerate(tile["partners"].to_numpy()):
        candidates = slot_to_row[partners]
        candidates = candidates[component[candidates] != component[probe]]
        if not len(candidates):
            continue
        is_in_probe[shingle_sets[probe]] = True
        hits = is_in_probe[
            np.concatenate([shingle_sets[candidate] for candidate in candidates])
        ]
        is_in_probe[shingle_sets[probe]] = False
        n_shared = np.add.reduceat(
            hits, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        for candidate in candidates[
            minhash.are_alike(n_shared, sizes[probe], sizes[candidates])
        ]:
            if component[candidate] != component[probe]:
                component[component == component[candidate]] = component[probe]
                links.append((probe, candidate))

    id_pairs = pc.struct_field(tile["handle"], "doc_id").to_numpy()[
        np.array(links, np.int64).reshape(-1, 2)
    ]
    return pa.table({"one": id_pairs[:, 0], "other": id_pairs[:, 1]})
