"""Test that bin packing is optimal on small instances and that documents round-trip through packed sequences."""

import random
import zlib
from array import array
from collections import defaultdict
from functools import cache
from itertools import accumulate, chain

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railcast.llm import queries
from railcast.llm.bin_completion import best_fit_decreasing, lower_bound, pack_bins
from railcast.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from railcast.llm.tokenizer import BroadcastTokenizer
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    reference_token_ids,
    read_stored_rows,
)


def optimal_bin_count(sizes: list[int], capacity: int) -> int:
    @cache
    def min_bins(index: int, loads: tuple[int, ...]) -> int:
        if index == len(sizes):
            return len(loads)
        options = [
            [*loads[:n], load + sizes[index], *loads[n + 1 :]]
            for n, load in enumerate([*loads, 0])
        ]
        return min(
            min_bins(index + 1, tuple(sorted(option)))
            for option in options
            if max(option) <= capacity
        )

    return min_bins(0, ())


def reference_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    """Return the expected (doc_id, piece, start, length, ids) for every chunk."""
    chunks = []
    for row, ids in zip(
        rows, reference_token_ids(queries.PACKING_TOKENIZER, [row[1] for row in rows])
    ):
        ids = [*ids, 2]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            chunks.append(
                (
                    row[0],
                    chunk_index,
                    start,
                    end - start,
                    array("I", ids[start:end]).tobytes(),
                )
            )
    return sort_rows(chunks)


def validate_and_count_sequences(placements: list[tuple], capacity: int) -> int:
    """Check sorted (sequence_id, offset, length) rows for gaps and overflow, and return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in placements:
        sequences[sequence_id].append((offset, length))
    for chunks in sequences.values():
        *starts, total = accumulate((length for _, length in chunks), initial=0)
        assert [offset for offset, _ in chunks] == starts
        assert total <= capacity
    return len(sequences)


@given(
    st.integers(1, 60).flatmap(
        lambda capacity: st.tuples(
            st.lists(st.integers(1, capacity), max_size=11), st.just(capacity)
        )
    )
)
@settings(max_examples=300, deadline=None)
def test_small_instances_are_solved_exactly(instance):
    sizes, capacity = instance
    bins = pack_bins(sizes, capacity, max_steps=10**6)
    assert sorted(chain(*bins)) == sorted(sizes)
    assert all(sum(items) <= capacity for items in bins)
    assert (
        lower_bound(sizes, capacity) <= len(bins) == optimal_bin_count(sizes, capacity)
    )


def test_search_finds_optimum_when_best_fit_is_suboptimal():
    rng, n_improved = random.Random(0), 0
    for _ in range(100):
        sizes = [rng.randint(15, 55) for _ in range(10)]
        optimum = optimal_bin_count(sorted(sizes, reverse=True), 100)
        assert len(pack_bins(sizes, 100, max_steps=10**6)) == optimum
        n_improved += optimum < len(best_fit_decreasing(sizes, 100))
    assert n_improved > 3


def test_falls_back_to_best_fit_when_max_steps_is_zero():
    assert [
        len(pack_bins([4, 4, 3, 3, 3, 3], 10, max_steps)) for max_steps in (0, 10)
    ] == [3, 2]


def test_job_packs_all_tokens_with_near_optimal_sequence_count(spark, medium_dir):
    packed_df = queries.packed_sequences(spark, medium_dir)
    chunks = reference_pieces(
        read_stored_rows(medium_dir, "documents", "doc_id", "text"), 1024
    )
    assert collect_sorted(packed_df.drop("sequence_id", "offset")) == [
        (*chunk, zlib.crc32(ids)) for *chunk, ids in chunks
    ]
    lengths = [chunk[3] for chunk in chunks]
    n_sequences = validate_and_count_sequences(
        collect_sorted(packed_df, "sequence_id", "offset", "length"), 1024
    )
    assert n_sequences <= min(
        len(best_fit_decreasing(lengths, 1024)), 1.005 * lower_bound(lengths, 1024)
    )


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        *make_edge_case_rows(),
        (1, " a" * 63),
        (2, " a" * 64),
        (3, "an <|endoftext|> inside"),
    ]
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, rows),
        BroadcastTokenizer.load(spark, queries.PACKING_TOKENIZER),
        64,
        end_id=2,
    )
    packed_df = pack_chunks(chunks_df, 64, pieces_per_shard=500)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert sort_rows(unpacked) == reference_pieces(rows, 64)


def test_empty_corpus(spark):
    assert queries.build_packing_layout(make_documents_df(spark, [])).isEmpty()
