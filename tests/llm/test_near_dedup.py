"""Tests that near-duplicate connected components match a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from railcast.llm import near_dedup, queries
from railcast.llm.components import find_component_roots
from railcast.llm.minhash import MinHash
from railcast.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from railcast.llm.statements import NEAR_DEDUP_SQL
from railcast.storage.scratch import materialize
from tests.comparison import assert_same_rows, collect_sorted
from tests.llm.corpus import (
    assert_unchanged_columns,
    make_documents_df,
    replace_words,
    make_edge_case_rows,
    generate_text,
    query_documents,
    split_words,
)


def make_near_duplicate_rows() -> list[tuple]:
    """Build near-threshold variants (without their original), a long chain, a shared passage and very short texts."""
    rng = random.Random(0)
    texts = [
        replace_words(
            generate_text(1, 100),
            *rng.sample(range(100), rng.randint(1, 3)),
            mark=f"e{n}",
        )
        for n in range(120)
    ]
    texts += [
        " ".join(split_words(generate_text(2, 500))[start : start + 100])
        for start in range(0, 400, 10)
    ]
    texts += [f"{generate_text(3, 80)} {generate_text(100 + n, 20)}" for n in range(40)]
    texts += [
        "a b c d e f g h",
        "a b c d e f g",
        "A b  c\nd e f",
        "a b",
        "A\tB ",
        "b a",
        "É b",
        "é b",
        "",
        " ",
        None,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.fixture
def tile_sizes(monkeypatch) -> list[int]:
    """Set the block size to 50 and record the number of documents in each tile."""
    original_confirmed_links = near_dedup.confirmed_links
    sizes = []

    def record_tile_sizes(tiles_df, *args):
        sizes.extend(size for _, size in tiles_df.groupBy("tile").count().collect())
        return original_confirmed_links(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 50)
    monkeypatch.setattr(near_dedup, "confirmed_links", record_tile_sizes)
    return sizes


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query_documents(
        NEAR_DEDUP_SQL, pq.read_table(f"{medium_dir}/documents.parquet")
    )
    assert_same_rows(queries.near_duplicates(spark, medium_dir), expected)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, tile_sizes):
    rows = [
        (n, f"{generate_text(1, 100)} {generate_text(100 + n, 20)}")
        for n in range(1_500)
    ]
    assert (
        find_near_duplicate_groups(make_documents_df(spark, rows))
        .filter("NOT kept")
        .isEmpty()
    )
    assert sum(tile_sizes) < 10 * 1_500


def test_bounds_tile_size_and_comparisons_for_large_duplicate_group(spark, tile_sizes):
    rows = [
        (
            n,
            (
                replace_words(generate_text(1, 200), n % 200, mark=f"e{n}")
                if n % 4
                else "Same"
            ),
        )
        for n in range(2_000)
    ]
    groups_df = find_near_duplicate_groups(make_documents_df(spark, rows))
    assert collect_sorted(groups_df.groupBy("component_id").count()) == [
        (0, 500),
        (1, 1_500),
    ]
    assert max(tile_sizes) < 100
    assert sum(tile_sizes) < 4 * 1_500


def test_handles_edge_cases_and_preserves_columns(spark):
    near_duplicates = [
        (1, replace_words(generate_text(904, 30_000), 5, 29_000)),
        (950, replace_words(generate_text(907), 7)),
        (951, replace_words(generate_text(908), 7)),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            *near_duplicates,
            (952, generate_text(909)),
            (953, None),
            (None, "One"),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    expected = [
        None,
        None,
        -(2**62) - 1,
        1,
        900,
        901,
        902,
        903,
        905,
        906,
        906,
        907,
        907,
        952,
        953,
    ]
    assert [doc_id for (doc_id,) in collect_sorted(deduped_df, "doc_id")] == expected
    assert_unchanged_columns(deduped_df, docs_df)


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


@given(st.lists(st.text("abA \n\xa0", max_size=24), min_size=1, max_size=6))
def test_hashed_shingles_preserve_set_overlap(texts):
    def build_shingles(text: str) -> set[tuple]:
        words = split_words(text.lower())
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = MinHash().shingle_sets(pa.array(texts))
    for text, hashes in zip(texts, shingle_sets):
        assert len(hashes) == len(build_shingles(text))
        assert len(np.intersect1d(hashes, shingle_sets[0])) == len(
            build_shingles(text) & build_shingles(texts[0])
        )


@pytest.mark.parametrize("minhash", [MinHash(), MinHash(bits=1, bands=25)])
@pytest.mark.parametrize(("size", "shared"), [(100, 0), (100, 50), (70, 60), (7, 6)])
def test_jaccard_estimates_are_unbiased(minhash, size, shared):
    union_hashes = np.random.default_rng(0).integers(
        0, 2**64, (400, 2 * size - shared), np.uint64
    )
    left_minima, right_minima = (
        minhash.minima(list(sets))
        for sets in (union_hashes[:, :size], union_hashes[:, -size:])
    )
    estimates = minhash.estimate(
        minhash.signatures(left_minima), minhash.signatures(right_minima)
    ).diagonal()
    assert estimates.mean() == pytest.approx(shared / union_hashes.shape[1], abs=0.015)
    if shared / union_hashes.shape[1] >= 0.75:
        assert estimates.min() >= minhash.least_estimate
        assert (
            (minhash.band_keys(left_minima) == minhash.band_keys(right_minima))
            .any(axis=1)
            .all()
        )


def test_finds_connected_components_of_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 200)],
        (200, 201),
        (201, 202),
        (202, 200),
    ]
    roots_df = find_component_roots(
        spark.createDataFrame([*edges, (300, 300), (None, 1)], "a long, b long")
    )
    assert collect_sorted(roots_df) == [
        (node, node // 100 * 100) for node in range(203) if node % 100
    ]
