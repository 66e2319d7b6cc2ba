"""Tests that exact deduplication matches the reference SQL, regardless of how many digests are heavy hitters."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from railcast.llm import queries
from railcast.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    find_heavy_hitters,
    misra_gries,
)
from railcast.llm.statements import EXACT_DEDUP_SQL
from tests.comparison import assert_same_rows, collect_sorted
from tests.llm.corpus import (
    assert_unchanged_columns,
    make_documents_df,
    make_documents_table,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    query_documents,
)

WHITESPACE_ROWS = [
    (1, "a b"),
    (2, "a \t\n b"),
    (3, " a b"),
    (4, "\na\x0bb"),
    (5, "A b"),
    (6, "a\xa0b"),
    (None, "a b"),
]
ROWS = [
    *make_edge_case_rows(),
    *WHITESPACE_ROWS,
    *[(n, "hot" if n % 3 == 0 else generate_text(n % 40, 5)) for n in range(10, 310)],
]


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query_documents(
        EXACT_DEDUP_SQL, pq.read_table(f"{medium_dir}/documents.parquet")
    )
    assert_same_rows(queries.exact_duplicates(spark, medium_dir), expected)


@pytest.mark.parametrize("counters", [1, 4, 1000])
def test_handles_edge_cases_and_hot_key(spark, counters):
    groups_df = find_duplicate_groups(make_documents_df(spark, ROWS), counters)
    actual_df = groups_df.selectExpr(
        "* EXCEPT (digest)", "lower(hex(digest)) AS text_sha256"
    )
    assert_same_rows(
        actual_df, query_documents(EXACT_DEDUP_SQL, make_documents_table(ROWS))
    )


@pytest.mark.parametrize("counters", [4, 1000])
def test_keeps_one_full_row_per_text(spark, counters):
    docs_df = make_documents_df(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df, counters)
    expected_groups = query_documents(
        EXACT_DEDUP_SQL, make_documents_table(ROWS)
    ).to_pylist()
    assert collect_sorted(deduped_df, "doc_id") == sort_rows(
        {row["text_sha256"]: (row["keep_id"],) for row in expected_groups}.values()
    )
    assert_unchanged_columns(deduped_df, docs_df)


def test_returns_only_verified_heavy_hitters(spark):
    digests_df = spark.range(3_000, numPartitions=5).selectExpr(
        "id AS doc_id",
        "binary(CASE WHEN id % 3 = 1 THEN 'hot' ELSE string(id % 700) END) AS digest",
    )
    assert collect_sorted(find_heavy_hitters(digests_df, counters=8)) == [
        (b"hot", 1, 1_000)
    ]


@given(
    st.lists(st.lists(st.integers(0, 12), max_size=30), max_size=6), st.integers(1, 6)
)
def test_misra_gries_satisfies_error_bound(batches, counters):
    arrays = [
        pa.array([bytes([value]) for value in batch], pa.binary()) for batch in batches
    ]
    (summary,) = misra_gries(
        (pa.record_batch({"digest": array}) for array in arrays), counters
    )
    weights = {row["digest"][0]: row["weight"] for row in summary.to_pylist()}
    counts = Counter(value for batch in batches for value in batch)
    assert len(weights) <= counters
    assert all(
        0 <= n - weights.get(value, 0) <= counts.total() / (counters + 1)
        for value, n in counts.items()
    )


def test_handles_empty_input(spark):
    assert find_duplicate_groups(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
