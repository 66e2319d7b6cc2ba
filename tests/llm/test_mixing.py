"""Tests that per-source targets match an iterative reference allocation and that sampling meets them."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from railcast.llm import queries
from railcast.llm.mixing import Mixture, count_copies, mix_sources
from tests.comparison import get_final_plan, collect_sorted
from tests.llm.corpus import (
    assert_unchanged_columns,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    split_words,
)


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        uncapped_sources = [
            source for source in sorted_sources if source not in capped_targets
        ]
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, uncapped_sources))
            for source in uncapped_sources
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped_sources
            if shares[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return shares | capped_targets
        capped_targets |= newly_capped


def assert_matches_targets(actual: list[tuple], input_rows: list[tuple]) -> None:
    sizes = Counter()
    for _, text, source in input_rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    expected = sort_rows(
        (doc_id, len(split_words(text)), sizes[source], targets[source])
        for doc_id, text, source in input_rows
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [float(row[3]) for row in expected]
    )
    for (*_, copies), (*_, source_size, target) in zip(actual, expected):
        rate = Fraction(target, source_size or 1)
        assert math.floor(rate) <= copies <= math.ceil(rate)


def test_job_matches_targets_without_python_udfs(spark, medium_dir):
    mix_df = queries.source_mix(spark, medium_dir)
    input_rows = read_stored_rows(medium_dir, "documents", "doc_id", "text", "source")
    assert_matches_targets(collect_sorted(mix_df.drop("taken")), input_rows)
    assert mix_df.where("taken != size * copies").isEmpty()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_final_plan(mix_df)
    )


def test_replicates_each_row_by_its_copy_count(spark):
    docs_df = make_documents_df(
        spark,
        [
            *make_edge_case_rows(),
            *[(n, generate_text(n, 900), "abc"[n % 3]) for n in range(60)],
        ],
    )
    mixed_df = mix_sources(docs_df.repartition(5), queries.MIXTURE)
    copy_counts = collect_sorted(
        count_copies(docs_df, queries.MIXTURE), "doc_id", "copies"
    )
    assert collect_sorted(mixed_df, "doc_id") == [
        (doc_id,) for doc_id, copies in copy_counts for _ in range(copies)
    ]
    assert_unchanged_columns(mixed_df, docs_df)


def test_approximates_targets_with_explicit_weights_and_size_column(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "nullif(string(id % 3), '2') AS source", "id % 7 AS tokens"
    )
    mixed_df = mix_sources(
        docs_df, Mixture({"0": 1, None: 4}, budget=0.8), size=col("tokens")
    )
    total_tokens = docs_df.agg(F.sum("tokens")).first()[0]
    tokens_by_source = dict(mixed_df.groupBy("source").sum("tokens").collect())
    assert tokens_by_source == {
        "0": pytest.approx(0.16 * total_tokens, rel=0.04),
        None: pytest.approx(0.64 * total_tokens, rel=0.04),
    }


def test_handles_empty_input(spark):
    assert count_copies(make_documents_df(spark, []), queries.MIXTURE).isEmpty()
    assert mix_sources(make_documents_df(spark, []), queries.MIXTURE).isEmpty()
