"""Test that secret patterns match the reference regexes and that randomness tests distinguish keys from words.

All credentials are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, struct

from railcast.llm import queries
from railcast.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    select_significant,
    infer_alphabet,
)
from railcast.llm.secret_scan import PATTERN_KINDS, find_secrets
from tests.comparison import get_final_plan, collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    read_stored_rows,
)

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

NON_SECRET_TOKENS = [
    "internationalizations",
    "Donaudampfschifffahrtsgesellschaft",
    "AbstractSingletonProxyFactoryBean",
    "getElementsByClassName2",
    "MAXIMUM_NUMBER_OF_CONNECTIONS",
    "COUNTERREVOLUTIONARIES",
    "usr/local/share/applications",
    "state-of-the-art-results-2024",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "00000000000000000000000a",
    "deadbeefdeadbeefdeadbeef00",
    "31415926535897932384626433",
    "--------------------------",
]


def find_reference_spans(text: str | None) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def generate_random_key(alphabet: str, length: int, seed: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def get_flagged_tokens(spark, tokens: list[str]) -> list[str]:
    docs = make_documents_df(
        spark, [(n, f"é {token}.") for n, token in enumerate(tokens)]
    )
    spans = dict(find_secrets(docs).collect())
    return [
        token
        for n, token in enumerate(tokens)
        if (2, 2 + len(token), "random") in spans[n]
    ]


def test_job_reports_all_pattern_spans_without_false_positives_udfs_or_shuffles(
    spark, medium_dir
):
    report_df = queries.leaked_secrets(spark, medium_dir)
    stored_rows = sorted(read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    for (doc_id, text), (*row, spans) in zip(
        stored_rows, collect_sorted(report_df), strict=True
    ):
        expected_spans = [
            f"{kind}:{start}:{end}" for start, end, kind in find_reference_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in PATTERN_KINDS
        ]
        assert row == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert [
            span for span in spans.split(",") if span.startswith(PATTERN_KINDS)
        ] == expected_spans
        assert expected_spans or not spans
    assert not re.search("Python|Pandas|Arrow|Exchange", get_final_plan(report_df))


def test_span_offsets_are_correct_for_edge_cases_and_dense_matches(spark):
    fragments = [
        *" =:'\"\n😀é",
        " = ",
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        "c",
    ]
    rng = random.Random(0)
    rows = [
        *make_edge_case_rows(),
        *[(n, "".join(rng.choices(fragments, k=60))) for n in range(400)],
    ]
    rows += [
        (401, "token=abcdef " * 20_000),
        (402, "a1" * 100_000),
        (403, "token" + " " * 100_000),
    ]
    pattern_spans = F.filter("spans", lambda span: span["kind"] != "random")
    result_df = find_secrets(make_documents_df(spark, rows)).select(
        "doc_id", pattern_spans
    )
    assert collect_sorted(result_df) == sort_rows(
        (row[0], find_reference_spans(row[1])) for row in rows
    )
    assert find_secrets(make_documents_df(spark, [])).isEmpty()


def test_flags_keys_in_every_encoding_and_ignores_non_secret_tokens(spark):
    keys_by_encoding = {
        name: [generate_random_key(alphabet, 40, n) for n in range(50)]
        for name, alphabet in ENCODINGS.items()
    }
    flagged = set(
        get_flagged_tokens(
            spark,
            [
                *NON_SECRET_TOKENS,
                *(key for keys in keys_by_encoding.values() for key in keys),
            ],
        )
    )
    assert not flagged & set(NON_SECRET_TOKENS)
    assert min(len(flagged & set(keys)) for keys in keys_by_encoding.values()) >= 45


def test_detection_threshold_is_stricter_for_short_keys(spark):
    flagged = get_flagged_tokens(
        spark,
        [
            generate_random_key(ENCODINGS["base62"], length, n)
            for length in (19, 20, 60)
            for n in range(100)
        ],
    )
    n_too_short, n_short, n_long = (
        sum(len(key) == length for key in flagged) for length in (19, 20, 60)
    )
    assert (n_too_short, n_long) == (0, 100)
    assert 50 < n_short < 95


def test_randomness_scores_match_reference_formulas(spark):
    alphabet = ENCODINGS["base62"]
    key = generate_random_key(alphabet, 48, 1)
    inferred_alphabet, scores = (
        spark.range(1)
        .select(infer_alphabet(lit(key)), run_randomness_tests(lit(key), lit(alphabet)))
        .first()
    )

    def chi_squared_z_score(observed: np.ndarray, probabilities: np.ndarray) -> float:
        dof = len(probabilities) - 1
        chi_squared = (
            (observed - 48 * probabilities) ** 2 / (48 * probabilities)
        ).sum()
        return ((chi_squared / dof) ** (1 / 3) - 1 + 2 / (9 * dof)) / (
            2 / (9 * dof)
        ) ** 0.5

    values = np.array([alphabet.index(symbol) for symbol in key])
    standardized = (values - 30.5) / np.arange(62).std()
    n_runs = 1 + np.count_nonzero(np.diff(values > 30))
    assert inferred_alphabet == alphabet
    assert scores.asDict() == pytest.approx(
        {
            "symbols": chi_squared_z_score(
                np.bincount(values, minlength=62), np.full(62, 1 / 62)
            ),
            "classes": chi_squared_z_score(
                np.histogram(values, [0, 10, 36, 62])[0], np.array([10, 26, 26]) / 62
            ),
            "runs": (1 + 47 / 2 - n_runs) / (47 / 4) ** 0.5,
            "serial": standardized[1:] @ standardized[:-1] / 47**0.5,
        }
    )


@pytest.mark.parametrize(
    ("p_values", "selected"),
    [
        ([0.04], [0.04]),
        ([0.04, 0.9], []),
        ([0.03, 0.9, 0.02, 0.035], [0.03, 0.02, 0.035]),
        ([0.01, 0.5], [0.01]),
    ],
)
def test_select_significant_applies_benjamini_hochberg(spark, p_values, selected):
    candidates = array(*[struct(lit(value).alias("p_value")) for value in p_values])
    assert (
        spark.range(1)
        .select(select_significant(candidates, 0.05)["p_value"])
        .first()[0]
        == selected
    )
