"""Test the PII patterns and the semi-CRF against reference implementations. All personal data is synthetic."""

import hashlib
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from railcast.llm import queries
from railcast.llm.pii import Tagger, default_tagger, find_pii, find_pii_spans
from railcast.llm.pii_examples import generate_examples
from railcast.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from railcast.llm.semi_crf import Candidates, TrainingExample, SemiCrf
from railcast.llm.spans import SPANS_TYPE
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)


def extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    weighted = (
        digit * (1 + position % 2) for position, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 12 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple[int, int, str]]:
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_pii(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for start, end, kind in find_pii_spans(text, default_tagger())
    ]


@pytest.fixture
def lattice() -> tuple[SemiCrf, Candidates]:
    """Return a random two-label model and all candidate segments of up to three tokens in a five-token sequence."""
    rng = np.random.default_rng(1)
    begin, end = np.array(
        [
            (begin, end)
            for begin in range(5)
            for end in range(begin + 1, min(begin + 3, 5) + 1)
        ]
    ).T
    candidates = Candidates(begin, end, rng.integers(0, 9, (len(begin), 3)))
    return SemiCrf(rng.normal(size=(9, 2)), rng.normal(size=(2, 2))), candidates


def enumerate_segmentations(candidates: Candidates, start: int = 0):
    yield []
    for row in np.flatnonzero(candidates.begin >= start):
        for kind in range(2):
            yield from (
                [(row, kind), *rest]
                for rest in enumerate_segmentations(candidates, candidates.end[row])
            )


def reference_score(
    model: SemiCrf, candidates: Candidates, segmentation: list[tuple[int, int]]
) -> float:
    transitions = [
        (kind, next_kind)
        for (a, kind), (b, next_kind) in pairwise(segmentation)
        if candidates.end[a] == candidates.begin[b]
    ]
    emission_score = sum(
        model.weights[candidates.features[row], kind].sum()
        for row, kind in segmentation
    )
    return emission_score + sum(
        model.transitions[transition] for transition in transitions
    )


def test_decode_returns_highest_scoring_segmentation(lattice):
    model, candidates = lattice
    for seed in range(30):
        rng = np.random.default_rng(seed)
        model.weights[:], model.transitions[:] = rng.normal(
            -0.3, 1, (9, 2)
        ), rng.normal(0, 2, (2, 2))
        best_score = max(
            reference_score(model, candidates, segmentation)
            for segmentation in enumerate_segmentations(candidates)
        )
        row_by_span = {
            span: row for row, span in enumerate(zip(candidates.begin, candidates.end))
        }
        decoded = [
            (row_by_span[begin, end], kind)
            for begin, end, kind in model.decode([candidates])
        ]
        assert reference_score(model, candidates, decoded) == pytest.approx(best_score)


def test_gradient_matches_finite_differences(lattice):
    model, candidates = lattice
    ground_truth = [(0, 1), (4, 0)]

    def loss() -> float:
        scores = [
            reference_score(model, candidates, segmentation)
            for segmentation in enumerate_segmentations(candidates)
        ]
        return np.logaddexp.reduce(scores) - reference_score(
            model, candidates, ground_truth
        )

    features, weight_gradients, transition_gradients = model.gradient(
        [TrainingExample(candidates, ground_truth)] * 2
    )
    assert features.tolist() == list(range(9))
    for parameters, expected in (
        (model.weights, weight_gradients),
        (model.transitions, transition_gradients),
    ):
        for index in np.ndindex(parameters.shape):
            loss_before = loss()
            parameters[index] += 1e-7
            assert 2 * (loss() - loss_before) / 1e-7 == pytest.approx(
                expected[index], abs=1e-4
            )


@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@@..- (+10é",
                "a.b",
                "255.",
                "256",
                "0007.",
                "4111111111111111",
                "555-0100",
            ]
        )
    )
)
@settings(max_examples=1_000)
def test_patterns_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_spans("".join(fragments))


def test_unseen_examples_are_tagged_with_exact_boundaries():
    examples = generate_examples(1_000, seed=1)
    expected = {
        (index, span) for index, (_, spans) in enumerate(examples) for span in spans
    }
    predicted = {
        (index, span)
        for index, (text, _) in enumerate(examples)
        for span in default_tagger().tag(text)
    }
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


@pytest.mark.parametrize(
    ("kind", "sentence"),
    [
        ("mailbox", "You can write to <jo.smith [at] example [dot] org> any time."),
        ("mailbox", "Schreiben Sie an <jürgen@example.de>, danke."),
        ("telephone", "Ring the desk on <(202) 555-0143> before noon."),
        ("account", "Pay into IBAN <DE02 1203 0000 0000 2020 51> by Friday."),
        ("identity", "Their SSN is <078-05-1120>."),
        ("birthdate", "The author was born on <4 July 1976> in a small town."),
        ("person", "Yesterday <Dr. Alex Example> signed the form."),
        ("address", "Deliver it to <221 Maple Street>, please."),
        (
            "host",
            "The login came from <2001:0db8:85a3:0000:0000:8a2e:0370:7334> twice.",
        ),
    ],
)
def test_model_detects_pii_missed_by_patterns(kind, sentence):
    assert (kind, re.search("<(.*)>", sentence)[1]) in detect_pii(
        re.sub("[<>]", "", sentence)
    )


@pytest.mark.parametrize(
    "sentence",
    [
        "Licensed under the Example License, Version 2.0.",
        "In 1998 the town had 12,400 people, up 3.5% from 1990.",
        "The report was published on 4 July 2019 at 10:30.",
        "Look at the red dot on page 12 of chapter 3.",
        "Upgrade to release 10.4.2 and set the limit to 65536.",
    ],
)
def test_non_pii_numbers_are_not_flagged(sentence):
    assert detect_pii(sentence) == []


def test_job_reports_all_pattern_spans_and_does_not_flag_clean_documents(
    spark, medium_dir
):
    stored_rows = sorted(read_stored_rows(medium_dir, "documents", "doc_id", "text"))
    for (doc_id, text), (*row, spans) in zip(
        stored_rows,
        collect_sorted(queries.personal_data(spark, medium_dir)),
        strict=True,
    ):
        pattern_spans = sorted(reference_spans(text), key=lambda span: span[0])
        expected_spans = [f"{kind}:{start}:{end}" for start, end, kind in pattern_spans]
        counts = [
            sum(span[2] == kind for span in pattern_spans) for kind in PATTERN_KINDS
        ]
        assert row == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert [
            span for span in spans.split(",") if span.partition(":")[0] in PATTERN_KINDS
        ] == expected_spans
        assert pattern_spans or not spans or re.search("[0-9]{16}|@", text)


def test_handles_edge_case_rows_and_long_texts(spark):
    adversarial_texts = [
        "a" * 10**6 + "@",
        "1" * 10**6,
        "1." * 50_000,
        "+1" + " " * 10**6,
        "a@" * 50_000,
    ]
    long_text = f"😀 {generate_text(1, 200_000)} a@example.org"
    rows = [
        *make_edge_case_rows(),
        *[(n, text) for n, text in enumerate(adversarial_texts)],
        (5, long_text),
    ]
    result_df = find_pii(make_documents_df(spark, rows))
    assert result_df.count() == len(rows)
    assert collect_sorted(result_df.filter("size(spans) > 0 AND doc_id != 2")) == [
        (5, [(len(long_text) - 13, len(long_text), "email")])
    ]
    assert find_pii(make_documents_df(spark, [])).isEmpty()


def test_tagger_learns_new_entity_type_from_table(spark):
    positives = [
        (f"see badge K-{n} now", [(10, 16, "badge")]) for n in range(1_000, 1_060)
    ]
    negatives = [(f"see room {n} now", []) for n in range(1_000, 1_060)]
    tagger = Tagger.fit_table(
        spark.createDataFrame(
            positives + negatives, f"text string, spans {SPANS_TYPE}"
        ),
        100,
    )
    assert tagger.tag("lost badge Q-7777 in room 7777") == [(11, 17, "badge")]
