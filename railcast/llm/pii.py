"""PII detection using regex patterns, plus a model for what the patterns miss. Detection requires no shuffle."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from railcast.llm.documents import select_id_and_text
from railcast.llm.pii_examples import generate_examples
from railcast.llm.pii_features import ANCHOR_PATTERN, extract_passages
from railcast.llm.pii_patterns import Span, find_pattern_spans
from railcast.llm.semi_crf import Candidates, TrainingExample, SemiCrf
from railcast.llm.spans import SPANS_TYPE
from railcast.llm.tasks import map_text_batches

MAX_TRAINING_ROWS = 5_000

_SPANS_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)


@dataclass(frozen=True)
class Tagger:
    """A semi-Markov CRF that jointly predicts span boundaries and their labels (``kinds``)."""

    kinds: tuple[str, ...]
    model: SemiCrf

    @classmethod
    def fit(cls, sentences: Sequence[tuple[str, Sequence[Span]]]) -> Tagger:
        """Train on short texts and their spans, which must not overlap. Spans that match no candidate are ignored."""
        kinds = tuple(sorted({kind for _, spans in sentences for _, _, kind in spans}))
        if not kinds:
            raise ValueError("A tagger needs at least one marked span to learn from.")
        examples = [
            example
            for text, spans in sentences
            for example in _build_training_examples(text, spans, kinds)
        ]
        return cls(kinds, SemiCrf.fit(examples, len(kinds)))

    @classmethod
    def fit_table(
        cls, sentences_df: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
    ) -> Tagger:
        """Train on up to ``max_training_rows`` rows, sampled by hash, each with a short ``text`` and its ``spans``."""
        sample_df = (
            sentences_df.select("text", "spans")
            .dropna()
            .orderBy(xxhash64("text"), "spans")
        )
        rows = sample_df.take(max_training_rows)
        return cls.fit(
            [
                (text, [(span.start, span.end, span.kind) for span in spans])
                for text, spans in rows
            ]
        )

    def tag(self, text: str) -> list[Span]:
        """Return the most likely spans in the full text, ordered by start offset."""
        return [
            (int(passage.starts[begin]), int(passage.ends[end - 1]), self.kinds[kind])
            for passage in extract_passages(text)
            for begin, end, kind in self.model.decode(passage.portions())
        ]


@cache
def default_tagger() -> Tagger:
    """Return a tagger for the PII kinds in ``pii_examples``, trained deterministically on first use and cached."""
    return Tagger.fit(generate_examples(MAX_TRAINING_ROWS))


def find_pii(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in each row's full text, sorted by start offset and then kind.

    The patterns detect the kinds ``email``, ``ip``, ``card`` and ``phone``, in that order, and their spans are always
    kept. Tagger spans are added unless contained in a pattern span. The default tagger detects obfuscated emails, IPv6
    addresses, account, phone and ID numbers, dates of birth, names with a title and street addresses.

    Null or empty text yields no spans. Every input row produces an output row, including duplicates and rows with a
    null ID. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    # The model is safe to broadcast because its size is fixed: 1 MB of weights per kind.
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(
        tagger or default_tagger()
    )
    return map_text_batches(
        select_id_and_text(docs),
        partial(_scan, broadcast_tagger),
        f"doc_id long, spans {SPANS_TYPE}",
    )


def find_pii_spans(text: str, tagger: Tagger) -> list[Span]:
    """Return the combined pattern and tagger spans for a single text, sorted by start offset."""
    pattern_spans = sorted(find_pattern_spans(text), key=lambda span: span[0])
    starts = [span[0] for span in pattern_spans]
    max_ends = [0, *accumulate((span[1] for span in pattern_spans), max)]
    tagger_spans = [
        span
        for span in tagger.tag(text)
        if max_ends[bisect_right(starts, span[0])] < span[1]
    ]
    return sorted([*pattern_spans, *tagger_spans], key=lambda span: span[0])


def _scan(tagger: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    # Texts without an anchor can be skipped: pattern matches, like tagger spans, always contain one.
    has_anchor = pc.match_substring_regex(batch["text"], ANCHOR_PATTERN).to_pylist()
    spans = [
        find_pii_spans(text.as_py(), tagger.value) if should_scan else []
        for text, should_scan in zip(batch["text"], has_anchor)
    ]
    return pa.record_batch(
        {"doc_id": batch["doc_id"], "spans": pa.array(spans, _SPANS_TYPE)}
    )


def _build_training_examples(
    text: str, spans: Sequence[Span], kinds: Sequence[str]
) -> Iterator[TrainingExample]:
    for passage in extract_passages(text):
        if batches := list(passage.portions()):
            candidates = Candidates(*map(np.concatenate, zip(*batches)))
            offsets = zip(
                passage.starts[candidates.begin].tolist(),
                passage.ends[candidates.end - 1].tolist(),
            )
            row_by_offsets = {
                offset_pair: row for row, offset_pair in enumerate(offsets)
            }
            matched_spans = [
                span for span in sorted(spans) if span[:2] in row_by_offsets
            ]
            yield TrainingExample(
                candidates,
                [
                    (row_by_offsets[start, end], kinds.index(kind))
                    for start, end, kind in matched_spans
                ],
            )
