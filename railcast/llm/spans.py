"""Find and report text spans using built-in Spark functions.

A *span* has a ``start`` and an exclusive ``end`` offset in code points, and a ``kind``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from railcast.llm.columns import let

SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"


def find_matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of the leftmost non-overlapping matches of ``pattern``.

    The pattern must never match an empty string. Spark does not return match offsets, so they are computed as
    prefix sums of the lengths of the matches and the gaps between them.
    """

    def to_match_struct(value: Column, end: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = _prefix_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        return when(
            size(values) > 0, zip_with(values, ends, to_match_struct)
        ).otherwise(F.array())

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def merge_spans(matches_by_kind: Mapping[str, Column]) -> Column:
    """Combine matches of several kinds into one span array, sorted by start and then by the mapping's key order."""

    def add_rank(rank: int, matches: Column) -> Column:
        rank_col = lit(rank).alias("rank")
        return transform(
            matches,
            lambda m: struct(
                m["start"].alias("start"), rank_col, m["end"].alias("end")
            ),
        )

    def resolve_kind(span: Column) -> Column:
        kind = get(lit(list(matches_by_kind)), span["rank"])
        return struct(
            span["start"].alias("start"), span["end"].alias("end"), kind.alias("kind")
        )

    ranked_spans = concat(
        *[
            add_rank(rank, matches)
            for rank, matches in enumerate(matches_by_kind.values())
        ]
    )
    return transform(sort_array(ranked_spans), resolve_kind)


def build_audit_report(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Flatten ``doc_id`` and ``spans`` into a report for comparing scans without exposing the matched text.

    The report has an ``n_KIND`` count per base kind, a ``base_sha256`` hash of the base-kind spans, and all
    ``spans``. For the last two, spans are serialised as comma-separated ``kind:start:end`` values.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan. Appending one sum at a time would take quadratic time."""

    def add_shifted(sums: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    def scan_steps(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return let(numbers, lambda array: aggregate(scan_steps(array), array, add_shifted))
