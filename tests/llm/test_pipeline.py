"""Test that each pipeline stage processes the full output of the previous stage. The low-quality text is synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    make_documents_table,
    replace_words,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})

CLEAN_ROWS = [(n, generate_text(n, 100 + 7 * n), "abc"[n % 3]) for n in range(90)]
LOW_QUALITY_ROWS = [
    (n, generate_text(n).replace(" ", "$$$ "), "a") for n in range(100, 130)
]
EXACT_DUPLICATE_ROWS = [
    (200 + n, CLEAN_ROWS[n][1].replace(" ", "  ", 3), "b") for n in range(5)
]
NEAR_DUPLICATES = [
    (300 + n, replace_words(CLEAN_ROWS[n][1], 50, mark="other"), "c")
    for n in range(3, 9)
]


def write_corpus(data_dir, rows: list[tuple], labels: dict[int, int]) -> str:
    table = make_documents_table(rows)
    pq.write_table(
        table.append_column("score", table["doc_id"]), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table([list(labels), list(labels.values())], LABELS_SCHEMA),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


@pytest.fixture
def stage_inputs(monkeypatch) -> dict:
    """Capture the input DataFrame of each stage during a run, keyed by stage name."""
    inputs = {}

    def wrap_stage(name, stage):
        return name, lambda spark, docs, data_dir: stage(
            spark, inputs.setdefault(name, docs), data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [wrap_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return inputs


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, tmp_path, stage_inputs):
    rows = [
        *CLEAN_ROWS,
        *LOW_QUALITY_ROWS,
        *EXACT_DUPLICATE_ROWS,
        *NEAR_DUPLICATES,
        *[row for row in make_edge_case_rows() if row[0] != 904],
    ]
    labels = {row[0]: 1 for row in CLEAN_ROWS[:60]} | {
        row[0]: 0 for row in LOW_QUALITY_ROWS[:20]
    }
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, rows, labels))

    def get_input_ids(stage: str) -> list[int]:
        return [
            doc_id
            for (doc_id,) in collect_sorted(
                stage_inputs[stage].filter("doc_id BETWEEN 0 AND 899"), "doc_id"
            )
        ]

    assert get_input_ids("exact_dedup") == [
        row[0] for row in CLEAN_ROWS + EXACT_DUPLICATE_ROWS + NEAR_DUPLICATES
    ]
    assert get_input_ids("near_dedup") == [
        row[0] for row in CLEAN_ROWS + NEAR_DUPLICATES
    ]
    assert get_input_ids("source_mixing") == [row[0] for row in CLEAN_ROWS]
    assert set(Counter(get_input_ids("packing")).values()) == {1, 2}
    assert collect_sorted(packed_df.filter("piece = 0"), "doc_id") == collect_sorted(
        stage_inputs["packing"], "doc_id"
    )
    assert all(
        docs.columns == ["doc_id", "text", "source", "score"]
        for docs in stage_inputs.values()
    )
    assert all(docs.inputFiles() for docs in stage_inputs.values())


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).isEmpty()
