"""Test that token ids match the reference tokenizer libraries and that cached texts are encoded only once."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from railcast.llm import queries
from railcast.llm import tokenizer as tokenizer_module
from railcast.llm.token_counts import count_tokens
from railcast.llm.tokenizer import BroadcastTokenizer
from railcast.storage.table import Table
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    reference_token_ids,
    generate_text,
    read_stored_rows,
)
from tests.running import stopped_at

WORDS = queries.COUNTING_TOKENIZER
BYTES = queries.PACKING_TOKENIZER

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　́'sS1.,!éßΣİ文😀",
    "  ",
    " ",
    "ll",
    "word",
    "<|endoftext|>",
]
text_batches = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=8
)


def encode_texts(tokenizer: BroadcastTokenizer, texts: list[str]) -> list[list[int]]:
    ids, offsets = tokenizer.encode(pa.array(["sliced off", *texts])[1:])
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]]


def compute_reference_counts(tokenizer_name: str, rows: list[tuple]) -> list[tuple]:
    ids = reference_token_ids(tokenizer_name, [row[1] for row in rows])
    return sort_rows(
        (row[0], len((row[1] or "").encode()), len(token_ids))
        for row, token_ids in zip(rows, ids)
    )


@pytest.mark.parametrize("name", [WORDS, BYTES])
def test_splitting_at_word_boundaries_preserves_token_ids(spark, name):
    tokenizer = BroadcastTokenizer.load(spark, name)
    assert tokenizer.splits_at_words

    @given(text_batches)
    @settings(max_examples=500, deadline=None)
    def assert_matches_reference(texts):
        assert encode_texts(tokenizer, texts) == reference_token_ids(name, texts)

    assert_matches_reference()


def test_word_cache_eviction_preserves_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokenizer_module, "MEMO_BYTES", 0)
    tokenizer = BroadcastTokenizer.load(spark, BYTES)
    for seed in (1, 2, 1):
        assert encode_texts(tokenizer, [generate_text(seed)]) == reference_token_ids(
            BYTES, [generate_text(seed)]
        )


def test_non_splittable_tokenizers_encode_full_texts(spark, tmp_path):
    tokenizer = BroadcastTokenizer.load(spark, "piece_bpe_32k.model")
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    texts = ["", "two  spaces\nand a line", generate_text(1)]
    assert encode_texts(tokenizer, texts) == reference_tokenizer.encode(texts)

    config = json.loads(Path(os.environ["TOKENIZER_DIR"], BYTES).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    assert not BroadcastTokenizer.load(
        spark, "prefixed.json", str(tmp_path)
    ).splits_at_words


def test_job_matches_reference_token_counts(spark, medium_dir):
    expected = compute_reference_counts(
        WORDS, read_stored_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted(queries.token_counts(spark, medium_dir)) == [
        (*row, row[2] > 2048) for row in expected
    ]


def test_cache_inserts_only_distinct_misses_per_tokenizer(spark, tmp_path):
    cache = Table(spark, str(tmp_path))
    initial_rows = [(1, "a b"), (2, "a b"), (3, "a \n b"), (4, "<|endoftext|>")]
    extended_rows = [*initial_rows, (5, "<|ENDOFTEXT|>")]

    def run_and_get_cache_size(tokenizer_name: str, rows: list[tuple]) -> int:
        counts_df = count_tokens(
            make_documents_df(spark, rows),
            BroadcastTokenizer.load(spark, tokenizer_name),
            cache.path,
        )
        assert collect_sorted(counts_df) == compute_reference_counts(
            tokenizer_name, rows
        )
        return cache.read().count()

    assert run_and_get_cache_size(WORDS, []) == 0
    assert run_and_get_cache_size(WORDS, initial_rows) == 2
    version = cache.version()
    assert (run_and_get_cache_size(WORDS, initial_rows), cache.version()) == (
        2,
        version,
    )
    with stopped_at(cache.path):
        run_and_get_cache_size(WORDS, extended_rows)
    assert run_and_get_cache_size(WORDS, extended_rows) == 3
    assert run_and_get_cache_size(BYTES, extended_rows) == 3 + 4
