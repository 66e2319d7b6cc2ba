"""Pretrained tokenizers, broadcast to the executors with a per-worker cache of token ids by word.

Most tokenizers never merge a word with the whitespace or punctuation that follows it. For these, texts are split
at those boundaries and each distinct piece is encoded only once. All other tokenizers receive whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from dataclasses import dataclass
from importlib.metadata import version
from itertools import batched
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from railcast.llm.tasks import to_binary_array, to_bytes_and_offsets
from railcast.storage.files import Folder

# A worker evicts entries from its token cache when the cache exceeds this size.
MEMO_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 120
_WORDS_PER_CALL = 256

# Tokenizer pipeline steps that process the text on each side of a word boundary independently.
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    _WHITESPACE_NORMALIZER,
]
_BYTE_LEVEL_PRETOKENIZER = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_PRETOKENIZERS = [
    {**_BYTE_LEVEL_PRETOKENIZER, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer for use in Spark tasks. It does not add special tokens, truncate or pad.

    ``version`` is a hash of the tokenizer file and the version of the library that loads it. ``ignores_spacing``
    is true if any run of whitespace produces the same token ids as a single space.
    """

    library: str
    definition: Broadcast
    version: str
    splits_at_words: bool
    ignores_spacing: bool

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> BroadcastTokenizer:
        """Load a ``tokenizers`` .json or ``sentencepiece`` .model file from ``folder`` (default ``$TOKENIZER_DIR``)."""
        definition = Folder(
            spark, folder or f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
        ).read_bytes(name)
        library = "sentencepiece" if name.endswith(".model") else "tokenizers"
        config = json.loads(definition) if library == "tokenizers" else {}
        splits_at_words = _splits_on_word_boundaries(config)
        return cls(
            library,
            spark.sparkContext.broadcast(definition),
            hashlib.sha256(
                f"{library} {version(library)}\n".encode() + definition
            ).hexdigest(),
            splits_at_words,
            splits_at_words
            and _WHITESPACE_NORMALIZER in _get_stage_steps(config.get("normalizer")),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts``, and each text's start offset followed by the total count."""
        data, offsets = to_bytes_and_offsets(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self.splits_at_words
            else np.unique(offsets)
        )
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        if self.definition not in _token_caches:
            _token_caches[self.definition] = _TokenCache(
                self.library, self.definition.value
            )
        ids_by_piece = _token_caches[self.definition].look_up(pieces.dictionary)
        ids, id_offsets = to_bytes_and_offsets(ids_by_piece.take(pieces.indices))
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(boundaries, offsets)] // 4,
        )


class _TokenCache:
    """Per-worker cache mapping text pieces to token ids."""

    def __init__(self, library: str, definition: bytes):
        self._ids: dict[bytes, bytes] = {}
        self._bytes = 0
        if library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
        else:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            model = tokenizers.Tokenizer.from_buffer(definition)
            model.no_truncation()
            model.no_padding()
            self._encode = lambda texts: [
                enc.ids
                for enc in model.encode_batch_fast(texts, add_special_tokens=False)
            ]

    def look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the packed 32-bit token ids for each of the distinct ``pieces``, encoding any cache misses."""
        keys = pieces.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._ids.get, keys)), pa.large_binary())
        is_miss = cached_ids.is_null()
        misses = keys[is_miss.to_numpy(zero_copy_only=False)]
        new_ids = [
            array("I", ids).tobytes()
            for batch in batched(misses, _WORDS_PER_CALL)
            for ids in self._encode([piece.decode(errors="replace") for piece in batch])
        ]
        self._ids.update(zip(misses, new_ids))
        self._bytes += (
            _CACHE_ENTRY_BYTES * len(new_ids)
            + sum(map(len, misses))
            + sum(map(len, new_ids))
        )
        # Evict in LIFO order: frequent words are cached early, so the newest entries are least likely to be reused.
        if self._bytes > MEMO_BYTES:
            while self._bytes > 0.9 * MEMO_BYTES:
                self._bytes -= _CACHE_ENTRY_BYTES + sum(map(len, self._ids.popitem()))
        return pc.replace_with_mask(
            cached_ids, is_miss, pa.array(new_ids, pa.large_binary())
        )


# A worker releases a broadcast when it starts a task that does not use it; the weak key then frees its cache too.
_token_caches: WeakKeyDictionary[Broadcast, _TokenCache] = WeakKeyDictionary()


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries, starts of whitespace, and periods or commas that follow a-z."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:] = (data > 0x20) & (data < 0x7F)
    # These are the UTF-8 lead bytes of two-byte characters from U+00C0 upwards.
    is_boundary[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary[:-1] &= (data == 0x20) | (data == 0x0A)
    is_boundary[1:-1] |= (
        (data[:-1] >= ord("a"))
        & (data[:-1] <= ord("z"))
        & np.isin(data[1:], list(b".,"), kind="sort")
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_on_word_boundaries(config: dict) -> bool:
    first_step, *remaining_steps = _get_stage_steps(config.get("pre_tokenizer")) or [{}]
    return (
        any(
            pretokenizer.items() <= first_step.items()
            for pretokenizer in _WORD_PRETOKENIZERS
        )
        and all(
            _BYTE_LEVEL_PRETOKENIZER.items() <= step.items() for step in remaining_steps
        )
        and all(
            step in _WORD_LOCAL_NORMALIZERS
            for step in _get_stage_steps(config.get("normalizer"))
        )
        and not any(
            re.search(r"[\s.,]", token["content"]) or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


def _get_stage_steps(stage: dict | None) -> list[dict]:
    if not stage:
        return []
    return stage.get("normalizers", stage.get("pretokenizers", [stage]))
