"""Shingle sets and their b-bit MinHash sketches, after Li and König, "b-bit minwise hashing" (2010).

These functions run in tasks, on a batch of texts or on one tile of documents.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# So many shingles are hashed at once; their products then fit the processor's cache.
_SHINGLES_PER_BATCH = 512


@dataclass(frozen=True)
class MinHash:
    """Which texts are alike, and how finely they are sketched.

    Texts are alike if their sets of ``shingle_words`` consecutive words have a Jaccard similarity of at least
    ``percent``. Words are compared with A-Z in lower case. A text with fewer words has one shingle, and one without
    words has none. ``bands`` of ``rows`` minima find candidates, and the low ``bits`` of all minima screen them.
    By default each of these two steps misses about one in 100,000 pairs that are just alike, and far fewer of the
    closer ones.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows: int = 4
    bits: int = 4
    tolerance: float = 4.5
    seed: int = 0

    @property
    def n_minima(self) -> int:
        """The number of hash functions."""
        return self.bands * self.rows

    @cached_property
    def least_estimate(self) -> float:
        """The estimate that is ``tolerance`` standard deviations too low for a pair that is just alike."""
        similarity = self.percent / 100
        chance = 0.5**self.bits
        agreement = chance + (1 - chance) * similarity
        return similarity - self.tolerance * math.sqrt(
            agreement * (1 - agreement) / self.n_minima
        ) / (1 - chance)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """The distinct 64-bit hashes of each text's shingles, sorted."""
        words, counts = _hash_words(texts)
        # Zeros after each text keep shingles from reaching into the next, and complete that of a short text.
        padding = self.shingle_words - 1
        words = np.insert(words, np.repeat(np.cumsum(counts), padding), 0)
        shingles = np.zeros(len(words) - padding, np.uint64)
        for place in range(self.shingle_words):
            shingles += words[place : place + len(shingles)]
            shingles *= _HASH_MULTIPLIER
            shingles ^= shingles >> np.uint64(29)
        starts = np.cumsum(counts + padding) - counts - padding
        ends = starts + np.maximum(counts - padding, np.minimum(counts, 1))
        return [
            _sorted_unique(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """For each set and hash function, the smallest 32-bit multiply-shift hash, in the upper half of 64 bits."""
        multipliers = np.random.default_rng(self.seed).integers(
            0, 2**64, self.n_minima, np.uint64
        ) | np.uint64(1)
        minima = np.full((len(sets), self.n_minima), np.iinfo(np.uint64).max, np.uint64)
        for smallest, shingles in zip(minima, sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                hashes = (
                    shingles[start : start + _SHINGLES_PER_BATCH, None] * multipliers
                )
                np.minimum(smallest, hashes.min(axis=0), out=smallest)
        return minima

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One number per set and band, equal where all the band's minima are."""
        return (
            minima.reshape(len(minima), self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """The low bits of the minimal hashes, packed into 64-bit words: first all lowest bits, then the next."""
        planes = np.zeros(
            (len(minima), self.bits, -(-self.n_minima // 64) * 64), np.uint8
        )
        for bit in range(self.bits):
            planes[:, bit, : self.n_minima] = minima >> np.uint64(32 + bit) & np.uint64(
                1
            )
        return np.packbits(planes, axis=2).reshape(len(minima), -1).view(np.uint64)

    def estimate(self, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
        """The similarity of each of ``ones`` with each of ``others``, corrected for low bits that agree by chance."""
        n_words = ones.shape[1] // self.bits
        differing = np.zeros((len(ones), len(others)), np.int32)
        for word in range(n_words):
            unequal = ones[:, word, None] ^ others[:, word]
            for column in range(word + n_words, ones.shape[1], n_words):
                unequal |= ones[:, column, None] ^ others[:, column]
            differing += np.bitwise_count(unequal)
        return 1 - differing / (self.n_minima * (1 - 0.5**self.bits))

    def are_alike[Numbers](
        self, shared: Numbers, one_size: Numbers, other_size: Numbers
    ) -> Numbers:
        """Whether sets of these sizes with so many shingles in common reach the threshold, for arrays or columns."""
        return 100 * shared >= self.percent * (one_size + other_size - shared)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts in a row, and each text's number of words."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = split.flatten().cast(pa.binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    counts = np.bincount(
        pc.list_parent_indices(split).to_numpy()[is_word], minlength=len(texts)
    )
    return hashes[coded.indices.to_numpy()[is_word]], counts


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]
