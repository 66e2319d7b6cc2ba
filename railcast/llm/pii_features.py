"""Candidate span generation and span-level feature extraction for the PII tagger.

A candidate has at most ``MAX_TOKENS`` tokens and ``MAX_CHARACTERS`` characters, lies on a single line, and contains an
*anchor*: a digit, a literal or obfuscated at sign, or a title. Only passages around anchors need to be tokenized.
"""

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import xxhash

from railcast.llm.pii_patterns import is_byte
from railcast.llm.semi_crf import FEATURE_BITS, Candidates

MAX_TOKENS = 16
MAX_CHARACTERS = 80

# Keywords that occur in PII or act as context cues, in English, German, French and Spanish.
WORD_CLASSES = {
    "title": "Mr Mrs Ms Dr Prof Herr Frau Mme Mlle Sr Sra".split(),
    "at": ["at"],
    "dot": ["dot"],
    "street_after": "Street Road Avenue Lane Drive Boulevard Rd Ave Straße Weg Platz".split(),
    "street_before": "rue allée chemin calle avenida paseo".split(),
    "month": "January February March April May June July August September October November December".split(),
    "telephone": "call phone tel telephone mobile fax Telefon Handy téléphone teléfono móvil".split(),
    "account": "card account IBAN Konto Karte carte compte tarjeta cuenta".split(),
    "identity": "SSN passport Ausweis Reisepass passeport pasaporte DNI".split(),
    "birth": "born birth birthday DOB geboren Geburtsdatum naissance nacimiento".split(),
    "impersonal": "version release build order invoice ISBN page total price serial updated published".split(),
}

ANCHOR_PATTERN = (
    rf"[0-9@]|[\[(](?:at|AT)[\])]|\b(?:dot|DOT|{'|'.join(WORD_CLASSES['title'])})\b"
)

_WORD_TO_CLASS = {
    word.lower(): class_idx
    for class_idx, words in enumerate(WORD_CLASSES.values())
    for word in words
}
_TOKEN_FORMS = [
    "number",
    "lower",
    "capitalised",
    "upper",
    "mixed",
    "@",
    ",",
    ":",
    "other",
]
_ANCHOR_REGEX = re.compile(ANCHOR_PATTERN, re.ASCII)
_TOKEN_PATTERN = re.compile(r"[^\W_]+|[\S\n]")
_CONTEXT_CHARACTERS = 40
_CONTEXT_TOKENS = 4
_TOKENS_PER_BATCH = 2_048
_HASH_POWERS = np.cumprod(np.full(MAX_TOKENS, 0x9E3779B97F4A7C15, np.uint64)).view(
    np.int64
)


def extract_passages(text: str) -> Iterator["Passage"]:
    """Yield the passages of ``text`` that cover all candidate spans and their context."""
    margin = MAX_CHARACTERS + _CONTEXT_CHARACTERS
    start = 0
    end = 0
    for anchor in _ANCHOR_REGEX.finditer(text):
        if anchor.start() - margin >= end:
            if end:
                yield Passage(text, start, end)
            start = anchor.start() - margin
        end = anchor.end() + margin
    if end:
        yield Passage(text, start, end)


class Passage:
    """A tokenized ``text[start:end]``. Each token is an alphanumeric run or a single other character.

    ``starts`` and ``ends`` are the tokens' character offsets in the text. Both sides are padded with newline tokens.
    """

    def __init__(self, text: str, start: int, end: int):
        tokens = (
            (*match.span(), *_featurize_token(match[0]))
            for match in _TOKEN_PATTERN.finditer(text, start, end)
        )
        left_pad, right_pad = (
            [(offset, offset, *_featurize_token("\n"))] * _CONTEXT_TOKENS
            for offset in (start, min(end, len(text)))
        )
        token_table = np.fromiter(chain(left_pad, tokens, right_pad), (np.int64, 8)).T
        (
            self.starts,
            self.ends,
            self._word,
            self._shape,
            self._classes,
            self._digits,
            self._opens,
            self._closes,
        ) = token_table
        self._spaced = np.append(0, self.starts[1:] > self.ends[:-1])
        self._spelling = self._shape + self._spaced
        self._form = 2 * (self._classes % (1 << len(_TOKEN_FORMS))) + self._spaced
        self._is_break = self._word == self._word[0]
        self._is_anchor = np.zeros(len(self.starts), bool)
        anchor_offsets = [
            match.start() for match in _ANCHOR_REGEX.finditer(text, start, end)
        ]
        self._is_anchor[np.searchsorted(self.ends, anchor_offsets, "right")] = True

    def portions(self) -> Iterator[Candidates]:
        """Yield all candidates in batches of bounded size, ordered by start token."""
        start_tokens = np.flatnonzero(self._opens)
        for batch_start in range(0, len(start_tokens), _TOKENS_PER_BATCH):
            yield self._candidates(
                start_tokens[batch_start : batch_start + _TOKENS_PER_BATCH]
            )

    def _candidates(self, start_tokens: np.ndarray) -> Candidates:
        # Each row is a window of token indices from one start token, so cumulative aggregates give span-level values.
        windows = np.minimum(
            start_tokens[:, None] + np.arange(MAX_TOKENS), len(self.starts) - 1
        )
        is_candidate = (
            np.logical_or.accumulate(self._is_anchor[windows], axis=1)
            & ~np.logical_or.accumulate(self._is_break[windows], axis=1)
            & (self.ends[windows] - self.starts[start_tokens, None] <= MAX_CHARACTERS)
            & (self._closes[windows] > 0)
        )
        row, n_extra_tokens = np.nonzero(is_candidate)
        begin = start_tokens[row]
        end = begin + n_extra_tokens + 1

        shape = self._shape
        has_leading_space = self._spaced
        spaced_shape = self._spelling
        form = self._form
        hash_terms = spaced_shape[windows] * _HASH_POWERS
        hash_terms[:, 0] = shape[start_tokens]
        span_shape = np.cumsum(hash_terms, axis=1)[is_candidate]
        n_digits = np.cumsum(self._digits[windows], axis=1)[is_candidate]
        n_spaces = (
            np.cumsum(has_leading_space[windows], axis=1)[is_candidate]
            - has_leading_space[begin]
        )
        classes = np.bitwise_or.accumulate(self._classes[windows], axis=1)[is_candidate]
        context_classes = np.bitwise_or.reduce(
            self._classes[begin[:, None] - 1 - np.arange(_CONTEXT_TOKENS)], axis=1
        )
        context_cues = context_classes >> len(_TOKEN_FORMS)
        features = [
            np.zeros_like(begin),
            span_shape,
            _combine_hashes(span_shape, context_cues),
            classes,
            _combine_hashes(classes, n_extra_tokens),
            _combine_hashes(classes, n_spaces),
            _combine_hashes(classes, n_digits),
            _combine_hashes(classes, context_cues, n_digits),
            shape[begin],
            _combine_hashes(
                shape[begin], spaced_shape[begin + 1] * (n_extra_tokens > 0)
            ),
            shape[end - 1],
            _combine_hashes(
                spaced_shape[end - 1], shape[end - 2] * (n_extra_tokens > 0)
            ),
            context_cues,
            self._word[begin - 1],
            _combine_hashes(shape[begin - 1], has_leading_space[begin]),
            _combine_hashes(
                form[begin - 2] // 2, form[begin - 1], has_leading_space[begin]
            ),
            spaced_shape[end],
            _combine_hashes(form[end], form[end + 1]),
        ]
        feature_hashes = _combine_hashes(
            np.column_stack(features), np.arange(len(features)), 0
        ).view(np.uint64)
        return Candidates(
            begin,
            end,
            (feature_hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int32),
        )


def _featurize_token(token: str) -> tuple[int, int, int, int, bool, bool]:
    """Return (word hash, shape hash, class bitmask, digit count, can start a span, can end a span)."""
    return (
        _featurize_short_token(token)
        if len(token) <= MAX_CHARACTERS
        else _featurize_short_token("�")
    )


@lru_cache(maxsize=1 << 16)
def _featurize_short_token(token: str) -> tuple[int, int, int, int, bool, bool]:
    n_digits = sum(map(token.count, "0123456789"))
    if n_digits == len(token):
        form, detail = (
            "number",
            f"{min(n_digits, 20)} {n_digits == 3 and is_byte(token)}",
        )
    elif n_digits:
        form = "mixed"
        detail = (
            "hex"
            if re.fullmatch("[0-9a-f]{2,4}", token)
            else f"{token.isupper()} {len(token) // 4}"
        )
    elif token.isalnum():
        form = (
            "upper"
            if token.isupper()
            else "capitalised" if token[0].isupper() else "lower"
        )
        detail = str(_WORD_TO_CLASS.get(token.lower(), len(token) == 1))
    else:
        form, detail = token if token in _TOKEN_FORMS else "other", token
    class_mask = 1 << _TOKEN_FORMS.index(form)
    if token.lower() in _WORD_TO_CLASS:
        class_mask |= 1 << (len(_TOKEN_FORMS) + _WORD_TO_CLASS[token.lower()])
    word_hash, shape_hash = (
        xxhash.xxh3_64_intdigest(text.encode()) >> 2
        for text in (token.lower(), f"{form} {detail}")
    )
    return (
        word_hash,
        shape_hash,
        class_mask,
        n_digits,
        token.isalnum() or token in "(+",
        token.isalnum(),
    )


def _combine_hashes(hashes: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    for other in others:
        hashes = (hashes ^ hashes >> 31) * _HASH_POWERS[0] + other
    return hashes
