"""Vectorized tokenization of text batches into offset arrays and case-insensitive hashes."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

import numpy as np

from towerline.llm.batches import sizes_to_offsets, mix64

# A token is a run of characters of one class. GAP characters are separators, and each LONE
# character is its own token.
GAP, WORD, SYMBOL, LONE = range(4)

# Kana and ideographs, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0x20000, 0x323AF),
)
_HASH_BASE = 0x9E3779B97F4A7C15


def letters(char: str) -> int:
    """Classify a character, treating only letters and combining marks as token characters."""
    if unicodedata.category(char)[0] not in "LM":
        return GAP
    return (
        LONE
        if any(low <= ord(char) <= high for low, high in _UNSPACED_SCRIPT_RANGES)
        else WORD
    )


def letters_and_digits(char: str) -> int:
    return letters(char) or (WORD if char.isnumeric() else GAP)


def words_and_symbols(char: str) -> int:
    """Classify a character, also treating runs of punctuation and other symbols as tokens."""
    return letters_and_digits(char) or (GAP if char.isspace() else SYMBOL)


def build_char_table(
    codes: np.ndarray, char_func: Callable[[str], object]
) -> np.ndarray:
    """Build a lookup table of ``char_func(char)`` by code point, populated only for ``codes``."""
    unique_codes = np.flatnonzero(np.bincount(codes))
    values = np.array([char_func(chr(code)) for code in [0, *unique_codes.tolist()]])
    table = np.zeros((unique_codes.max(initial=0) + 1, *values.shape[1:]), values.dtype)
    table[unique_codes] = values[1:]
    return table


@dataclass(frozen=True)
class Words:
    """The tokens of a batch of texts, in reading order.

    ``codes`` holds the code points of all texts, with a space before and after each. ``starts``
    and ``ends`` are the token offsets into it, and ``origins`` the start offset of each text.
    ``counts`` is the number of tokens per text, and ``text`` the index of each token's text.
    """

    codes: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    counts: np.ndarray
    text: np.ndarray
    _running_hash: np.ndarray
    _unshift: np.ndarray

    @classmethod
    def split(
        cls, texts: list[bytes], classify: Callable[[str], int] = letters_and_digits
    ) -> Self:
        decoded = [text.decode(errors="replace") for text in texts]
        joined = " ".join(["", *decoded, ""])
        codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.intp)
        text_offsets = sizes_to_offsets([len(text) + 1 for text in decoded]) + 1
        kind_by_code, lower_by_code = build_char_table(
            codes, lambda c: (classify(c), ord(c.lower()[0]))
        ).T
        kinds = kind_by_code.astype(np.uint8).take(codes)
        boundaries = np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] == LONE)) + 1
        start_indices = np.flatnonzero(kinds.take(boundaries) != GAP)
        starts = boundaries.take(start_indices)
        ends = boundaries.take(start_indices + 1)
        counts = np.diff(np.searchsorted(starts, text_offsets))

        # Prefix sums of a polynomial hash give the hash of any substring with one subtraction.
        char_hashes = mix64(
            np.where(kind_by_code == GAP, ord(" "), lower_by_code).astype(np.uint64)
        )
        prefix_hashes = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(
            char_hashes.take(codes) * _powers(_HASH_BASE, len(codes)),
            out=prefix_hashes[1:],
        )
        inverse_powers = _powers(pow(_HASH_BASE, -1, 1 << 64), len(codes))
        text = np.repeat(np.arange(len(texts)), counts)
        return cls(
            codes,
            text_offsets[:-1],
            starts,
            ends,
            kinds[starts],
            counts,
            text,
            prefix_hashes,
            inverse_powers,
        )

    def hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return 64-bit hashes of spans of ``codes``, lowercased and with separators as spaces."""
        span_sums = self._running_hash.take(ends) - self._running_hash.take(starts)
        return mix64(span_sums * self._unshift.take(starts))

    def hashes(self) -> np.ndarray:
        return self.hash_between(self.starts, self.ends)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
        shifted = np.roll(values, 1)
        shifted[sizes_to_offsets(self.counts)[:-1][self.counts > 0]] = fill_value
        return shifted

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, values, len(self.counts)).astype(float)


def _powers(base: int, count: int) -> np.ndarray:
    """Return ``base ** 1`` through ``base ** count``, modulo 2 ** 64."""
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
