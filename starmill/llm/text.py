"""Vectorized word splitting and hashing over a batch of texts stored as one array of code points."""

import functools
import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmill.llm import arrays

# Character class bit flags. BLANK is ASCII whitespace, and SPACE is any Unicode whitespace.
LETTER, MARK, DIGIT, UPPER, BLANK, SPACE, UNSPACED = (1 << bit for bit in range(7))

# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana, and the Han ideographs.
_UNSPACED_RANGES = (
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0x20000, 0x323AF),
)

_HASH_BASE = 0x9E3779B97F4A7C15
_CACHED_POWERS = 1 << 19


class Spans(NamedTuple):
    """Ordered character spans. The spans of text `i` are at `bounds[i]:bounds[i + 1]`."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of spans in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each span."""
        return arrays.owners(self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-span values for each text."""
        return arrays.reduce_lists(values, self.bounds)


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


class CharacterBuffer:
    """Concatenated texts, with a newline before and after each. Text `i` starts at `bounds[i]`."""

    def __init__(self, texts: pa.Array):
        strings = decode_texts(texts)
        self.joined = "\n".join(["", *strings, ""])
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), "<u4").astype(
            np.int64
        )
        self.bounds = 1 + arrays.lengths_to_offsets(
            np.array([len(string) + 1 for string in strings], np.int64)
        )
        self.kinds = _char_class_table().take(self.codes)

    def are(self, flags: int) -> np.ndarray:
        """Return a mask of the characters in any of the classes in `flags`."""
        return (self.kinds & flags) != 0

    def among(self, ascii_characters: str) -> np.ndarray:
        """Return a mask of the characters that appear in `ascii_characters`."""
        lookup = np.zeros(256, bool)
        lookup[list(ascii_characters.encode("ascii"))] = True
        return np.frombuffer(self._clipped_to_bytes.translate(lookup.tobytes()), bool)

    @functools.cached_property
    def _clipped_to_bytes(self) -> bytes:
        return np.minimum(self.codes, 255).astype(np.uint8).tobytes()

    def lowered(self) -> np.ndarray:
        """Return the lowercased code points."""
        return self.codes + _lowercase_offset_table().take(self.codes, mode="clip")

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def spans(self, start: np.ndarray, end: np.ndarray) -> Spans:
        """Build spans from sorted offsets, grouped by text."""
        return Spans(start, end, np.searchsorted(start, self.bounds))

    def runs(self, mask: np.ndarray) -> Spans:
        """Return the maximal runs of characters selected by `mask`, which must exclude newlines."""
        edges = np.flatnonzero(mask[1:] != mask[:-1])
        return self.spans(edges[::2] + 1, edges[1::2] + 1)

    def words(self) -> Spans:
        """Split into words on ASCII whitespace, keeping punctuation."""
        return self.runs(~self.are(BLANK))

    def terms(self, mask: np.ndarray | None = None) -> Spans:
        """Return runs of alphanumerics, or of `mask` if given. In scripts without spaces, each character is a term."""
        mask = self.are(LETTER | MARK | DIGIT) if mask is None else mask
        is_unspaced = self.are(UNSPACED)
        if not is_unspaced.any():
            return self.runs(mask)
        is_boundary = ~mask[1:] | ~mask[:-1] | is_unspaced[1:] | is_unspaced[:-1]
        return self.spans(
            np.flatnonzero(is_boundary & mask[1:]) + 1,
            np.flatnonzero(is_boundary & mask[:-1]) + 1,
        )


class RollingHasher:
    """Computes a 64-bit rolling hash of any span of code points in constant time (Karp and Rabin, 1987)."""

    def __init__(self, codes: np.ndarray):
        powers, self._inverses = (
            _cached_hash_powers()
            if len(codes) <= _CACHED_POWERS
            else _compute_hash_powers(len(codes))
        )
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(
            codes.view(np.uint64) * powers[1 : len(codes) + 1], out=self._sums[1:]
        )

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        polynomial = (
            self._sums.take(end) - self._sums.take(start)
        ) * self._inverses.take(start)
        return arrays.mix64(polynomial + (end - start).view(np.uint64))


def _compute_hash_powers(count: int) -> np.ndarray:
    factors = np.ones((2, count + 1), np.uint64)
    factors[0, 1:], factors[1, 1:] = _HASH_BASE, pow(_HASH_BASE, -1, 1 << 64)
    return np.cumprod(factors, axis=1, out=factors)


@functools.cache
def _cached_hash_powers() -> np.ndarray:
    return _compute_hash_powers(_CACHED_POWERS)


@functools.cache
def _char_class_table() -> np.ndarray:
    all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    flags = np.zeros(len(all_chars), np.uint8)
    flags[np.strings.isalpha(all_chars)] |= LETTER
    flags[np.strings.isdecimal(all_chars)] |= DIGIT
    flags[np.strings.isupper(all_chars)] |= UPPER
    flags[np.strings.isspace(all_chars)] |= SPACE
    flags[list(b" \t\n\v\f\r")] |= BLANK
    flags[
        [code for code in range(0x20000) if unicodedata.category(chr(code))[0] == "M"]
    ] |= MARK
    for first, last in _UNSPACED_RANGES:
        flags[first : last + 1] |= UNSPACED
    return flags


@functools.cache
def _lowercase_offset_table() -> np.ndarray:
    upper_codes = np.flatnonzero(_char_class_table() & UPPER)
    offsets = np.zeros(upper_codes[-1] + 2, np.int32)
    offsets[upper_codes] = [ord(chr(code).lower()[0]) - code for code in upper_codes]
    return offsets
