"""Encode texts with a `tokenizers` vocabulary, caching token IDs per word to run several times faster."""

import functools
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from starmill.llm import arrays
from starmill.llm.text import LETTER, MARK, SPACE, CharacterBuffer, RollingHasher, Spans

_MEMORY_BITS = 21
_MEMORY_IDS = 1 << 22
# Uncached words are joined with this separator and tokenized in batches, as call overhead exceeds the cost of a word.
_SEPARATOR = " ~"
_WORDS_PER_CALL = 256
_PROBE = "It's one of the  New York\n\n  Times' 1,000 (été) \xa0words. \n\tEnd in the\nend end End~ a.b!?\r\nx "


class Vocabulary:
    """A tokenizer's JSON definition, read once and sent to the executors with the job.

    Relative paths are resolved against the `TOKENIZER_DIR` environment variable.
    """

    def __init__(self, path: str):
        self._definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
            encoding="utf-8"
        )
        self.size = max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs and per-text offsets, without truncating or adding special tokens. Nulls are empty."""
        return _get_encoder(self._definition).encode(CharacterBuffer(texts))


class _Encoder:
    """Tokenizes per word if a probe text shows that no token crosses a word boundary, and per text otherwise."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = self._tokenize([_SEPARATOR])[0]
        special_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._special = re.compile(
            "|".join(map(re.escape, special_tokens)) or r"\A(?!)"
        )
        self._folds = all(
            map(np.array_equal, self._tokenize(["\nTHE"]), self._tokenize([" the"]))
        )
        # Each cache slot holds a word's hash, and the offset and count of its token IDs packed into one int64.
        self._slots = np.zeros((1 << _MEMORY_BITS, 2), np.int64)
        self._ids = np.zeros(_MEMORY_IDS, np.uint32)
        self._used = 0

        probe = CharacterBuffer(pa.array([_PROBE]))
        words = _pretokenize(probe, self._in_special_token(probe))
        ids_by_text = self._by_text(probe)[0]
        ids_by_word = self._tokenize(
            _extract_substrings(probe, words.start, words.end)
        )[0]
        ids_match = np.array_equal(ids_by_text, ids_by_word) and np.array_equal(
            ids_by_text, self._by_word(probe)[0]
        )
        self.encode = self._by_word if ids_match else self._by_text

    def _by_text(self, characters: CharacterBuffer) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = self._tokenize(
            _extract_substrings(
                characters, characters.bounds[:-1], characters.bounds[1:] - 1
            )
        )
        return ids, arrays.lengths_to_offsets(lengths)

    def _by_word(self, characters: CharacterBuffer) -> tuple[np.ndarray, np.ndarray]:
        if self._used >= _MEMORY_IDS:
            self._slots[:], self._used = 0, 0
        is_special = self._in_special_token(characters)
        words = _pretokenize(characters, is_special)
        hashes = (
            RollingHasher(
                _normalize_characters(characters, is_special)
                if self._folds
                else characters.codes
            )(words.start, words.end)
            | 1
        )
        keys = hashes.view(np.int64)
        slots = arrays.bucket_indices(hashes, _MEMORY_BITS)
        cached_keys, packed_ranges = self._slots.take(slots, axis=0).T

        misses = np.flatnonzero(cached_keys != keys)
        has_leading_space = np.isin(characters.codes[words.start[misses]], list(b" \n"))
        for indices, tokenize in (
            (misses[has_leading_space], self._tokenize_together),
            (misses[~has_leading_space], self._tokenize),
        ):
            _, first, inverse = np.unique(
                keys[indices], return_index=True, return_inverse=True
            )
            ids, counts = tokenize(
                _extract_substrings(
                    characters, words.start[indices[first]], words.end[indices[first]]
                )
            )
            packed_ranges[indices] = (
                (self._keep(ids) + arrays.lengths_to_offsets(counts)[:-1]) << 32
                | counts
            )[inverse]
        to_cache = misses[np.unique(slots[misses], return_index=True)[1]]
        self._slots[slots[to_cache]] = np.column_stack(
            [keys[to_cache], packed_ranges[to_cache]]
        )
        lengths = packed_ranges & 0xFFFFFFFF
        return self._ids.take(
            arrays.concat_ranges(packed_ranges >> 32, lengths)
        ), arrays.lengths_to_offsets(words.total(lengths))

    def _in_special_token(self, characters: CharacterBuffer) -> np.ndarray:
        mask = np.zeros(len(characters.codes), bool)
        for match in self._special.finditer(characters.joined):
            mask[match.start() : match.end()] = True
        return mask

    def _keep(self, ids: np.ndarray) -> int:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self._ids):
            self._ids = np.concatenate([self._ids[:start], ids])
        self._ids[start : self._used] = ids
        return start

    def _tokenize(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        return np.array(
            [token for ids in id_lists for token in ids], np.uint32
        ), np.array([*map(len, id_lists)], np.int64)

    def _tokenize_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in joined batches. Each must start with whitespace so it cannot merge with the separator."""
        parts = [self._tokenize([])]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = self._tokenize([_SEPARATOR.join([*batch, ""])])[0]
            ends = (
                np.flatnonzero(ids == self._separator)
                if len(self._separator) == 1
                else []
            )
            can_split = len(ends) == len(batch)
            parts.append(
                (np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)
                if can_split
                else self._tokenize(batch)
            )
        return tuple(map(np.concatenate, zip(*parts, strict=True)))


@functools.lru_cache(maxsize=2)
def _get_encoder(definition: str) -> _Encoder:
    return _Encoder(definition)


def _pretokenize(characters: CharacterBuffer, is_special: np.ndarray) -> Spans:
    """Split each text losslessly before a word's leading space or newline and before its trailing punctuation."""
    is_delimiter = np.zeros(len(characters.codes), bool)
    is_delimiter[characters.bounds - 1] = True
    is_split = characters.among(" \n") & ~np.roll(characters.are(SPACE), -1)
    # Tokenizers may use an older Unicode version, but agree on which code points below U+0500 are letters.
    is_split |= characters.among(string.punctuation) & np.roll(
        characters.are(LETTER) & (characters.codes < 0x500), 1
    )
    splits = np.flatnonzero(
        is_split & ~is_special | is_delimiter | np.roll(is_delimiter, 1)
    )
    in_text = ~is_delimiter[splits[:-1]]
    return characters.spans(splits[:-1][in_text], splits[1:][in_text])


def _normalize_characters(
    characters: CharacterBuffer, is_special: np.ndarray
) -> np.ndarray:
    """Replace newlines with spaces and lowercase A-Z, except before a combining mark, which may compose differently."""
    should_lower = (
        characters.among(string.ascii_uppercase)
        & ~np.roll(characters.are(MARK), -1)
        & ~is_special
    )
    codes = characters.codes | should_lower.view(np.uint8) << 5
    codes[codes == ord("\n")] = ord(" ")
    return codes


def _extract_substrings(
    characters: CharacterBuffer, starts: np.ndarray, ends: np.ndarray
) -> list[str]:
    return [
        characters.joined[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
