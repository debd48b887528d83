"""Represent documents as sorted sets of hashed word shingles, and compute overlap bounds and exact overlaps."""

import hashlib
import string
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmill.llm import arrays
from starmill.llm.text import CharacterBuffer, RollingHasher

COUNTER_BITS = 20


class Sets(NamedTuple):
    """Sorted sets of 64-bit integers. Set `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of elements in each set."""
        return np.diff(self.bounds)

    def heads(self, indices: np.ndarray, lengths: np.ndarray) -> "Sets":
        """Return prefixes of the given lengths from the sets at `indices`."""
        return Sets(
            self.values[arrays.concat_ranges(self.bounds[indices], lengths)],
            arrays.lengths_to_offsets(lengths),
        )

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit digest of each set."""
        return [
            hashlib.blake2b(self.values[a:b], digest_size=16).digest()
            for a, b in pairwise(self.bounds)
        ]

    def bitmaps(self, num_bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return an XOR bitmap per set, as packed 64-bit words and their offsets. Each element flips one bit.

        Shared elements cancel out, so the Hamming distance is a lower bound on the symmetric difference size (Sandes,
        Teodoro and Melo, "Bitmap filter", 2020). Each width in `num_bits` must be a power of two and at least 64.
        """
        offsets = arrays.lengths_to_offsets(num_bits)
        positions = np.repeat(offsets[:-1], self.sizes) + (
            self.values.view(np.int64) & np.repeat(num_bits - 1, self.sizes)
        )
        parity = np.bincount(positions, minlength=offsets[-1]).astype(np.uint8) & 1
        return np.packbits(parity).view(np.uint64), offsets // 64


def count_shingles(words: int, counters: np.ndarray, texts: pa.Array) -> None:
    """Add the texts' shingle counts in place to a table of `2 ** COUNTER_BITS` counters."""
    np.add.at(
        counters,
        arrays.bucket_indices(_hashed_shingles(texts, words)[0], COUNTER_BITS),
        1,
    )


def frequency_ranks(counters: np.ndarray) -> np.ndarray:
    """Rank the counters in ascending order of frequency."""
    return np.argsort(np.argsort(counters, kind="stable")).astype(np.uint32)


def shingle_sets(texts: pa.Array, words: int, bucket_ranks: np.ndarray) -> Sets:
    """Return each text's distinct shingles, rarest first, with each hash's bucket bits replaced by the bucket rank."""
    hashes, offsets = _hashed_shingles(texts, words)
    ranks = bucket_ranks.take(arrays.bucket_indices(hashes, COUNTER_BITS)).astype(
        np.uint64
    )
    values = ranks << (64 - COUNTER_BITS) | hashes << COUNTER_BITS >> COUNTER_BITS
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    distinct = arrays.change_mask(values, arrays.owners(np.diff(offsets)))
    return Sets(
        values[distinct],
        arrays.lengths_to_offsets(arrays.reduce_lists(distinct, offsets)),
    )


class SymmetricDifferences:
    """Computes exact symmetric difference sizes between sets in the same tile by intersecting sorted arrays.

    Each set is first delta-encoded against the elements found in a majority of its tile's sets. This preserves
    pairwise differences and leaves only a few elements to intersect for near-duplicates.
    """

    def __init__(self, sets: Sets, tile_ids: np.ndarray):
        """`tile_ids` gives the tile of each set, in ascending order from 0."""
        set_ids = arrays.owners(sets.sizes)
        self._stride = len(sets.values)
        ranks = np.unique(sets.values, return_inverse=True)[1]
        tile_keys, counts = np.unique(
            tile_ids[set_ids] * self._stride + ranks, return_counts=True
        )
        majority = tile_keys[
            2 * counts > np.bincount(tile_ids)[tile_keys // self._stride]
        ]
        start, end = (
            np.searchsorted(majority, tile * self._stride)
            for tile in (tile_ids, tile_ids + 1)
        )
        baseline = (
            arrays.owners(end - start) * self._stride
            + majority[arrays.concat_ranges(start, end - start)] % self._stride
        )
        keys = np.setxor1d(set_ids * self._stride + ranks, baseline, assume_unique=True)
        self._sets = Sets(
            keys, np.searchsorted(keys, np.arange(len(tile_ids) + 1) * self._stride)
        )

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, sizes = self._sets.values, self._sets.sizes
        left_sets = self._sets.heads(left, sizes[left])
        lookup_keys = left_sets.values + np.repeat(
            (right - left) * self._stride, sizes[left]
        )
        is_shared = (
            keys.take(np.searchsorted(keys, lookup_keys), mode="clip") == lookup_keys
        )
        return (
            sizes[left]
            + sizes[right]
            - 2 * arrays.reduce_lists(is_shared, left_sets.bounds)
        )


def _hashed_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    characters = CharacterBuffer(texts)
    words = characters.words()
    lowercased = (
        characters.codes | characters.among(string.ascii_uppercase).view(np.uint8) << 5
    )
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    start = arrays.concat_ranges(words.bounds[:-1], counts)
    end = start + np.repeat(np.minimum(words.counts, shingle_size), counts)
    return RollingHasher(RollingHasher(lowercased)(words.start, words.end))(
        start, end
    ), arrays.lengths_to_offsets(counts)
