"""TF-IDF passage vectors over hashed terms, and latent semantic analysis using a distributed randomised SVD."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from starmill.llm import arrays
from starmill.llm.batches import sum_over_texts
from starmill.llm.text import CharacterBuffer, RollingHasher

PASSAGE_WORDS = 32
TERM_BITS = 20
# Terms rarer than this all get the same IDF, so weights do not grow with the corpus size.
MIN_PASSAGE_FRACTION = 1e-4

_PADDING_TERM = 1 << TERM_BITS
_OVERSAMPLING = 16
_GATHER_BATCH_ROWS = 1024


class Sparse(NamedTuple):
    """A sparse matrix in CSR format. Row `i` has the `columns` and `values` at `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Return the product with a dense matrix."""
        product = np.zeros((len(self.bounds) - 1, dense.shape[1]), dense.dtype)
        self.add_product(product, dense)
        return product

    def add_product(self, total: np.ndarray, dense: np.ndarray) -> None:
        """Add the product with a dense matrix to `total` in place, batching rows with the same number of entries."""
        lengths = np.diff(self.bounds)
        for length in np.unique(lengths[lengths > 0]).tolist():
            row_indices = np.flatnonzero(lengths == length)
            batch_size = _GATHER_BATCH_ROWS // length + 1
            entry_indices = self.bounds[row_indices, None] + np.arange(length)
            values = self.values[entry_indices][:, None]
            columns = self.columns[entry_indices]
            for start in range(0, len(row_indices), batch_size):
                batch = slice(start, start + batch_size)
                total[row_indices[batch]] += (
                    values[batch] @ dense.take(columns[batch], axis=0)
                )[:, 0]

    def transposed(self, width: int) -> "Sparse":
        """Return the transpose of this matrix, which has `width` columns."""
        order = (
            np.sort(self.columns.astype(np.int64) << 32 | np.arange(len(self.columns)))
            & 0xFFFFFFFF
        )
        offsets = arrays.lengths_to_offsets(np.bincount(self.columns, minlength=width))
        return Sparse(
            offsets, arrays.owners(np.diff(self.bounds))[order], self.values[order]
        )


class Passages:
    """A batch of texts split into passages of `PASSAGE_WORDS` lowercase words, starting every `stride` words.

    The last passage is aligned to the end of its text, and a shorter text forms a single passage. `start` indexes into
    `hashes`, the concatenated word hashes of all texts.
    """

    def __init__(self, texts: pa.Array, stride: int = PASSAGE_WORDS):
        characters = CharacterBuffer(texts)
        self.origins = characters.bounds
        self.words = characters.terms()
        self.hashes = RollingHasher(characters.lowered())(
            self.words.start, self.words.end
        )
        max_offsets = np.maximum(self.words.counts - PASSAGE_WORDS, 0)
        self.counts = -(-max_offsets // stride) + (self.words.counts > 0)
        self.owner = arrays.owners(self.counts)
        offsets = np.minimum(
            arrays.concat_ranges(0, self.counts) * stride, max_offsets[self.owner]
        )
        self.start = self.words.bounds[self.owner] + offsets
        self.length = np.minimum(self.words.counts, PASSAGE_WORDS)[self.owner]

    def term_counts(self) -> Sparse:
        """Return the count of each hashed term in each passage."""
        terms = np.pad(
            arrays.bucket_indices(self.hashes, TERM_BITS).astype(np.int32),
            (0, PASSAGE_WORDS),
        )
        windows = sliding_window_view(terms, PASSAGE_WORDS)[self.start]
        windows[np.arange(PASSAGE_WORDS) >= self.length[:, None]] = _PADDING_TERM
        windows.sort(axis=1)
        is_run_start = arrays.change_mask(windows.ravel())
        is_run_start[::PASSAGE_WORDS] = True
        run_starts = np.flatnonzero(is_run_start)
        distinct_terms = windows.take(run_starts)
        counts = np.diff(run_starts, append=windows.size)
        is_term = distinct_terms != _PADDING_TERM
        offsets = np.searchsorted(
            run_starts[is_term], np.arange(len(windows) + 1) * PASSAGE_WORDS
        )
        return Sparse(
            offsets, distinct_terms[is_term].astype(np.int64), counts[is_term]
        )


@dataclass(frozen=True)
class TfIdf:
    """The IDF weight and matrix column index of each hashed term. Out-of-vocabulary terms have index -1."""

    idf: np.ndarray
    column_of: np.ndarray
    width: int

    @classmethod
    def over_terms_of(cls, passages: Passages, idf: np.ndarray) -> "TfIdf":
        """Build a model whose vocabulary is the terms of the given passages."""
        terms = np.unique(passages.term_counts().columns)
        term_to_column = np.full(_PADDING_TERM, -1, np.int32)
        term_to_column[terms] = np.arange(len(terms))
        return cls(idf, term_to_column, len(terms))

    def weigh(self, passages: Passages) -> tuple[Sparse, np.ndarray]:
        """Return each passage's TF-IDF vector over all terms, and its L2 norm."""
        offsets, terms, counts = passages.term_counts()
        weights = (1 + np.log(counts.astype(np.float32))) * self.idf.take(terms)
        return Sparse(offsets, terms, weights), np.sqrt(
            arrays.reduce_lists(weights * weights, offsets)
        )

    def matrix(self, passages: Passages) -> Sparse:
        """Return one TF-IDF row per passage, L2-normalised before out-of-vocabulary terms are dropped."""
        (offsets, terms, weights), norms = self.weigh(passages)
        weights /= np.repeat(norms, np.diff(offsets))
        columns = self.column_of.take(terms)
        in_vocabulary = np.flatnonzero(columns >= 0)
        return Sparse(
            np.searchsorted(in_vocabulary, offsets),
            columns[in_vocabulary],
            weights[in_vocabulary],
        )


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the passage-level IDF of every hashed term over all texts, and the number of passages."""

    def count_passages(counts: np.ndarray, texts: pa.Array) -> None:
        passages = Passages(texts)
        np.add.at(counts, passages.term_counts().columns, 1)
        counts[-1] += len(passages.start)

    counts = sum_over_texts(texts, count_passages, _PADDING_TERM + 1)
    passage_fractions = np.maximum(
        (counts[:-1] + 1) / (counts[-1] + 1), MIN_PASSAGE_FRACTION
    )
    return (1 - np.log(passage_fractions)).astype(np.float32), int(counts[-1])


def fit_latent_basis(
    texts: DataFrame, tf_idf: TfIdf, extra_rows: Sparse, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top right singular vectors and values of A, the passage matrix of `texts` stacked with `extra_rows`.

    Executors sum A'(AR) for a random matrix R in a single pass, without materialising A. This sketch has one row per
    term regardless of corpus size, and is factorised using the Nyström method (Tropp et al., 2017).
    """
    shape = (tf_idf.width, min(rank + _OVERSAMPLING, tf_idf.width))
    projection = np.linalg.qr(np.random.default_rng(0).standard_normal(shape))[
        0
    ].astype(np.float32, order="C")

    def update_sketch(sketch: np.ndarray, rows: Sparse) -> None:
        rows.transposed(tf_idf.width).add_product(sketch, rows.times(projection))

    sketch = sum_over_texts(
        texts,
        lambda acc, batch: update_sketch(acc, tf_idf.matrix(Passages(batch))),
        shape,
        float,
    )
    update_sketch(sketch, extra_rows)
    eigvals, eigvecs = np.linalg.eigh(projection.T @ sketch)
    above_tol = eigvals > 1e-6 * eigvals.max()
    vectors, values, _ = np.linalg.svd(
        sketch @ (eigvecs[:, above_tol] / np.sqrt(eigvals[above_tol])),
        full_matrices=False,
    )
    return vectors[:, :rank].astype(np.float32, order="C"), values[:rank]
