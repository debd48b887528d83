"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents and items are split into overlapping passages. A randomised SVD of the passages' TF-IDF vectors gives a
low-dimensional latent space, in which every corpus passage is compared with every benchmark passage by cosine
similarity. The vocabulary is limited to the benchmark's terms, since no other term can contribute to the similarity.
The benchmark rows get the same total weight as the whole corpus, since so few items would otherwise have no effect on
the leading components. Candidates are verified by word-level longest common subsequence (LCS), with a lower threshold
if the item's answer appears nearby.

The corpus is scanned three times and never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm import arrays
from starmill.llm.batches import ColumnData, add_text_columns
from starmill.llm.columns import unnest_columns, nest_columns
from starmill.llm.latent import (
    PASSAGE_WORDS,
    Passages,
    TfIdf,
    compute_idf,
    fit_latent_basis,
)

BLOCK_BYTES = 1 << 20

_STRIDE = PASSAGE_WORDS // 2
# A passage is matched against sliding windows 1.5 times its length, advancing a few words at a time.
_STRETCH, _STRETCH_STEP = 1.5, 4
_COSINE_BATCH_SIZE = 1 << 18
_CANDIDATE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for leak detection. All thresholds are inclusive.

    A document leaks an item if its LCS ratio with one of the item's passages reaches `min_lcs`, or reaches
    `min_lcs_with_answer` and the answer is also found. If an item has no answer, its last `closing_words` words are
    used instead. An item shorter than `min_item_words` is insufficient evidence on its own: it is searched together
    with its answer, and requires both `min_lcs` on its own words and an answer match. It is ignored if the combined
    length is still too short. A passage pair becomes a candidate if its cosine similarity in the `rank`-dimensional
    latent space reaches `min_cosine` times the lowest possible similarity of a verbatim copy.
    """

    min_lcs: float = 0.75
    min_lcs_with_answer: float = 0.5
    closing_words: int = 5
    min_item_words: int = 6
    min_cosine: float = 1 / 3
    rank: int = 128


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    *,
    block_bytes: int = BLOCK_BYTES,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    answer: str | None = None,
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array with one entry per matched benchmark item.

    Entries are sorted by descending `lcs_ratio`, then by `item_id`. Each has the `item_id`, the `lcs_ratio` and
    `cosine` of the best-matching passage, `answer_found`, and the code point offsets `start` and `end` of the passage
    in the document. Matching ignores case and punctuation. The benchmark is sent to the executors in blocks of about
    `block_bytes`; each additional block costs one more corpus scan to fit its latent space.

    Null or empty texts are never flagged, and long texts are searched in full. Rows are evaluated independently,
    including duplicates. Null items are ignored and the rest are deduplicated. An empty benchmark flags nothing, and
    an empty corpus produces empty output. The added columns replace any with the same names.
    """
    answer_column = F.col(answer) if answer else F.lit(None)
    items_df = benchmark.select(
        item_id, F.col(item_text).cast("string"), answer_column.cast("string")
    )
    items_df = (
        items_df.toDF("item_id", "text", "answer").filter("text IS NOT NULL").distinct()
    )
    total_bytes = (
        items_df.agg(
            F.sum(F.octet_length(F.concat_ws(" ", *items_df.columns)))
        ).first()[0]
        or 0
    )
    num_blocks = -(-total_bytes // block_bytes)
    leak_schema = f"item_id {items_df.dtypes[0][1]}, lcs_ratio double, cosine double, answer_found boolean, start long, end long"

    corpus_df = nest_columns(
        documents,
        text=F.col(text).cast("string"),
        leaks=F.array().cast(f"array<struct<{leak_schema}>>"),
    )
    texts_df = corpus_df.select("text")
    idf, num_passages = compute_idf(texts_df)
    for block_id in range(num_blocks):
        block_items = items_df.filter(
            F.pmod(F.xxhash64(*items_df.columns), F.lit(num_blocks)) == block_id
        ).toArrow()
        word_counts = (
            Passages(block_items["text"]).words.counts
            + Passages(block_items["answer"]).words.counts
        )
        block_items = block_items.filter(word_counts >= thresholds.min_item_words)
        if len(block_items):
            index = _BenchmarkIndex(
                block_items.sort_by([(name, "ascending") for name in items_df.columns]),
                idf,
                thresholds,
            )
            index.fit(texts_df, num_passages)
            corpus_df = add_text_columns(
                corpus_df,
                F.col("text"),
                index.search,
                f"found array<struct<{leak_schema}>>",
            )
            corpus_df = corpus_df.withColumn("leaks", F.concat("leaks", "found"))
    sortable_leaks = F.transform(
        "leaks",
        lambda entry: F.struct(
            (-entry["lcs_ratio"]).alias("order"), entry.alias("entry")
        ),
    )
    return unnest_columns(
        corpus_df,
        contaminated=F.array_size("leaks") > 0,
        leaks=F.sort_array(sortable_leaks)["entry"],
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    *,
    text: str = "text",
    **options,
) -> DataFrame:
    """Drop the documents that `find_leaks` flags with the same options. The input columns are unchanged."""
    return unnest_columns(
        find_leaks(
            nest_columns(documents, text=F.col(text)), benchmark, thresholds, **options
        ).filter("NOT contaminated")
    )


def lcs_lengths(match_masks: np.ndarray) -> np.ndarray:
    """Compute LCS lengths for many text pairs at once using the bit-parallel algorithm of Hyyrö (2004).

    Bit `i` of `match_masks[..., j]` is set if word `i` of one text equals word `j` of the other.
    """
    unmatched = ~np.zeros(match_masks.shape[:-1], match_masks.dtype)
    for column in np.moveaxis(match_masks, -1, 0):
        new_matches = unmatched & column
        unmatched = (unmatched + new_matches) | (unmatched - new_matches)
    return np.bitwise_count(~unmatched)


class _BenchmarkIndex:
    """Search index over one block of benchmark items, sent to the executors."""

    def __init__(self, items: pa.Table, idf: np.ndarray, thresholds: LeakThresholds):
        self._rules = thresholds
        self._ids = items["item_id"].to_pylist()
        word_counts = Passages(items["text"]).words.counts
        self._short = word_counts < thresholds.min_item_words
        text_with_answer = pc.binary_join_element_wise(
            items["text"], items["answer"], pa.scalar(" ", items["text"].type)
        )
        query_texts = pc.if_else(self._short, text_with_answer, items["text"])
        self._items = Passages(query_texts, _STRIDE)
        answer_passages = Passages(items["answer"])
        # Exclude a short item's answer from the LCS; otherwise a long answer alone would count as a leak.
        item_indices = self._items.owner
        exclude_answer = (self._short & (word_counts > 0))[item_indices]
        self._lcs_starts = np.where(
            exclude_answer, self._items.words.bounds[item_indices], self._items.start
        )
        self._lcs_lengths = np.where(
            exclude_answer,
            np.minimum(word_counts, PASSAGE_WORDS)[item_indices],
            self._items.length,
        )
        self._tf_idf = TfIdf.over_terms_of(self._items, idf)
        text_hashes, answer_hashes = (
            np.split(part.hashes, part.words.bounds[1:-1])
            for part in (self._items, answer_passages)
        )
        pairs = zip(text_hashes, answer_hashes, strict=True)
        self._answers = [
            (answer if len(answer) else text[-thresholds.closing_words :]).tobytes()
            for text, answer in pairs
        ]

    def fit(self, texts_df: DataFrame, num_corpus_passages: int) -> None:
        """Fit the latent space on the items and the corpus together, then project the items into it."""
        items = self._items
        item_matrix = self._tf_idf.matrix(self._items)
        weights = np.sqrt(
            max(num_corpus_passages / len(self._ids), 1) / items.counts[items.owner],
            dtype=np.float32,
        )
        weighted_matrix = item_matrix._replace(
            values=item_matrix.values * np.repeat(weights, np.diff(item_matrix.bounds))
        )
        self._basis = fit_latent_basis(
            texts_df, self._tf_idf, weighted_matrix, self._rules.rank
        )[0]
        embeddings = item_matrix.times(self._basis)
        # Rescale so each passage has a self-similarity of 1, regardless of how much is lost to SVD truncation.
        self._queries = np.ascontiguousarray(
            embeddings.T / np.maximum((embeddings * embeddings).sum(axis=1), 1e-12)
        )
        # Lower bound on a verbatim copy's similarity, assuming the rest of its passage consists of the rarest words.
        norms = self._tf_idf.weigh(items)[1]
        padding_lengths = np.maximum(PASSAGE_WORDS - items.length, _STRIDE // 2)
        min_verbatim_cosines = norms / np.sqrt(
            norms**2 + padding_lengths * self._tf_idf.idf.max() ** 2
        )
        self._min_cosines = (self._rules.min_cosine * min_verbatim_cosines).astype(
            np.float32
        )

    def search(self, texts: pa.Array) -> ColumnData:
        """Return the leaks in each text, keeping the best match per benchmark item."""
        passages = Passages(texts, _STRIDE)
        best_matches = {}
        passage_indices, query_indices, cosines = self._candidates(passages)
        for batch in arrays.slice_by_weight(
            np.ones(len(passage_indices), np.int64), _CANDIDATE_BATCH_SIZE
        ):
            ratios = self._lcs_ratios(
                passages, passage_indices[batch], query_indices[batch]
            )
            for i in np.flatnonzero(
                ratios >= min(self._rules.min_lcs, self._rules.min_lcs_with_answer)
            ):
                passage_idx = passage_indices[batch][i]
                item_idx = self._items.owner[query_indices[batch][i]]
                answer_found = self._has_answer(passages, passage_idx, item_idx)
                meets_min_lcs = ratios[i] >= self._rules.min_lcs
                if (
                    (answer_found and meets_min_lcs)
                    if self._short[item_idx]
                    else (answer_found or meets_min_lcs)
                ):
                    key = (passages.owner[passage_idx], item_idx)
                    score = (ratios[i], cosines[batch][i], answer_found)
                    best_matches[key] = max(
                        best_matches.get(key, ()), (*score, -passage_idx)
                    )

        leaks = [[] for _ in range(len(texts))]
        for (doc_idx, item_idx), (
            ratio,
            cosine,
            answer_found,
            neg_passage_idx,
        ) in best_matches.items():
            first_word = passages.start[-neg_passage_idx]
            doc_offset = passages.origins[doc_idx]
            start = passages.words.start[first_word]
            end = passages.words.end[first_word + passages.length[-neg_passage_idx] - 1]
            cosine = round(min(float(cosine), 1), 3)
            leaks[doc_idx].append(
                (
                    self._ids[item_idx],
                    ratio,
                    cosine,
                    answer_found,
                    start - doc_offset,
                    end - doc_offset,
                )
            )
        return {"found": leaks}

    def _candidates(self, passages: Passages) -> tuple[np.ndarray, ...]:
        """Return the indices and similarities of (corpus, query) passage pairs that meet the cosine threshold."""
        embeddings = self._tf_idf.matrix(passages).times(self._basis)
        batch_results = []
        batch_size = _COSINE_BATCH_SIZE // len(self._min_cosines) + 1
        for start in range(0, len(embeddings) + 1, batch_size):
            cosines = embeddings[start : start + batch_size] @ self._queries
            passage_indices, query_indices = np.divmod(
                np.flatnonzero(cosines >= self._min_cosines), cosines.shape[1]
            )
            batch_results.append(
                (
                    start + passage_indices,
                    query_indices,
                    cosines[passage_indices, query_indices],
                )
            )
        return tuple(map(np.concatenate, zip(*batch_results, strict=True)))

    def _lcs_ratios(
        self, passages: Passages, passage_indices: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Return each query passage's highest LCS ratio over sliding windows around its candidate corpus passage."""
        lengths = self._lcs_lengths[query_indices]
        doc_indices = passages.owner[passage_indices]
        bounds = passages.words.bounds
        window_offsets = np.arange(int(_STRETCH * PASSAGE_WORDS) + _STRETCH_STEP)
        window_indices = (
            np.arange(0, 2 * PASSAGE_WORDS, _STRETCH_STEP)[:, None] + window_offsets
        )
        context_indices = (
            passages.start[passage_indices, None]
            - PASSAGE_WORDS
            + np.arange(window_indices.max() + 1)
        )
        query_hashes = self._items.hashes.take(
            self._lcs_starts[query_indices, None] + np.arange(PASSAGE_WORDS),
            mode="clip",
        )

        is_match = (
            passages.hashes.take(context_indices, mode="clip")[:, :, None]
            == query_hashes[:, None, :]
        )
        match_masks = (
            np.packbits(is_match.ravel(), bitorder="little")
            .view("<u4")
            .reshape(context_indices.shape)
        )
        match_masks &= ((1 << lengths) - 1).astype(np.uint32)[:, None]
        match_masks *= (context_indices >= bounds[doc_indices, None]) & (
            context_indices < bounds[doc_indices + 1, None]
        )
        in_window = window_offsets < (_STRETCH * lengths + _STRETCH_STEP)[:, None, None]
        return (
            lcs_lengths(match_masks[:, window_indices] * in_window).max(axis=1)
            / lengths
        )

    def _has_answer(self, passages: Passages, passage_idx: int, item_idx: int) -> bool:
        doc_start, doc_end = passages.words.bounds[passages.owner[passage_idx] :][:2]
        start = passages.start[passage_idx]
        answer = self._answers[item_idx]
        radius = (
            2 * PASSAGE_WORDS
            + int(_STRETCH * self._items.words.counts[item_idx])
            + len(answer) // 8
        )
        return (
            answer
            in passages.hashes[
                max(doc_start, start - radius) : min(doc_end, start + radius)
            ].tobytes()
        )
