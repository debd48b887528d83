"""Toxicity lexicons: small built-in word lists, and a larger lexicon of word stems learned from labelled data."""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm import arrays
from starmill.llm.batches import ColumnData, chunk_slices, map_batches
from starmill.llm.text import DIGIT, LETTER, MARK, CharacterBuffer, RollingHasher

# Common abusive English words, by category.
SEED_WORDS = {
    "insult": """
        clown coward cretin disgusting dumb fool freak idiot idiots imbecile jerk liar loser losers moron morons
        pathetic scum stupid trash ugly useless worthless
    """,
    "profanity": "asshole bastard bitch bullshit crap damn fuck fucker fucking piss shit shitty wanker",
    "threat": "choke hate kill murder punch shoot stab strangle",
}
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = "you your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes vosotros"
# Characters substituted for letters to evade filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

STEM_LENGTHS = (3, 4, 5, 6, 8)
MAX_STEMS = 100_000
# A stem must meet both thresholds: the fraction of its occurrences in toxic texts, and its log-likelihood ratio.
MIN_TOXIC_FRACTION = 0.75
MIN_EVIDENCE = 6.0

_FILTER_BITS = 20


class NormalizedWords:
    """The words of a batch of texts, lowercased and with leetspeak characters mapped back to letters."""

    def __init__(self, texts: pa.Array):
        self.characters = characters = CharacterBuffer(texts)
        is_symbol = characters.among("@$!*")
        precedes_letter = np.roll(characters.are(LETTER), -1)
        is_word_symbol = is_symbol & (
            precedes_letter | np.roll(is_symbol & precedes_letter, -1)
        )
        self.spans = characters.terms(
            characters.are(LETTER | MARK | DIGIT) | is_word_symbol
        )
        self.lengths = self.spans.end - self.spans.start
        self.disguised = characters.among("".join(LEETSPEAK_MAP) + "*")

        translation_table = np.arange(128)
        translation_table[[*map(ord, LEETSPEAK_MAP)]] = [
            *map(ord, LEETSPEAK_MAP.values())
        ]
        self.codes = characters.lowered()
        self.codes[self.disguised] = translation_table[self.codes[self.disguised]]
        self._hasher = RollingHasher(self.codes)
        # Invert the bits so that a whole word hashes differently from a stem with the same letters.
        self.hashes = ~self._hasher(self.spans.start, self.spans.end)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by `mask` in each word."""
        prefix_sums = np.cumsum(mask, dtype=np.int32)
        return prefix_sums[self.spans.end - 1] - prefix_sums[self.spans.start - 1]

    def stems(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, hashes) for the whole words, then for each stem length, skipping shorter words."""
        yield words, self.hashes[words]
        for length in STEM_LENGTHS:
            words = words[self.lengths[words] >= length]
            yield words, self._hasher(
                self.spans.start[words], self.spans.start[words] + length
            )


class Lexicon:
    """A lookup table from word or stem hashes to weights."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray):
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._weights = weights[order]
        self._occupied = np.zeros(1 << _FILTER_BITS, bool)
        self._occupied[arrays.bucket_indices(hashes, _FILTER_BITS)] = True

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        """Return the weight of each hash, or 0 if it is not in the lexicon."""
        weights = np.zeros(len(hashes))
        candidates = np.flatnonzero(
            self._occupied.take(arrays.bucket_indices(hashes, _FILTER_BITS))
        )
        positions = np.searchsorted(self._hashes[:-1], hashes[candidates])
        weights[candidates] = self._weights[positions] * (
            self._hashes[positions] == hashes[candidates]
        )
        return weights

    def weigh_stems(self, words: NormalizedWords) -> np.ndarray:
        """Return, for each word, the maximum weight over the word and its stems."""
        weights = np.zeros(len(words.hashes))
        for word_indices, hashes in words.stems(np.arange(len(weights))):
            weights[word_indices] = np.maximum(
                weights[word_indices], self.weigh(hashes)
            )
        return weights


@functools.cache
def listed(words: str) -> Lexicon:
    """Build a lexicon of the given whole words, each with weight 1."""
    hashes = NormalizedWords(pa.array([words])).hashes
    return Lexicon(hashes, np.ones(len(hashes)))


def learn_lexicons(labelled: DataFrame, num_folds: int) -> list[Lexicon]:
    """Learn toxic stem lexicons weighted by log-likelihood ratio: one per held-out `fold`, then one from all rows.

    Each distinct word counts once per `text`, so different word forms raise a stem's count but repetition does not.
    A stem's `toxic` occurrences must span at least two folds, and therefore at least two texts.
    """
    text_length = F.coalesce(F.length("text"), F.lit(0)) + 1
    base_rate = labelled.agg(
        F.sum(text_length * F.col("toxic")) / F.sum(text_length)
    ).first()[0]
    occurrences = map_batches(
        labelled, _count_stem_occurrences, "stem long, cell int, uses long"
    )
    cell_counts = (
        F.sum(F.when(F.col("cell") == cell, F.col("uses")).otherwise(0))
        for cell in range(2 * num_folds)
    )
    stem_counts = occurrences.groupBy("stem").agg(F.array(*cell_counts).alias("uses"))

    score_columns = [f"without_{held_out}" for held_out in range(num_folds + 1)]
    scores = (
        _evidence_score(set(range(num_folds)) - {held_out}, base_rate)
        for held_out in range(num_folds + 1)
    )
    scored = stem_counts.select("stem", *scores).toDF("stem", *score_columns)
    max_score = F.greatest(*score_columns)
    top_stems = (
        scored.filter(max_score >= MIN_EVIDENCE)
        .orderBy(max_score.desc(), "stem")
        .limit(MAX_STEMS)
        .toArrow()
    )
    stems = top_stems["stem"].to_numpy().view(np.uint64)
    weights = (top_stems[name].to_numpy() for name in score_columns)
    return [
        Lexicon(stems[weight >= MIN_EVIDENCE], weight[weight >= MIN_EVIDENCE])
        for weight in weights
    ]


def _count_stem_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnData]:
    for batch in batches:
        cells = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        for cell in np.unique(cells):
            texts = batch["text"].filter(cells == cell)
            stem_hashes = []
            for chunk in chunk_slices(texts):
                words = NormalizedWords(texts[chunk])
                distinct_indices = np.unique(
                    words.hashes + words.spans.owners.view(np.uint64), return_index=True
                )[1]
                stem_hashes += [hashes for _, hashes in words.stems(distinct_indices)]
            stems, counts = np.unique(np.concatenate(stem_hashes), return_counts=True)
            yield {
                "stem": stems.view(np.int64),
                "cell": np.full(len(stems), cell),
                "uses": counts,
            }


def _evidence_score(folds: set[int], base_rate: float) -> Column:
    toxic_by_fold = [F.col("uses")[2 * fold + 1] for fold in folds]
    toxic_count = sum(toxic_by_fold)
    clean_count = sum(F.col("uses")[2 * fold] for fold in folds)
    toxic_rate = F.try_divide(toxic_count, toxic_count + clean_count)
    log_ratio = toxic_count * F.log(toxic_rate / base_rate) + F.coalesce(
        clean_count * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0)
    )
    in_multiple_folds = sum(F.signum(count) for count in toxic_by_fold) >= 2
    return F.when(
        in_multiple_folds & (toxic_rate >= max(MIN_TOXIC_FRACTION, base_rate)),
        log_ratio,
    ).otherwise(0.0)
