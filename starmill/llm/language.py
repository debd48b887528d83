"""Span-level language identification for mixed-language text.

A word's candidate languages are first restricted to those that use its script. Naive Bayes then scores each candidate
on the word and its character unigrams and trigrams. The Viterbi algorithm finds the label sequence with the highest
total score, minus a penalty per language switch, so a quoted sentence gets its own span but a loanword does not.
"""

import functools
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm import arrays
from starmill.llm.batches import ColumnData, add_text_columns, sum_over_texts
from starmill.llm.text import LETTER, MARK, CharacterBuffer, RollingHasher, Spans

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MAX_LANGUAGES = 512
# A language is a candidate for a script if at least this fraction of its training words use that script.
MIN_SCRIPT_FRACTION = 0.01

# Unicode ranges of each script. Letters outside these ranges are treated as one additional script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
}

_NUM_SCRIPTS = len(SCRIPT_RANGES) + 1
# The model is capped at 2 ** 23 weights, regardless of the number of languages.
_MODEL_BITS, _MAX_FEATURE_BITS = 23, 18
# Scores are fixed-point integers, so results do not depend on summation order.
_UNITS_PER_NAT = 64
_EXCLUDED_SCORE = -(1 << 40)
_BACKGROUND_WEIGHT = 0.1
# Each letter contributes to several features, which would otherwise count as independent evidence.
_OVERLAP = 3
_LANE_WORDS = 64


@dataclass(frozen=True)
class LanguageModel:
    """Per-language weights for the hashed features, and a mask of the candidate languages for each script."""

    languages: tuple[str, ...]
    weights: np.ndarray
    candidates: np.ndarray

    def identify(
        self,
        documents: DataFrame,
        *,
        switch_penalty: float = SWITCH_PENALTY,
        text: str = "text",
    ) -> DataFrame:
        """Add `lang_spans` (code point offsets with a language), `lang_pred` and `score`, without a shuffle.

        `lang_pred` is the language that covers the most letters, with ties broken by name. `score` is the fraction of
        letters it covers, multiplied by its probability given those words. `switch_penalty` is in nats.

        Texts that are null or have no letters get `und`, score 0 and no spans, as do all texts if the model has no
        languages. Long texts are not truncated. Rows are scored independently, including duplicates, and empty input
        gives empty output. Existing columns with the same names are overwritten.
        """
        detect = functools.partial(
            _detect_languages, self, round(switch_penalty * _UNITS_PER_NAT)
        )
        schema = "lang_pred string, score double, lang_spans array<struct<start: long, end: long, lang: string>>"
        return add_text_columns(documents, F.col(text), detect, schema)


def fit_language_model(
    documents: DataFrame, *, lang: str = "lang", text: str = "text"
) -> LanguageModel:
    """Fit a model from the feature counts of all labelled documents. Languages with no words are excluded."""
    labelled = documents.select(
        F.col(text).cast("string").alias("text"),
        F.col(lang).cast("string").alias("lang"),
    )
    labelled = labelled.filter("lang IS NOT NULL")
    lang_names = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(lang_names) > MAX_LANGUAGES:
        raise ValueError(f"Column {lang} names more than {MAX_LANGUAGES} languages.")
    hash_bits = min(_MAX_FEATURE_BITS, _MODEL_BITS - (len(lang_names) - 1).bit_length())

    def count_features(
        counts: np.ndarray, texts: pa.Array, languages: pa.Array
    ) -> None:
        lang_ids = pc.index_in(languages, pa.array(lang_names)).to_numpy()
        for lang_id in np.unique(lang_ids):
            features = _extract_features(
                CharacterBuffer(texts.filter(lang_ids == lang_id)), hash_bits
            )
            positions = arrays.concat_ranges(
                features.words.start, features.words.end - features.words.start
            )
            for buckets in (
                features.whole,
                features.singles[positions],
                features.trigrams[positions],
                features.scripts + (1 << hash_bits),
            ):
                np.add.at(counts[lang_id], buckets, 1)

    counts = sum_over_texts(
        labelled, count_features, (len(lang_names), (1 << hash_bits) + _NUM_SCRIPTS)
    )
    observed_ids = np.flatnonzero(counts.any(axis=1))
    feature_probs, script_probs = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts[observed_ids], [1 << hash_bits])
    )
    # Smooth with the mean over all languages, so unseen features are neutral regardless of a language's training size.
    smoothed = (
        1 - _BACKGROUND_WEIGHT
    ) * feature_probs + _BACKGROUND_WEIGHT * feature_probs.sum(axis=0) / max(
        len(observed_ids), 1
    )
    weights = np.round(np.log(smoothed + 1e-12) * _UNITS_PER_NAT / _OVERLAP).astype(
        np.int16
    )
    uses_script = script_probs >= MIN_SCRIPT_FRACTION
    return LanguageModel(
        tuple(lang_names[lang_id] for lang_id in observed_ids),
        weights,
        uses_script | ~uses_script.any(axis=0),
    )


def viterbi_decode(scores: np.ndarray, penalties: np.ndarray) -> np.ndarray:
    """Return the labels that maximise the sum of `scores[label, word]`, minus `penalties[word]` at each label change.

    Words are split into chunks (lanes) that are decoded in parallel from a guessed initial state. A lane is recomputed
    until its initial state matches the final state of the previous lane. This converges quickly because the penalty
    bounds the influence of earlier words (Maleki, Musuvathi and Mytkowicz, 2014). The result is identical to that of
    the sequential Viterbi algorithm.
    """
    num_labels, num_words = scores.shape
    padding = -num_words % _LANE_WORDS
    emissions = (
        np.pad(scores, [(0, 0), (0, padding)])
        .reshape(num_labels, -1, _LANE_WORDS)
        .transpose(2, 0, 1)
    )
    switch_scores = -np.pad(penalties, (0, padding)).reshape(-1, _LANE_WORDS).T
    trellis = np.zeros((_LANE_WORDS + 1, *emissions.shape[1:]), np.int64)
    stale_lanes = np.arange(emissions.shape[2])
    while len(stale_lanes):
        steps = emissions.take(stale_lanes, axis=2)
        current = trellis[0].take(stale_lanes, axis=1)
        for step, switch_score in zip(
            steps, switch_scores.take(stale_lanes, axis=1), strict=True
        ):
            step += np.maximum(current, switch_score)
            step -= step.max(axis=0)
            current = step
        trellis[1:, :, stale_lanes] = steps
        stale_lanes = 1 + np.flatnonzero(
            (trellis[-1, :, :-1] != trellis[0, :, 1:]).any(axis=0)
        )
        trellis[0, :, 1:] = trellis[-1, :, :-1]

    trellis = trellis[1:].transpose(1, 2, 0).reshape(num_labels, -1)[:, :num_words]
    span_starts = np.maximum.accumulate(
        (np.roll(trellis, 1, axis=1) <= -penalties) * np.arange(num_words), axis=1
    )
    path = np.empty(num_words, np.int64)
    end = num_words
    while end:
        label = trellis[:, end - 1].argmax()
        start = span_starts[label, end - 1]
        path[start:end], end = label, start
    return path


class _Features(NamedTuple):
    """Per-word script ids and hashes (`whole`), and per-character hashed unigrams (`singles`) and `trigrams`."""

    words: Spans
    scripts: np.ndarray
    whole: np.ndarray
    singles: np.ndarray
    trigrams: np.ndarray


def _extract_features(characters: CharacterBuffer, hash_bits: int) -> _Features:
    is_word_char = characters.are(LETTER | MARK)
    words = characters.terms(is_word_char)
    letters = characters.lowered() * is_word_char
    trigrams = np.roll(letters, 1) << 42 | letters << 21 | np.roll(letters, -1)
    ngram_buckets = (
        arrays.bucket_indices(values.view(np.uint64) * 0x9E3779B97F4A7C15, hash_bits)
        for values in (letters, trigrams)
    )
    word_buckets = arrays.bucket_indices(
        RollingHasher(letters)(words.start, words.end), hash_bits
    )
    return _Features(
        words,
        _script_id_table().take(letters[words.start], mode="clip"),
        word_buckets,
        *ngram_buckets,
    )


@functools.cache
def _script_id_table() -> np.ndarray:
    script_ids = np.zeros(0x40000, np.int32)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            script_ids[first : last + 1] = script_id
    return script_ids


def _score_words(model: LanguageModel, features: _Features) -> np.ndarray:
    scores = np.where(model.candidates[:, features.scripts], 0, _EXCLUDED_SCORE)
    for lang_id, weights in enumerate(model.weights):
        prefix_sums = np.cumsum(
            weights.take(features.singles) + weights.take(features.trigrams)
        )
        scores[lang_id] += (
            prefix_sums[features.words.end - 1]
            - prefix_sums[features.words.start - 1]
            + weights.take(features.whole)
        )
    return scores


def _detect_languages(
    model: LanguageModel, penalty: int, texts: pa.Array
) -> ColumnData:
    characters = CharacterBuffer(texts)
    num_texts = len(texts)
    has_letters = characters.count(characters.are(LETTER)) > 0
    if not model.languages or not has_letters.any():
        return {
            "lang_pred": [UNDETERMINED] * num_texts,
            "score": np.zeros(num_texts),
            "lang_spans": [[]] * num_texts,
        }
    features = _extract_features(characters, model.weights.shape[1].bit_length() - 1)
    words = features.words
    text_indices = features.words.owners
    scores = _score_words(model, features)
    labels = viterbi_decode(
        scores, np.where(arrays.change_mask(text_indices), 0, penalty)
    )

    letter_counts = np.bincount(
        text_indices * len(scores) + labels,
        words.end - words.start,
        num_texts * len(scores),
    )
    letter_counts = letter_counts.reshape(num_texts, -1)
    predictions = letter_counts.argmax(axis=1)
    log_ratios = (
        (scores - scores[labels, np.arange(len(labels))])
        * (labels == predictions[text_indices])
        / _UNITS_PER_NAT
    )
    probability = np.exp(
        -np.logaddexp.reduce([words.total(log_ratio) for log_ratio in log_ratios])
    )

    is_boundary = arrays.change_mask(labels, text_indices)
    lang_names = pa.array([*model.languages, UNDETERMINED])
    is_span_start = is_boundary & has_letters[text_indices]
    is_span_end = np.roll(is_boundary, -1) & has_letters[text_indices]
    spans = characters.spans(words.start[is_span_start], words.end[is_span_end])
    text_offsets = characters.bounds[text_indices[is_span_start]]
    return {
        "lang_pred": lang_names.take(np.where(has_letters, predictions, len(scores))),
        "score": has_letters
        * probability
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        "lang_spans": arrays.to_struct_lists(
            spans.bounds,
            start=spans.start - text_offsets,
            end=spans.end - text_offsets,
            lang=lang_names.take(labels[is_span_start]),
        ),
    }
