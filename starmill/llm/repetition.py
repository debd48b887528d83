"""Quality filters for short and repetitive documents, using a word-level suffix array to detect repeats.

Suffixes with a common prefix are adjacent in the suffix array and form an interval of its longest-common-prefix (LCP)
array. The deepest interval containing a suffix gives the longest repeat at that position, which is a maximal repeat
unless it is a suffix of the repeat starting one word earlier (Abouelhoda, Kurtz and Ohlebusch, 2004). Unlike n-gram
counting, this finds repeats of every length at once.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm import arrays
from starmill.llm.batches import ColumnData, add_text_columns
from starmill.llm.columns import unnest_columns, nest_columns
from starmill.llm.text import CharacterBuffer, RollingHasher, Spans

SYMBOLS = "#*$%&|<>"
SHORT_REPEAT_WORDS = 3

_MEASURES_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean,
    kept boolean, repeat_fraction double, longest_repeat long, repeat_spans array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class RepetitionThresholds:
    """Thresholds that a document must meet. All are inclusive.

    The base rules require at least `min_words` words, with at most `max_short_repeat_percent` of them in three-word
    repeats. In addition, repeats of `min_repeat_words` or more may cover at most `max_repeat_fraction` of the word
    characters, and no repeat may be longer than `max_repeat_words`.
    """

    min_words: int = 50
    max_short_repeat_percent: int = 50
    min_repeat_words: int = 20
    max_repeat_fraction: float = 0.3
    max_repeat_words: int = 200


def measure_repetition(
    documents: DataFrame,
    rules: RepetitionThresholds = RepetitionThresholds(),
    *,
    text: str = "text"
) -> DataFrame:
    """Add repetition metrics and pass/fail flags to each document, in one pass without a shuffle.

    Words are split on ASCII whitespace and compared exactly. Every occurrence of a repeat counts, including the first,
    and occurrences may overlap. These columns are added, overwriting any with the same names:

    - `n_words`, `word_chars` (code points in words), `n_symbols` (characters in `SYMBOLS`);
    - `n_dup_lines`: non-blank lines that duplicate an earlier line;
    - `n_repeat_words`: words in repeats of three words or more;
    - `repeat_spans`, `repeat_fraction`: the union of the long repeats, as code point offsets and as a fraction;
    - `longest_repeat`, in words; `base_failed`; and `kept`, which is true if all rules pass.

    A null or empty text has all-zero metrics and fails the minimum length. Texts are never truncated, so memory use is
    proportional to text length. Rows are evaluated independently: duplicates are kept and empty input stays empty.
    """
    return add_text_columns(
        documents,
        F.col(text),
        functools.partial(_compute_measures, rules),
        _MEASURES_SCHEMA,
    )


def drop_repetitive(
    documents: DataFrame,
    rules: RepetitionThresholds = RepetitionThresholds(),
    *,
    text: str = "text"
) -> DataFrame:
    """Return the documents that pass `measure_repetition`, with their original columns unchanged."""
    return unnest_columns(
        measure_repetition(nest_columns(documents, text=F.col(text)), rules).filter(
            "kept"
        )
    )


def suffix_array(
    symbols: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array of `symbols[i:ends[i]]` and the LCP length of each suffix with its predecessor.

    Suffixes with different ends must have no symbol in common. Uses prefix doubling, re-sorting only tied suffixes
    (Larsson and Sadakane, 2007), then computes the LCP lengths by binary lifting over the ranks from each step.
    """
    count = len(symbols)
    order = np.arange(count)
    tied = np.arange(count)
    keys = symbols
    ranks_by_step = []
    rank = np.zeros(count, np.int32)
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied[key_order]]
        is_group_start = arrays.change_mask(keys[key_order])
        rank[order[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        suffixes = order[tied]
        next_pos = suffixes + (1 << len(ranks_by_step))
        next_rank = np.where(
            next_pos < ends[suffixes], rank.take(next_pos, mode="clip") + 1, 0
        )
        keys = rank[suffixes].astype(np.int64) * (count + 1) + next_rank
        ranks_by_step.append(rank.copy())

    match_indices = np.flatnonzero(~arrays.change_mask(symbols[order]))
    previous = order[match_indices - 1]
    current = order[match_indices]
    max_lengths = ends[current] - np.maximum(previous, current)
    lengths = np.zeros(len(match_indices), np.int64)
    for step, rank in reversed(list(enumerate(ranks_by_step[:-1]))):
        same_rank = rank.take(previous + lengths, mode="clip") == rank.take(
            current + lengths, mode="clip"
        )
        lengths += (same_rank & (lengths < max_lengths)) * (1 << step)
    lcp = np.zeros(count, np.int64)
    lcp[match_indices] = lengths
    return order, lcp


def _maximal_repeats(words: Spans, hasher: RollingHasher) -> np.ndarray:
    """Return the length of the maximal repeat starting at each word, or 0 if it is absent or nested in another."""
    order, lcp = suffix_array(
        _hash_spans_per_text(words, hasher), np.repeat(words.bounds[1:], words.counts)
    )
    longest = np.empty_like(order)
    longest[order] = np.maximum(lcp, np.roll(lcp, -1))
    return np.where(np.diff(longest, prepend=0) >= 0, longest, 0)


def _repeat_coverage_mask(repeats: np.ndarray, min_words: int) -> np.ndarray:
    positions = np.arange(len(repeats))
    return (
        np.maximum.accumulate((positions + repeats) * (repeats >= min_words))
        > positions
    )


def _hash_spans_per_text(spans: Spans, hasher: RollingHasher) -> np.ndarray:
    """Hash each span, salted with its text index so that equal spans match only within the same text."""
    return hasher(spans.start, spans.end) + spans.owners.view(np.uint64)


def _count_duplicate_lines(
    characters: CharacterBuffer, words: Spans, hasher: RollingHasher
) -> np.ndarray:
    lines = characters.runs(characters.codes != ord("\n"))
    line_mask = np.searchsorted(words.start, lines.end) > np.searchsorted(
        words.start, lines.start
    )
    line_mask[np.unique(_hash_spans_per_text(lines, hasher), return_index=True)[1]] = (
        False
    )
    return lines.total(line_mask)


def _merge_covered_spans(
    characters: CharacterBuffer, words: Spans, covered: np.ndarray
) -> pa.Array:
    is_run_start = arrays.change_mask(covered, words.owners)
    spans = characters.spans(
        words.start[covered & is_run_start],
        words.end[covered & np.roll(is_run_start, -1)],
    )
    text_starts = characters.bounds[spans.owners]
    return arrays.to_struct_lists(
        spans.bounds, start=spans.start - text_starts, end=spans.end - text_starts
    )


def _compute_measures(rules: RepetitionThresholds, texts: pa.Array) -> ColumnData:
    characters = CharacterBuffer(texts)
    words = characters.words()
    hasher = RollingHasher(characters.codes)
    lengths = words.end - words.start
    repeats = _maximal_repeats(words, hasher)

    word_chars = words.total(lengths)
    short_repeats = words.total(_repeat_coverage_mask(repeats, SHORT_REPEAT_WORDS))
    failed = (words.counts < rules.min_words) | (
        100 * short_repeats > rules.max_short_repeat_percent * words.counts
    )
    covered = _repeat_coverage_mask(repeats, rules.min_repeat_words)
    fraction = words.total(lengths * covered) / np.maximum(word_chars, 1)
    longest = arrays.reduce_lists(repeats, words.bounds, np.maximum)
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": characters.count(characters.among(SYMBOLS)),
        "n_dup_lines": _count_duplicate_lines(characters, words, hasher),
        "n_repeat_words": short_repeats,
        "base_failed": failed,
        "kept": ~failed
        & (fraction <= rules.max_repeat_fraction)
        & (longest <= rules.max_repeat_words),
        "repeat_fraction": fraction,
        "longest_repeat": longest,
        "repeat_spans": _merge_covered_spans(characters, words, covered),
    }
