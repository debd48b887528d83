"""Tests for the repetition quality filters against a brute-force implementation."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.repetition import (
    RepetitionThresholds,
    drop_repetitive,
    measure_repetition,
    suffix_array,
)
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    TextGenerator,
    assert_conflicting_columns_preserved,
    collect_sorted,
    make_documents,
    with_conflicting_columns,
)


def find_repeated_positions(words: list[str], ngram_size: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(ngram_size)
    }


def brute_force(text: str | None, thresholds: RepetitionThresholds) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    n_repeat_words = len(find_repeated_positions(words, 3))
    word_chars = sum(map(len, words))
    repeat_fraction = sum(
        len(words[position])
        for position in find_repeated_positions(words, thresholds.min_repeat_words)
    ) / max(word_chars, 1)
    longest_repeat = next(
        length
        for length in range(len(words) + 1)
        if not find_repeated_positions(words, length + 1)
    )
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": not base_failed
        and repeat_fraction <= thresholds.max_repeat_fraction
        and longest_repeat <= thresholds.max_repeat_words,
        "repeat_fraction": repeat_fraction,
        "longest_repeat": longest_repeat,
    }


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), max_size=4))
def test_suffix_array_matches_sorted_suffixes(texts):
    texts = [[10 * i + symbol for symbol in text] for i, text in enumerate(texts)]
    suffixes = [text[start:] for text in texts for start in range(len(text))]
    end_offsets = np.array(
        [start + len(suffix) for start, suffix in enumerate(suffixes)], np.int64
    )
    suffix_order, lcp_lengths = suffix_array(
        np.array([suffix[0] for suffix in suffixes], np.int64), end_offsets
    )
    sorted_suffixes = sorted(suffixes)
    assert [suffixes[start] for start in suffix_order] == sorted_suffixes
    for length, previous, suffix in zip(
        lcp_lengths, [[], *sorted_suffixes], sorted_suffixes, strict=False
    ):
        assert (
            previous[:length] == suffix[:length]
            and previous[: length + 1] != suffix[: length + 1]
        )


def test_repetition_metrics_match_brute_force(spark):
    generator = TextGenerator()
    thresholds = RepetitionThresholds(
        min_repeat_words=5, max_repeat_fraction=0.2, max_repeat_words=20
    )
    texts = [*EDGE_CASE_TEXTS, "a a a a", "x\n\nx\n \n \nx \n#|<b>", "ab " * 60]
    for length in range(0, 40, 2):
        repeated_text = generator.text(length)
        texts += 2 * [
            "\n".join(
                [
                    repeated_text,
                    generator.text(generator.random.randrange(20, 400)),
                    repeated_text,
                ]
            )
        ]
    metric_rows = collect_sorted(
        measure_repetition(make_documents(spark, texts), thresholds)
    )
    expected = [brute_force(text, thresholds) for text in texts]
    assert [
        {column: row[column] for column in expected[0]} for row in metric_rows
    ] == expected
    assert {(row.base_failed, row.kept) for row in metric_rows} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_repeat_spans_are_union_of_repeated_ngrams(spark):
    text = "é b c d x é b c y b c d"
    (row,) = measure_repetition(
        make_documents(spark, [text]), RepetitionThresholds(min_repeat_words=3)
    ).collect()
    assert [text[span.start : span.end] for span in row.repeat_spans] == [
        "é b c d",
        "é b c",
        "b c d",
    ]


def test_keeps_documents_exactly_at_thresholds(spark):
    def make_text(repeat_length: int, filler_length: int) -> str:
        return " ".join(
            f"{i:04d}"
            for i in [*range(repeat_length + filler_length), *range(repeat_length)]
        )

    texts = [
        make_text(0, 50),
        make_text(0, 49),
        make_text(15, 30),
        make_text(15, 29),
        make_text(30, 140),
        make_text(30, 139),
    ]
    texts += [make_text(200, 2000), make_text(201, 2000)]
    assert [
        row.doc_id
        for row in collect_sorted(drop_repetitive(make_documents(spark, texts)))
    ] == [0, 2, 4, 6]


def test_measures_long_texts_without_truncation(spark):
    unique_words_text = " ".join(map(str, range(300_000)))
    texts = ["spam " * 300_000, f"{unique_words_text} {unique_words_text[:1889]}"]
    metric_rows = collect_sorted(
        measure_repetition(make_documents(spark, texts)).drop("text")
    )
    assert [(row.longest_repeat, row.n_repeat_words) for row in metric_rows] == [
        (299_999, 300_000),
        (500, 1000),
    ]


def test_preserves_extra_columns_handles_empty_input_and_avoids_shuffle(spark):
    documents_df = with_conflicting_columns(
        make_documents(spark, [TextGenerator().text(80)])
    )
    assert_conflicting_columns_preserved(measure_repetition(documents_df), "kept")
    assert (
        drop_repetitive(documents_df.union(documents_df)).collect()
        == 2 * documents_df.collect()
    )
    assert measure_repetition(make_documents(spark, [])).collect() == []
    assert "Exchange" not in get_physical_plan(drop_repetitive(documents_df))
    assert (
        get_physical_plan(drop_repetitive(documents_df)).count(") ArrowEvalPython") == 1
    )
