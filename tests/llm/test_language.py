"""Tests for language identification on synthetic languages, and for Viterbi decoding against the standard algorithm."""

import numpy as np
import pytest

from starmill.llm.language import LanguageModel, viterbi_decode, fit_language_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_conflicting_columns_preserved,
    collect_sorted,
    make_documents,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "north": "sk ø ja en tt ra ka",
    "south": "la ci on ra en to za",
    "east": "ка ло ми ну ре",
    "far": "山 川 田 の は",
}


@pytest.fixture
def speakers() -> dict[str, TextGenerator]:
    return {lang: TextGenerator(1, syllables) for lang, syllables in SYLLABLES.items()}


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    training_rows = [
        (TextGenerator(0, syllables).text(3000), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    training_rows += [(None, "silent"), ("123", "silent"), ("unlabelled", None)]
    return fit_language_model(spark.createDataFrame(training_rows, LABELLED_SCHEMA))


@pytest.mark.parametrize(
    ("labels", "words", "noise"),
    [(1, 5, 9), (3, 1, 9), (2, 64, 9), (4, 1000, 9), (3, 700, 2)],
)
def test_viterbi_path_score_matches_sequential_algorithm(labels, words, noise):
    rng = np.random.default_rng(words)
    scores = rng.integers(-noise, 0, (labels, words))
    penalties = 20 * (rng.random(words) > 0.005)
    penalties[0], best_scores = 0, np.zeros(labels)
    for word_scores, penalty in zip(scores.T, penalties, strict=True):
        best_scores = np.maximum(best_scores, best_scores.max() - penalty) + word_scores
    path = viterbi_decode(scores, penalties)
    assert (
        scores[path, np.arange(words)].sum() - penalties[1:][np.diff(path) != 0].sum()
        == best_scores.max()
    )


def test_identifies_language_of_unseen_texts(spark, model, speakers):
    assert model.languages == ("east", "far", "north", "south")
    languages = 25 * list(speakers)
    predictions = collect_sorted(
        model.identify(
            make_documents(
                spark, [speakers[lang].text(8).upper() for lang in languages]
            )
        )
    )
    assert [row.lang_pred for row in predictions] == languages
    assert min(row.score for row in predictions) > 0.9


def test_creates_span_for_foreign_sentence_but_not_loanword(spark, model, speakers):
    segments = [
        (
            "south",
            f"{speakers['south'].text(40)} ja {speakers['south'].text(40)} cizala",
        )
    ]
    segments += [
        ("north", f"skøttja {speakers['north'].text(15)}"),
        ("east", speakers["east"].text(1)),
    ]
    text = ". ".join(segment for _, segment in segments)
    row = collect_sorted(model.identify(make_documents(spark, ["first", text])))[1]
    assert [
        (span.lang, text[span.start : span.end]) for span in row.lang_spans
    ] == segments
    assert row.lang_pred == "south" and 0.7 < row.score < 0.9


def test_handles_edge_cases_and_very_long_texts(spark, model, speakers):
    long_text = speakers["north"].text(100_000) + " " + speakers["south"].text(150_000)
    predictions = collect_sorted(
        model.identify(
            make_documents(
                spark, [*EDGE_CASE_TEXTS, "́", "ελληνικά", long_text, long_text]
            )
        ).drop("text")
    )
    assert [row.doc_id for row in predictions if row.lang_pred == "und"] == [
        0,
        1,
        2,
        5,
        8,
    ]
    assert all(
        0 <= row.score <= 1 and (row.lang_pred == "und") == (not row.lang_spans)
        for row in predictions
    )
    assert [(row.lang_pred, len(row.lang_spans)) for row in predictions[-2:]] == 2 * [
        ("south", 2)
    ]


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(
        spark.createDataFrame(
            [("same words", "b"), ("same words", "a")], LABELLED_SCHEMA
        )
    )
    row = tied_model.identify(make_documents(spark, ["same"])).first()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_handles_extra_columns_and_empty_input(spark, model):
    assert_conflicting_columns_preserved(
        model.identify(with_conflicting_columns(make_documents(spark, ["la"]))), "score"
    )
    assert model.identify(make_documents(spark, [])).collect() == []
    empty_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    assert (
        empty_model.identify(make_documents(spark, ["words"])).first().lang_pred
        == "und"
    )
