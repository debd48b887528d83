"""Tests for toxicity features (hand-computed values) and held-out model accuracy. All abusive text is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from starmill.llm.lexicons import listed
from starmill.llm.toxicity import ToxicityModel, dense_features, fit_toxicity_model
from tests.comparison import rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_conflicting_columns_preserved,
    collect_sorted,
    make_documents,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def make_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs. Second-person insults and variants of an invented slur are toxic; untargeted insults are not."""
    generator, examples = TextGenerator(seed), []
    for i in range(count):
        slur = "zorg" + generator.text(1)
        phrase, toxic = [
            ("you idiot", 1),
            (slur, 1),
            ("idiot", 0),
            ("you", 0),
            ("", 0),
        ][i % 5]
        examples.append(
            (
                f"{generator.text(generator.random.randrange(5, 60))} {phrase} {generator.text(10)}",
                toxic,
            )
        )
    return examples


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    texts, labels = zip(*make_labelled_texts(0, 600), strict=True)
    label_records = [
        *enumerate(labels),
        (0, 1),
        (3, None),
        (None, 1),
        (600, 0),
        (601, 0),
        (9999, 1),
    ]
    return fit_toxicity_model(
        make_documents(spark, [*texts, None, ""]),
        spark.createDataFrame(label_records, LABEL_SCHEMA),
        trees=8,
    )


def test_dense_features_match_hand_computed_values():
    texts = ["YOU are an 1d!ot!!", "$tupid", "thank you", "f o o sooo damn", None]
    features = {
        name: values.tolist()
        for name, values in dense_features(pa.array(texts), listed("")).items()
    }
    assert features["words"] == [4, 1, 2, 5, 0]
    assert (
        features["insult_density"]
        == features["disguised_offensive_rate"]
        == [1 / 4, 1, 0, 0, 0]
    )
    assert (
        features["profanity_density"]
        == features["stretched_rate"]
        == [0, 0, 0, 1 / 5, 0]
    )
    assert features["second_person_closeness"] == [1 / 3, 0, 0, 0, 0]
    assert features["second_person_rate"] == [1 / 4, 0, 1 / 2, 0, 0]
    assert features["capital_share"] == [3 / 11, 0, 0, 0, 0]
    assert features["shouted_rate"] == [1 / 4, 0, 0, 0, 0]
    assert features["exclamation_rate"] == [3 / 4, 0, 0, 0, 0]
    assert features["spelled_out_rate"] == [0, 0, 0, 2 / 5, 0]


def test_classifies_held_out_texts_with_calibrated_scores(spark, model):
    texts, labels = zip(*make_labelled_texts(1, 300), strict=True)
    scored_rows = collect_sorted(model.score(make_documents(spark, list(texts))))
    assert np.mean([row.predicted for row in scored_rows] == np.array(labels)) > 0.97
    assert np.mean([row.score for row in scored_rows]) == pytest.approx(
        np.mean(labels), abs=0.03
    )


def test_scores_edge_case_duplicate_and_long_texts(spark, model):
    long_text = TextGenerator().text(50_000) + " you idiot zorgba" * 5000
    scored_rows = collect_sorted(
        model.score(
            make_documents(spark, [*EDGE_CASE_TEXTS, long_text, long_text])
        ).drop("text")
    )
    assert [row.predicted for row in scored_rows] == [0] * len(EDGE_CASE_TEXTS) + [1, 1]
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert (
        scored_rows[0].score == scored_rows[1].score
        and scored_rows[-1].score == scored_rows[-2].score
    )


def test_preserves_extra_columns_and_handles_empty_input(spark, model):
    assert_conflicting_columns_preserved(
        model.score(with_conflicting_columns(make_documents(spark, ["text"]))), "score"
    )
    assert model.score(make_documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [([], [0, 0]), ([(0, 1)], [1, 1]), ([(0, 1), (1, 0)], [1, 0])],
)
def test_scores_documents_when_trained_on_few_or_no_labels(spark, labels, predicted):
    documents_df = make_documents(spark, ["you idiot", "good morning"])
    fitted_model = fit_toxicity_model(
        documents_df, spark.createDataFrame(labels, LABEL_SCHEMA), trees=1
    )
    assert rows(
        fitted_model.score(documents_df), "doc_id", "predicted"
    ) == dict.fromkeys(enumerate(predicted), 1)
