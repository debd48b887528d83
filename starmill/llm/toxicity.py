"""Toxicity scoring with gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features are seed and learned lexicon densities, the proximity of lexicon words to second-person pronouns, and the
rates of uppercase letters, punctuation and obfuscated spelling. Training features use out-of-fold lexicons to prevent
target leakage, which would make the trees rely too heavily on the learned lexicon and generalize poorly.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm import arrays
from starmill.llm.batches import ColumnData, add_text_columns
from starmill.llm.columns import unnest_columns, nest_columns
from starmill.llm.lexicons import (
    SEED_WORDS,
    SECOND_PERSON_PRONOUNS,
    Lexicon,
    NormalizedWords,
    learn_lexicons,
    listed,
)
from starmill.llm.text import DIGIT, LETTER, MARK, SPACE, UPPER
from starmill.sources.scratch import workspace

MAX_TRAINING_ROWS = 20_000
NUM_FOLDS = 5
# Learned stems at or above this threshold are very unlikely to be due to chance and are treated like seed words.
STRONG_EVIDENCE_THRESHOLD = 14.0
PROXIMITY_WINDOW_WORDS = 4

# Isotonic regression produces many ties. Blending in the uncalibrated score at this weight preserves the ranking.
_TIE_BREAK_WEIGHT = 0.001
_TRAINING_ROWS_PER_TASK = 5_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If the training data lacks a class, it has no trees and always scores `base_rate`."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, documents: DataFrame, *, text: str = "text") -> DataFrame:
        """Add `score`, the probability that a text is toxic, and `predicted`, which is 1 when `score >= 0.5`.

        Null texts are scored as empty, and long texts are not truncated. Rows are scored independently without a
        shuffle, so identical texts get the same score and empty input stays empty. The added columns overwrite any
        with the same names.
        """
        df = nest_columns(documents, text=F.col(text))
        score = F.lit(self.base_rate)
        if self.trees:
            df = self.calibration.transform(
                _predict_uncalibrated(self.trees, _with_features(df, self.lexicon))
            )
            score = (1 - _TIE_BREAK_WEIGHT) * F.col(
                "calibrated"
            ) + _TIE_BREAK_WEIGHT * F.col("uncalibrated")
        return unnest_columns(df, score=score, predicted=(score >= 0.5).cast("int"))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    trees: int = 20,
    depth: int = 3,
    id_column: str = "doc_id",
    label: str = "toxic",
    text: str = "text",
) -> ToxicityModel:
    """Fit on a deterministic sample of up to `max_training_rows` labelled documents, using one fold for calibration.

    Any nonzero label means toxic. Rows with a null label or ID are ignored. Rows are deduplicated by ID and by text,
    and count as toxic if any duplicate is labelled toxic.
    """
    texts_df = documents.select(
        F.col(id_column).alias("id"), F.col(text).cast("string").alias("text")
    )
    labels_df = labels.select(
        F.col(id_column).alias("id"),
        F.col(label).cast("boolean").cast("int").alias("toxic"),
    )
    matched_df = (
        labels_df.dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .join(texts_df.select("id"), "id", "left_semi")
    )
    sampled_labels_df = F.broadcast(
        matched_df.orderBy(F.xxhash64("id"), "id").limit(max_training_rows)
    )
    deduped_df = (
        texts_df.join(sampled_labels_df, "id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )

    with workspace(documents.sparkSession) as materialize:
        sample_df = materialize(
            deduped_df.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)))
        )
        counts = {
            (row.fold, row.toxic): row["count"]
            for row in sample_df.groupBy("fold", "toxic").count().collect()
        }
        num_rows = sum(counts.values())
        base_rate = sum(count * toxic for (_, toxic), count in counts.items()) / max(
            num_rows, 1
        )
        if base_rate in (0, 1):
            return ToxicityModel(base_rate)

        *out_of_fold_lexicons, lexicon = learn_lexicons(sample_df, NUM_FOLDS)
        fold_dfs = (
            _with_features(
                sample_df.filter(F.col("fold") == fold), out_of_fold_lexicons[fold]
            )
            for fold in range(NUM_FOLDS)
        )
        features_df = functools.reduce(DataFrame.union, fold_dfs).withColumn(
            "draw", F.xxhash64("text")
        )
        # Boosting runs a job for every level of every tree, so use few partitions, sorted deterministically.
        repartitioned_df = features_df.drop("text").repartition(
            -(-num_rows // _TRAINING_ROWS_PER_TASK), "draw"
        )
        train_df = calibration_df = materialize(
            repartitioned_df.sortWithinPartitions("draw")
        )
        # Hold out fold 0 only if both splits contain both classes; otherwise train and calibrate on all rows.
        if len({(fold == 0, toxic) for fold, toxic in counts}) == 4:
            train_df, calibration_df = train_df.filter("fold != 0"), train_df.filter(
                "fold = 0"
            )

        gbt = GBTClassifier(
            labelCol="toxic",
            maxIter=trees,
            maxDepth=depth,
            maxBins=64,
            stepSize=0.2,
            seed=0,
        )
        gbt_model = gbt.setMinWeightFractionPerNode(0.002).fit(train_df)
        # Most texts share one score, so pre-aggregate ties to avoid a skewed task.
        by_score = _predict_uncalibrated(gbt_model, calibration_df).groupBy(
            "uncalibrated"
        )
        aggregated_df = by_score.agg(
            F.avg("toxic").alias("label"), F.count("*").alias("texts")
        )
        isotonic = IsotonicRegression(
            featuresCol="uncalibrated", weightCol="texts", predictionCol="calibrated"
        )
        return ToxicityModel(base_rate, lexicon, gbt_model, isotonic.fit(aggregated_df))


def dense_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute the features of each text, keyed by feature name."""
    words = NormalizedWords(texts)
    spans, characters = words.spans, words.characters
    seed_masks = {
        category: listed(entries).weigh(words.hashes) > 0
        for category, entries in SEED_WORDS.items()
    }
    evidence = lexicon.weigh_stems(words)
    is_offensive = np.logical_or.reduce(
        [evidence >= STRONG_EVIDENCE_THRESHOLD, *seed_masks.values()]
    )
    is_second_person = listed(SECOND_PERSON_PRONOUNS).weigh(words.hashes) > 0
    proximity = _proximity_scores(is_offensive, is_second_person, spans.owners)

    is_letter = characters.are(LETTER)
    is_single_char = words.lengths == 1
    letter_counts = words.count(is_letter)
    upper_counts = words.count(characters.are(UPPER))
    is_obfuscated = (words.count(words.disguised) > 0) & (letter_counts > 0)
    is_elongated = (
        is_letter
        & (words.codes == np.roll(words.codes, 1))
        & (words.codes == np.roll(words.codes, 2))
    )
    is_spelled_out = (
        is_single_char & np.roll(is_single_char, 1) & ~arrays.change_mask(spans.owners)
    )

    def per_word(counts: np.ndarray) -> np.ndarray:
        return counts / np.maximum(spans.counts, 1)

    return {
        "offensive_words": spans.total(is_offensive),
        "offensive_density": per_word(spans.total(is_offensive)),
        **{
            f"{category}_density": per_word(spans.total(mask))
            for category, mask in seed_masks.items()
        },
        "learned_density": per_word(spans.total(evidence)),
        "learned_evidence": spans.total(evidence),
        "strongest_evidence": arrays.reduce_lists(evidence, spans.bounds, np.maximum),
        "second_person_rate": per_word(spans.total(is_second_person)),
        "second_person_closeness": arrays.reduce_lists(
            proximity, spans.bounds, np.maximum
        ),
        "directed_density": per_word(
            spans.total(proximity >= 1 / PROXIMITY_WINDOW_WORDS)
        ),
        "capital_share": spans.total(upper_counts)
        / np.maximum(spans.total(letter_counts), 1),
        "shouted_rate": per_word(
            spans.total((upper_counts == words.lengths) & ~is_single_char)
        ),
        "exclamation_rate": per_word(characters.count(characters.among("!?"))),
        "punctuation_rate": per_word(
            characters.count(~characters.are(LETTER | MARK | DIGIT | SPACE))
        ),
        "disguised_rate": per_word(spans.total(is_obfuscated)),
        "disguised_offensive_rate": per_word(spans.total(is_obfuscated & is_offensive)),
        "stretched_rate": per_word(characters.count(is_elongated)),
        "spelled_out_rate": per_word(spans.total(is_spelled_out)),
        "words": spans.counts,
    }


def _proximity_scores(
    sources: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each source word's inverse distance to the nearest target in the same text. All other words score 0."""
    proximity = np.zeros(len(text_ids))
    sources = np.flatnonzero(sources)
    targets = np.flatnonzero(targets)
    for offset in (-1, 0) if len(targets) else ():
        nearest = targets.take(np.searchsorted(targets, sources) + offset, mode="clip")
        scores = (text_ids[nearest] == text_ids[sources]) / np.maximum(
            abs(nearest - sources), 1
        )
        proximity[sources] = np.maximum(proximity[sources], scores)
    return proximity


def _with_features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    def extract_features(texts: pa.Array) -> ColumnData:
        matrix = np.column_stack(list(dense_features(texts, lexicon).values()))
        return {
            "features": arrays.to_lists(
                matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
            )
        }

    features_df = add_text_columns(
        df, F.col("text"), extract_features, "features array<double>"
    )
    return features_df.withColumn("features", array_to_vector("features"))


def _predict_uncalibrated(
    trees: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "uncalibrated", vector_to_array("probability")[1]
    )
