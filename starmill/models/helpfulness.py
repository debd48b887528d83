"""Logistic regression model of review helpfulness, using only features available at posting time."""

from collections import Counter

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.models.texts import texted_reviews
from starmill.plans.silver import REVIEW_KEY
from starmill.sources.scratch import checkpoint_to_parquet

_DEDUP_ORDER = ("helpful_vote", "rating", "verified_purchase", "text", "title")
# Dividing by this character count centres the log length, which reduces collinearity with its square.
_TYPICAL_LENGTH = 100


def build_helpfulness_examples(valid_df: DataFrame) -> DataFrame:
    """Build `features` and a `helpful` label (at least one vote) for reviews with text and a non-negative vote count."""
    reviews = texted_reviews(valid_df.filter("helpful_vote >= 0"), _DEDUP_ORDER)
    log_length = _round_to_nearest(0.25, F.log(F.length("text") / _TYPICAL_LENGTH))
    features = (
        log_length,
        log_length * log_length,
        _round_to_nearest(1, F.log1p(F.length("title"))),
        _round_to_nearest(0.5, F.col("rating")),
        F.col("rating") <= 2,
        F.col("rating") == 5,
        F.col("verified_purchase"),
    )
    imputed = F.array(
        *(F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    )
    return reviews.select(
        *REVIEW_KEY,
        (F.col("helpful_vote") > 0).alias("helpful"),
        imputed.alias("features")
    )


def fit_helpfulness(examples: DataFrame) -> Column:
    """Fit the model and return its probability as an expression over `features`, or 0.5 if there are no examples."""
    # The features are discretized to a bounded grid, so aggregate once and train on distinct rows weighted by count.
    weighted = checkpoint_to_parquet(examples.groupBy("features", "helpful").count())
    class_counts = Counter(
        dict(weighted.groupBy("helpful").agg(F.sum("count")).collect())
    )
    if len(class_counts) < 2:
        return F.lit((class_counts[True] + 1) / (class_counts.total() + 2))
    train_df = weighted.withColumns(
        {
            "label": F.col("helpful").cast("double"),
            "features": array_to_vector("features"),
        }
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-3).fit(train_df)
    terms = (
        F.col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _round_to_nearest(step: float, value: Column) -> Column:
    return F.rint(value / step) * step
