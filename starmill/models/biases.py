"""Baseline rating model (global mean + product bias + user bias), fitted by alternating least squares.

Damping shrinks the biases of users and products with few ratings towards zero (Koren, "Factor in the neighbors", 2010).
"""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.operators.joins import join_skewed_lookup
from starmill.plans.silver import REVIEW_KEY
from starmill.schemas import MAX_RATING, MIN_RATING
from starmill.sources.scratch import checkpoint_to_parquet

DAMPING = 5
RATING_MIDPOINT = (MIN_RATING + MAX_RATING) / 2
# Products and users with more ratings than this are sharded across tasks to limit skew.
RATINGS_PER_SHARD = 20_000

_SIDES = ("product", "user")
_STEPS_PER_CHECKPOINT = 6


class BiasModel(NamedTuple):
    """A fitted bias model. Both DataFrames have an id column, `reviews`, `rating_sum` and `bias`."""

    mean: float
    products: DataFrame
    users: DataFrame


class _EntityIndex(NamedTuple):
    """Indexed products or users, their mean rating, and whether any of them needs more than one shard."""

    rows: DataFrame
    mean: float | None
    sharded: bool


def fit_biases(
    reviews: DataFrame,
    sweeps: int,
    damping: float = DAMPING,
    ratings_per_shard: int = RATINGS_PER_SHARD,
) -> BiasModel:
    """Fit the bias model. User biases start at zero, and each sweep updates product biases, then user biases.

    Scans `reviews` three times, so pass a materialized DataFrame.
    """
    index_jobs = (
        partial(_index_entities, reviews, side, ratings_per_shard) for side in _SIDES
    )
    indexes = dict(
        zip(_SIDES, run_concurrently(reviews.sparkSession, *index_jobs), strict=True)
    )
    mean = indexes["product"].mean or RATING_MIDPOINT
    ratings = _centred_ratings(reviews, indexes, mean, ratings_per_shard)

    # Partition, sort and cache the ratings once per join key so that the sweeps shuffle only the biases.
    # Without sharding, the aggregated biases are already partitioned for the next join.
    keys = {
        side: [side, f"{side}_shard"] if indexes[side].sharded else [side]
        for side in _SIDES
    }
    partitioned = {
        side: ratings.repartition(*key).sortWithinPartitions(*key).persist()
        for side, key in keys.items()
    }
    try:
        fitted = {
            "product": _fit_side_biases(
                ratings.withColumn("bias", F.lit(0.0)), "product", damping
            )
        }
        steps = list(pairwise(_SIDES * sweeps))
        for steps_left, (fixed, side) in zip(
            reversed(range(len(steps))), steps, strict=True
        ):
            biases = fitted[fixed]
            if indexes[fixed].sharded:
                last_shard = _shard_count("reviews", ratings_per_shard) - 1
                biases = biases.withColumn(
                    f"{fixed}_shard", F.explode(F.sequence(F.lit(0), last_shard))
                )
            fitted[side] = _fit_side_biases(
                partitioned[fixed].hint("merge").join(biases, keys[fixed]),
                side,
                damping,
            )
            # Always checkpoints the final product biases. The last user step stays lazy and runs only if needed.
            if steps_left % _STEPS_PER_CHECKPOINT == 1:
                fitted[side] = checkpoint_to_parquet(fitted[side])
    finally:
        for df in partitioned.values():
            df.unpersist()
    return BiasModel(
        mean,
        *(
            indexes[side].rows.join(fitted[side].drop("reviews"), side).drop(side)
            for side in _SIDES
        ),
    )


def adjusted_ratings(clean_df: DataFrame, sweeps: int = 10) -> DataFrame:
    """Return each product's average rating and its rating adjusted for user bias and low review counts."""
    model = fit_biases(
        checkpoint_to_parquet(clean_df.select(*REVIEW_KEY, "rating")), sweeps
    )
    return model.products.select(
        "product_id",
        "reviews",
        (F.col("rating_sum") / F.col("reviews")).alias("avg_rating"),
        (F.col("bias") + model.mean).alias("adjusted_rating"),
    )


def predict_ratings(model: BiasModel, pairs: DataFrame) -> DataFrame:
    """Add `predicted_rating` to user-product pairs. Unseen users and products get a bias of zero.

    Scans `pairs` three times, so pass a materialized DataFrame.
    """
    scored, prediction = pairs, F.lit(model.mean)
    for key, fitted in (("product_id", model.products), ("user_id", model.users)):
        # Recount rows per key, since a key can be hot here without appearing in the training data.
        biases = (
            pairs.groupBy(key)
            .count()
            .join(fitted, key, "left")
            .select(key, "count", "bias")
        )
        biases = biases.toDF(key, f"{key}_rows", f"{key}_bias")
        scored = join_skewed_lookup(
            scored, biases, [key], weight=F.col(f"{key}_rows"), spread_by=pairs.columns
        )
        prediction += F.coalesce(f"{key}_bias", F.lit(0.0))
    clipped = F.greatest(F.lit(MIN_RATING), F.least(F.lit(MAX_RATING), prediction))
    return scored.select(*pairs.columns, clipped.alias("predicted_rating"))


def _index_entities(
    reviews: DataFrame, side: str, ratings_per_shard: int
) -> _EntityIndex:
    """Aggregate ratings per product or user and add a numeric surrogate key for cheaper sorts and joins."""
    totals = reviews.groupBy(f"{side}_id").agg(
        F.count("*").alias("reviews"), F.sum("rating").alias("rating_sum")
    )
    indexed = checkpoint_to_parquet(
        totals.withColumn(side, F.monotonically_increasing_id())
    )
    mean, sharded = indexed.agg(
        F.sum("rating_sum") / F.sum("reviews"), F.max("reviews") > ratings_per_shard
    ).first()
    return _EntityIndex(indexed, mean, bool(sharded))


def _centred_ratings(
    reviews: DataFrame,
    indexes: dict[str, _EntityIndex],
    mean: float,
    ratings_per_shard: int,
) -> DataFrame:
    """Return mean-centred ratings with product and user surrogate keys, plus shard ids where needed."""
    columns = [(F.col("rating").cast("double") - mean).alias("centred")]
    for side, index in indexes.items():
        count_col = f"{side}_reviews"
        lookup = index.rows.select(
            f"{side}_id", side, F.col("reviews").alias(count_col)
        )
        reviews = join_skewed_lookup(
            reviews,
            lookup,
            [f"{side}_id"],
            weight=F.col(count_col),
            spread_by=REVIEW_KEY,
        )
        shard = F.pmod(
            F.hash(*REVIEW_KEY), _shard_count(count_col, ratings_per_shard)
        ).alias(f"{side}_shard")
        columns += [side, shard] if index.sharded else [side]
    return checkpoint_to_parquet(reviews.select(*columns))


def _fit_side_biases(ratings: DataFrame, side: str, damping: float) -> DataFrame:
    """Fit the damped least-squares bias of each entity in `side`, holding the other side's `bias` fixed."""
    bias = F.sum(F.col("centred") - F.col("bias")) / (F.count("*") + damping)
    return ratings.groupBy(side).agg(F.count("*").alias("reviews"), bias.alias("bias"))


def _shard_count(reviews: str, ratings_per_shard: int) -> Column:
    return F.ceil(F.col(reviews) / ratings_per_shard).cast("int")
