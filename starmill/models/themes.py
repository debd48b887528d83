"""Complaint theme extraction from negative reviews, per category.

A theme is a term that is significantly overrepresented in negative reviews. Stop words and generic product terms
occur at similar rates in all reviews, so no stop word list is needed for any language.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.measures import percentage, rounded_ratio
from starmill.models.texts import words
from starmill.operators.cleaning import drop_nulls
from starmill.operators.joins import broadcast_if_small
from starmill.operators.ranking import top_per_group
from starmill.sources.scratch import checkpoint_to_parquet

# Thousands of terms are tested, so use a strict threshold: a false positive rate of about 1 in 4,000.
MIN_Z_SCORE = 3.5
# Added to the variance so that very rare terms do not pass the threshold.
_RARE_WORD_VARIANCE = 2

_THEME_KEYS = ["category", "theme"]


def extract_complaint_themes(
    reviews: DataFrame, themes_per_category: int = 25, max_related: int = 5
) -> DataFrame:
    """Return the ranked complaint themes per category. Expects deduplicated reviews with their text.

    `negative_reviews` counts the negative reviews that mention the theme, `pct_of_negative` is their percentage of the
    category's negative reviews, and `lift` is that rate relative to the rate in non-negative reviews. `related_terms`
    lists any terms that distinguish them from other negative reviews, and `top_product_id` has the most of them.
    """
    documents = checkpoint_to_parquet(
        drop_nulls(reviews, ["category"]).select(
            "category",
            "product_id",
            (F.col("sentiment") == "negative").alias("is_negative"),
            F.array_distinct(words("title", "text")).alias("terms"),
        )
    )
    usage = checkpoint_to_parquet(_count_term_usage(documents))
    scored = usage.withColumn(
        "z", _z_score("negative", F.col("negative") + F.col("other"), "negative_share")
    )
    themes = top_per_group(
        scored.filter(F.col("z") >= MIN_Z_SCORE),
        ["category"],
        [F.desc("z"), "term"],
        themes_per_category,
    )
    themes = checkpoint_to_parquet(
        themes.withColumnsRenamed({"term": "theme", "negative": "negative_reviews"})
    )

    mentions = documents.filter("is_negative").select(
        "*", F.explode("terms").alias("theme")
    )
    mentions = mentions.join(
        broadcast_if_small(themes.select(*_THEME_KEYS, "text_share")), _THEME_KEYS
    )
    enriched = themes.join(_top_product_per_theme(mentions), _THEME_KEYS).join(
        _find_related_terms(mentions, usage, max_related), _THEME_KEYS, "left"
    )
    other_rate = (F.col("other") + 0.5) / (F.col("all_other") + 1)
    return enriched.select(
        "category",
        "rank",
        "theme",
        F.coalesce("related_terms", F.lit("")).alias("related_terms"),
        "negative_reviews",
        percentage(F.col("negative_reviews"), "all_negative").alias("pct_of_negative"),
        rounded_ratio(
            F.col("negative_reviews") / F.col("all_negative"), other_rate
        ).alias("lift"),
        "top_product_id",
    )


def _count_term_usage(documents: DataFrame) -> DataFrame:
    """Count the negative and other reviews that contain each term, per category, along with the category totals.

    Long reviews are more likely to contain any term, so the baselines account for length. `negative_share` is the
    negative share of the category's reviews or words, whichever is greater. `text_share` is the share of all words
    in negative reviews that come from reviews containing the term.
    """
    counts = [
        F.count_if("is_negative").alias("negative"),
        F.count_if(~F.col("is_negative")).alias("other"),
    ]
    negative_words = F.sum(F.when(F.col("is_negative"), F.col("length")))
    negative_share = F.greatest(
        F.count_if("is_negative") / F.count("*"),
        F.try_divide(negative_words, F.sum("length")),
    )
    documents = documents.withColumn("length", F.size("terms"))
    totals = documents.groupBy("category").agg(*counts, negative_words, negative_share)
    totals = checkpoint_to_parquet(
        totals.toDF(
            "category", "all_negative", "all_other", "all_words", "negative_share"
        )
    )

    terms = documents.withColumn("term", F.explode("terms")).groupBy("category", "term")
    usage = terms.agg(*counts, negative_words.alias("words")).join(
        broadcast_if_small(totals), "category"
    )
    return usage.withColumn("text_share", F.try_divide("words", "all_words"))


def _top_product_per_theme(mentions: DataFrame) -> DataFrame:
    counts = mentions.groupBy(*_THEME_KEYS, "product_id").count()
    sort_key = F.struct(-F.col("count"), "product_id")
    return counts.groupBy(*_THEME_KEYS).agg(
        F.min(sort_key)["product_id"].alias("top_product_id")
    )


def _find_related_terms(mentions: DataFrame, usage: DataFrame, limit: int) -> DataFrame:
    cooccurrences = mentions.select("*", F.explode("terms").alias("term")).filter(
        "term != theme"
    )
    counts = cooccurrences.groupBy(*_THEME_KEYS, "text_share", "term").count()
    counts = counts.join(
        usage.select("category", "term", "negative"), ["category", "term"]
    )
    scored = counts.withColumn("z", _z_score("count", F.col("negative"), "text_share"))
    top_terms = top_per_group(
        scored.filter(F.col("z") >= MIN_Z_SCORE),
        _THEME_KEYS,
        [F.desc("z"), "term"],
        limit,
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("rank", "term")))["term"]
    return top_terms.groupBy(*_THEME_KEYS).agg(
        F.array_join(sorted_terms, ", ").alias("related_terms")
    )


def _z_score(observed_col: str, trials: Column, probability_col: str) -> Column:
    """Return the binomial z-score of the observed count, with variance smoothing for rare terms."""
    expected = trials * F.col(probability_col)
    return (F.col(observed_col) - expected) / F.sqrt(
        expected * (1 - F.col(probability_col)) + _RARE_WORD_VARIANCE
    )
