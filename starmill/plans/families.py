"""Product families, derived from the parent ids that Bronze keeps and Silver drops."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.measures import rounded_mean
from starmill.operators.joins import join_skewed_lookup


def product_families(bronze: DataFrame, clean: DataFrame) -> DataFrame:
    """Return each reviewed product's review count and `family_id`: its most frequent parent id, or else its own id."""
    parent_counts = (
        bronze.filter("asin IS NOT NULL AND parent_asin != ''")
        .groupBy("asin", "parent_asin")
        .count()
    )
    parents = parent_counts.groupBy(F.col("asin").alias("product_id")).agg(
        _most_frequent("parent_asin", "count").alias("parent")
    )
    products = (
        clean.groupBy("product_id")
        .agg(F.count("*").alias("reviews"))
        .join(parents, "product_id", "left")
    )
    return products.select(
        "product_id", F.coalesce("parent", "product_id").alias("family_id"), "reviews"
    )


def family_ratings(clean: DataFrame, families: DataFrame) -> DataFrame:
    """Return product, review and user counts, mean rating and most reviewed product per family, across categories."""
    reviews = clean.select("product_id", "user_id", "rating")
    family_reviews = join_skewed_lookup(
        reviews,
        families,
        ["product_id"],
        weight=F.col("reviews"),
        spread_by=["user_id"],
    )
    review_stats = family_reviews.groupBy("family_id").agg(
        F.count_distinct("user_id").alias("users"),
        rounded_mean("rating").alias("avg_rating"),
    )
    product_stats = families.groupBy("family_id").agg(
        F.count("*").alias("products"),
        F.sum("reviews").alias("reviews"),
        _most_frequent("product_id", "reviews").alias("top_product_id"),
    )
    columns = (
        "family_id",
        "products",
        "reviews",
        "users",
        "avg_rating",
        "top_product_id",
    )
    return product_stats.join(review_stats, "family_id").select(*columns)


def _most_frequent(value_column: str, count_column: str) -> Column:
    """Return an aggregate expression for the value with the highest count, breaking ties by smallest value."""
    return F.min(F.struct(-F.col(count_column), value_column))[value_column]
