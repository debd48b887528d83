"""Gold layer: a star schema built from the clean Silver table.

Dimensions are built from Silver rather than the fact table, so their counts include reviews with no timestamp.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.labels import surrogate_key
from starmill.functions.measures import rounded_mean, percentage_where
from starmill.functions.times import utc_date, format_utc_timestamp
from starmill.operators.cleaning import CALENDAR_PARTS, add_calendar, drop_nulls
from starmill.operators.joins import broadcast_if_small, join_skewed_lookup
from starmill.schemas import SENTIMENTS
from starmill.sources.table import TableSpec
from starmill.tables import DIM_CATEGORY, DIM_DATE, DIM_PRODUCT, DIM_USER, FACT_REVIEWS


def filter_timestamped_reviews(clean: DataFrame) -> DataFrame:
    """Return the reviews eligible for the fact table: those with a non-null `event_datetime`."""
    return drop_nulls(clean, ["event_datetime"])


def review_key() -> Column:
    """Return the content-based surrogate key of a fact row.

    The timestamp is hashed at second precision, so reviews with the same user, product and rating in the same second
    share a key. These rows are all kept, and the uniqueness check reports them.
    """
    return surrogate_key(
        F.col("user_id"),
        F.col("product_id"),
        format_utc_timestamp("event_datetime"),
        F.col("rating"),
    )


def fact_reviews(clean: DataFrame) -> DataFrame:
    """Build the fact table with one row per timestamped review. Requires no shuffle."""
    with_keys = filter_timestamped_reviews(clean).withColumns(
        {
            "review_key": review_key(),
            "verified_purchase_flag": F.col("verified_purchase").cast("int"),
        }
    )
    with_calendar = add_calendar(
        with_keys,
        utc_date("event_datetime"),
        ["date_key", "year", "month", "day", "day_of_week"],
    )
    return with_calendar.select(*FACT_REVIEWS.columns)


def dim_date(clean: DataFrame) -> DataFrame:
    """Build the date dimension with one row per UTC day that has a review. Date gaps are not filled."""
    days = (
        filter_timestamped_reviews(clean)
        .select(utc_date("event_datetime").alias("date"))
        .distinct()
    )
    return add_calendar(days, F.col("date"), list(CALENDAR_PARTS)).select(
        *DIM_DATE.columns
    )


def dim_product(clean: DataFrame) -> DataFrame:
    """Aggregate rating and vote statistics per product and category. A product in two categories has two rows."""
    return clean.groupBy("product_id", "category").agg(
        rounded_mean("rating").alias("avg_rating"),
        F.count("*").alias("reviews"),
        F.sum("helpful_vote").alias("helpful_votes"),
        rounded_mean("helpful_vote").alias("avg_helpful_votes"),
        F.min("event_datetime").alias("first_review"),
        F.max("event_datetime").alias("last_review"),
    )


def dim_user(clean: DataFrame) -> DataFrame:
    """Aggregate review activity per user. A null `verified_purchase` counts as unverified."""
    return clean.groupBy("user_id").agg(
        F.count("*").alias("reviews"),
        rounded_mean("rating").alias("avg_rating"),
        F.count_if("verified_purchase").alias("verified"),
        percentage_where("verified_purchase").alias("pct_verified"),
        F.min("event_datetime").alias("first_review"),
        F.max("event_datetime").alias("last_review"),
        F.count_distinct("category").alias("categories"),
    )


def dim_category(clean: DataFrame) -> DataFrame:
    """Aggregate volume and sentiment per non-null category. Exact distinct counts shuffle by id, not by category."""
    sentiment = F.col("sentiment")
    return (
        drop_nulls(clean, ["category"])
        .groupBy("category")
        .agg(
            F.count("*").alias("reviews"),
            F.count_distinct("product_id").alias("products"),
            F.count_distinct("user_id").alias("users"),
            rounded_mean("rating").alias("avg_rating"),
            *(F.count_if(sentiment == label).alias(label) for label in SENTIMENTS),
            percentage_where(sentiment == "positive").alias("pct_positive"),
        )
    )


BUILDERS = {
    "fact_reviews": fact_reviews,
    "dim_date": dim_date,
    "dim_product": dim_product,
    "dim_user": dim_user,
    "dim_category": dim_category,
}

# The attributes that `star_join` selects from each dimension.
STAR_ATTRIBUTES = {
    "dim_date": ("quarter", "is_weekend"),
    "dim_product": ("reviews", "avg_rating"),
    "dim_user": ("reviews", "avg_rating", "pct_verified"),
    "dim_category": ("avg_rating", "pct_positive"),
}


def star_join(
    fact: DataFrame,
    dates: DataFrame,
    products: DataFrame,
    users: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Join prefixed attributes from the four materialized dimensions, returning each fact row exactly once."""
    dates = _select_dimension_attributes(dates, DIM_DATE, "")
    products = _select_dimension_attributes(products, DIM_PRODUCT, "product_")
    users = _select_dimension_attributes(users, DIM_USER, "user_")
    categories = _select_dimension_attributes(categories, DIM_CATEGORY, "category_")
    spread_by = ["user_id", "product_id", "event_datetime"]

    joined = join_skewed_lookup(
        fact,
        products,
        DIM_PRODUCT.key,
        weight=F.col("product_reviews"),
        spread_by=spread_by,
    )
    joined = join_skewed_lookup(
        joined, users, DIM_USER.key, weight=F.col("user_reviews"), spread_by=spread_by
    )
    # The date dimension stays small at any review volume. Categories are free text, so check their size first.
    joined = joined.join(F.broadcast(dates), "date_key", "left")
    return joined.join(broadcast_if_small(categories), "category", "left")


def _select_dimension_attributes(
    dimension: DataFrame, spec: TableSpec, prefix: str
) -> DataFrame:
    return dimension.select(
        *spec.key,
        *(F.col(name).alias(prefix + name) for name in STAR_ATTRIBUTES[spec.name]),
    )
