"""Reports for the executive, operational and quality dashboards.

Reports exposed as views are written in Spark SQL, because the catalog stores view definitions as text. Placeholders
name the source tables, and the function below each definition runs the same SQL against DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.measures import DECIMAL_PLACES, rounded_mean, percentage_where
from starmill.plans.silver import INVALID_REASON_SQL, INVALID_REASONS, REVIEW_KEY

TOP_PRODUCTS = 10


def _run_sql(query: str, **inputs: DataFrame) -> DataFrame:
    return next(iter(inputs.values())).sparkSession.sql(query, **inputs)


def _build_share_sql(column: str) -> str:
    return f"""
        WITH counted AS (SELECT {column}, count(*) AS reviews FROM {{fact_reviews}} GROUP BY {column})
        SELECT {column}, reviews, round(100D * reviews / (SELECT sum(reviews) FROM counted), {DECIMAL_PLACES}) AS pct
        FROM counted
    """


def filter_reviews(
    fact: DataFrame,
    sentiments: Sequence[str] | None = None,
    years: Sequence[int] | None = None,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Apply the dashboard filters to the fact table for use in any report. Filters set to None are skipped."""
    for column, allowed in {
        "sentiment": sentiments,
        "year": years,
        "category": categories,
    }.items():
        if allowed is not None:
            fact = fact.filter(F.col(column).isin(list(allowed)))
    return fact


# Executive dashboard


def executive_kpis(fact: DataFrame) -> DataFrame:
    """Return one row with the review count, mean rating, and percentages of positive and verified reviews."""
    return fact.agg(
        F.count("*").alias("reviews"),
        rounded_mean("rating").alias("avg_rating"),
        percentage_where(F.col("sentiment") == "positive").alias("pct_positive"),
        percentage_where(F.col("verified_purchase_flag") == 1).alias("pct_verified"),
    )


YEARLY_TREND_VIEW = """
    SELECT year, category, sentiment, count(*) AS reviews FROM {fact_reviews} GROUP BY year, category, sentiment
"""


def yearly_trend(fact: DataFrame) -> DataFrame:
    """Count reviews per year, category and sentiment."""
    return _run_sql(YEARLY_TREND_VIEW, fact_reviews=fact)


CATEGORY_LIST_VIEW = "SELECT category FROM {dim_category}"


def category_list(categories: DataFrame) -> DataFrame:
    """Return the options for the category filter."""
    return _run_sql(CATEGORY_LIST_VIEW, dim_category=categories)


YEAR_LIST_VIEW = "SELECT DISTINCT year FROM {dim_date}"


def year_list(dates: DataFrame) -> DataFrame:
    """Return the options for the year filter."""
    return _run_sql(YEAR_LIST_VIEW, dim_date=dates)


SENTIMENT_SHARE_VIEW = _build_share_sql("sentiment")


def sentiment_share(fact: DataFrame) -> DataFrame:
    """Return the review count and percentage of total for each sentiment."""
    return _run_sql(SENTIMENT_SHARE_VIEW, fact_reviews=fact)


VERIFIED_SHARE_VIEW = f"""
    SELECT reviews, verified, round(try_divide(100D * verified, reviews), {DECIMAL_PLACES}) AS pct_verified
    FROM (SELECT count(*) AS reviews, count_if(verified_purchase_flag = 1) AS verified FROM {{fact_reviews}})
"""


def verified_share(fact: DataFrame) -> DataFrame:
    """Return one row with total reviews and the verified count and percentage. A null flag counts as unverified."""
    return _run_sql(VERIFIED_SHARE_VIEW, fact_reviews=fact)


CATEGORY_RATINGS_VIEW = "SELECT category, avg_rating, reviews FROM {dim_category}"


def category_ratings(categories: DataFrame) -> DataFrame:
    """Return the mean rating and review count per category."""
    return _run_sql(CATEGORY_RATINGS_VIEW, dim_category=categories)


# Operational dashboard

# Grouping sets count facts per user, product and rating in one pass. Combining `mode` with two distinct counts
# would shuffle a map of ratings for every user.
OPERATIONAL_KPIS_VIEW = f"""
    SELECT count(user_id) AS users,
           count(product_id) AS products,
           round(try_divide(sum(vote_sum) FILTER (WHERE by_rating), sum(votes) FILTER (WHERE by_rating)), {DECIMAL_PLACES})
               AS avg_helpful_votes,
           max_by(rating, struct(reviews, -rating)) FILTER (WHERE by_rating) AS top_rating
    FROM (
        SELECT user_id, product_id, rating, grouping(rating) = 0 AS by_rating,
               count(*) AS reviews, sum(helpful_vote) AS vote_sum, count(helpful_vote) AS votes
        FROM {{fact_reviews}} GROUP BY GROUPING SETS (user_id, product_id, rating)
    )
"""


def operational_kpis(fact: DataFrame) -> DataFrame:
    """Return one row with distinct user and product counts, mean helpful votes and modal rating (lowest on ties)."""
    return _run_sql(OPERATIONAL_KPIS_VIEW, fact_reviews=fact)


def _build_latest_titles_sql(titles: str) -> str:
    return f"""
        SELECT product_id, max(struct(updated_at, title)).title AS title
        FROM {titles} WHERE title IS NOT NULL GROUP BY product_id
    """


def get_latest_titles(titles: DataFrame) -> DataFrame:
    """Return the latest non-null title for each product. Ties go to the title that sorts last."""
    return _run_sql(_build_latest_titles_sql("{product_titles}"), product_titles=titles)


def _build_top_products_sql(k: int) -> str:
    top_titles_sql = "(SELECT /*+ BROADCAST(leaders) */ * FROM {product_titles} SEMI JOIN leaders USING (product_id))"
    return f"""
        WITH leaders AS (
            SELECT product_id, count(*) AS reviews FROM {{fact_reviews}}
            GROUP BY product_id ORDER BY reviews DESC, product_id LIMIT {k:d}
        )
        SELECT row_number() OVER (ORDER BY reviews DESC, product_id) AS rank, product_id, title, reviews
        FROM leaders LEFT JOIN ({_build_latest_titles_sql(top_titles_sql)}) USING (product_id)
    """


def top_products(
    fact: DataFrame, titles: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the `k` most reviewed products with their latest title, if any. Ties go to the smaller product id."""
    return _run_sql(
        _build_top_products_sql(k), fact_reviews=fact, product_titles=titles
    )


SENTIMENT_BY_CATEGORY_VIEW = f"""
    SELECT category, sentiment, count(*) AS reviews,
           round(100D * count(*) / sum(count(*)) OVER (PARTITION BY category), {DECIMAL_PLACES}) AS pct
    FROM {{fact_reviews}} GROUP BY category, sentiment
"""


def sentiment_by_category(fact: DataFrame) -> DataFrame:
    """Return the review count per category and sentiment, with its percentage of the category total."""
    return _run_sql(SENTIMENT_BY_CATEGORY_VIEW, fact_reviews=fact)


RATING_HISTOGRAM_VIEW = _build_share_sql("rating")


def rating_histogram(fact: DataFrame) -> DataFrame:
    """Return the review count and percentage of total for each rating."""
    return _run_sql(RATING_HISTOGRAM_VIEW, fact_reviews=fact)


def reviews_by_year(fact: DataFrame) -> DataFrame:
    """Count reviews per year and category."""
    return fact.groupBy("year", "category").agg(F.count("*").alias("reviews"))


# Quality dashboard

LAYER_COUNTS_VIEW = """
    SELECT 'bronze' AS layer, count(*) AS row_count FROM {reviews_raw}
    UNION ALL SELECT 'silver', count(*) FROM {reviews_clean}
    UNION ALL SELECT 'gold', count(*) FROM {fact_reviews}
"""


def layer_counts(bronze: DataFrame, clean: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the row count of each layer."""
    return _run_sql(
        LAYER_COUNTS_VIEW, reviews_raw=bronze, reviews_clean=clean, fact_reviews=fact
    )


_INVALID_COUNTS_SQL = ", ".join(
    f"'{reason}', sum(copies) FILTER (WHERE reason = '{reason}')"
    for reason in INVALID_REASONS
)

REJECTION_REASONS_VIEW = f"""
    WITH judged AS (
        SELECT {INVALID_REASON_SQL} AS reason, {", ".join(REVIEW_KEY)} FROM {{reviews_raw}}
    ), grouped AS (
        SELECT reason, count(*) AS copies FROM judged GROUP BY reason, {", ".join(REVIEW_KEY)}
    ), counted AS (
        SELECT map({_INVALID_COUNTS_SQL}, 'duplicate', sum(copies - 1) FILTER (WHERE reason IS NULL)) AS totals
        FROM grouped
    )
    SELECT reason, coalesce(total, 0) AS row_count FROM counted LATERAL VIEW explode(totals) AS reason, total
"""


def rejection_reasons(bronze: DataFrame) -> DataFrame:
    """Count rows rejected from the clean table by the first rule they fail, including reasons with a zero count."""
    return _run_sql(REJECTION_REASONS_VIEW, reviews_raw=bronze)


STAGE_HEALTH_VIEW = f"""
    SELECT layer AS stage, row_count AS observed, row_count > 0 AS healthy FROM ({LAYER_COUNTS_VIEW})
    UNION ALL
    SELECT 'checks', count(*), count(*) = 0
    FROM (SELECT status FROM {{silver_check_results}} UNION ALL SELECT status FROM {{gold_check_results}})
    WHERE status = 'fail'
"""


def stage_health(
    bronze: DataFrame,
    clean: DataFrame,
    fact: DataFrame,
    silver_results: DataFrame,
    gold_results: DataFrame,
) -> DataFrame:
    """Report the health of each stage: layers must be non-empty and no check may fail. Warnings are ignored."""
    return _run_sql(
        STAGE_HEALTH_VIEW,
        reviews_raw=bronze,
        reviews_clean=clean,
        fact_reviews=fact,
        silver_check_results=silver_results,
        gold_check_results=gold_results,
    )


CHECK_SUMMARY_VIEW = """
    SELECT coalesce(checked_layer, 'total') AS layer,
           count(*) AS checks,
           count_if(status = 'pass') AS passed,
           count_if(status = 'warn') AS warned,
           count_if(status = 'fail') AS failed
    FROM (
        SELECT 'silver' AS checked_layer, status FROM {silver_check_results}
        UNION ALL SELECT 'gold', status FROM {gold_check_results}
    )
    GROUP BY ROLLUP (checked_layer)
"""


def check_summary(silver_results: DataFrame, gold_results: DataFrame) -> DataFrame:
    """Count checks by status (pass, warn, fail), per layer and in total."""
    return _run_sql(
        CHECK_SUMMARY_VIEW,
        silver_check_results=silver_results,
        gold_check_results=gold_results,
    )


DASHBOARD_VIEWS = {
    "executive": {
        "yearly_trend": YEARLY_TREND_VIEW,
        "category_list": CATEGORY_LIST_VIEW,
        "year_list": YEAR_LIST_VIEW,
        "sentiment_share": SENTIMENT_SHARE_VIEW,
        "verified_share": VERIFIED_SHARE_VIEW,
        "category_ratings": CATEGORY_RATINGS_VIEW,
    },
    "operational": {
        "operational_kpis": OPERATIONAL_KPIS_VIEW,
        "top_products": _build_top_products_sql(TOP_PRODUCTS),
        "sentiment_by_category": SENTIMENT_BY_CATEGORY_VIEW,
        "rating_histogram": RATING_HISTOGRAM_VIEW,
    },
    "quality": {
        "layer_counts": LAYER_COUNTS_VIEW,
        "rejection_reasons": REJECTION_REASONS_VIEW,
        "stage_health": STAGE_HEALTH_VIEW,
        "check_summary": CHECK_SUMMARY_VIEW,
    },
}
