"""Queries for the executive and operational dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession

from starmill.plans import cubes, gold, reports
from starmill.plans.silver import build_clean_reviews
from starmill.queries import layers_sql as sql
from starmill.queries.layers import (
    read_bronze,
    read_clean_reviews,
    read_facts,
    read_valid_reviews,
)
from starmill.sources.inputs import read_input

_EXECUTIVE_FIGURES = f"""
    count(*) AS reviews, {sql.MEAN_RATING} AS avg_rating, {sql.percent(sql.count_if("rating >= 4"))} AS pct_positive,
    {sql.percent(sql.count_if("verified_purchase_flag = 1"))} AS pct_verified
"""
_OPERATIONAL_FIGURES = f"""
    count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products, {sql.MEAN_VOTES} AS avg_helpful_votes,
    list_min([{{'rarity': -(e.value::BIGINT), 'rating': e.key}} FOR e IN map_entries(histogram(rating))]).rating
        AS top_rating
"""
_SELECTION = "grouping(category) = 1 AS all_categories, category, year, sentiment"
_ALL_SELECTIONS = "GROUP BY CUBE (category, year, sentiment) HAVING count(*) > 0"


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the executive KPIs: review count, mean rating, percent positive and percent verified."""
    return reports.executive_kpis(read_facts(spark, data_dir))


EXECUTIVE_KPIS_SQL = f"SELECT {_EXECUTIVE_FIGURES} FROM {sql.FACT}"


def executive_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the executive KPIs for every combination of the category, year and sentiment filters."""
    return cubes.executive_kpi_cube(read_facts(spark, data_dir))


EXECUTIVE_KPI_CUBE_SQL = (
    f"SELECT {_SELECTION}, {_EXECUTIVE_FIGURES} FROM {sql.FACT} {_ALL_SELECTIONS}"
)


def yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by year, category and sentiment."""
    return reports.yearly_trend(read_facts(spark, data_dir))


YEARLY_TREND_SQL = f"SELECT year, category, sentiment, count(*) AS reviews FROM {sql.FACT} GROUP BY ALL"


def category_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for the dashboard's category filter."""
    return reports.category_list(gold.dim_category(read_clean_reviews(spark, data_dir)))


CATEGORY_LIST_SQL = (
    f"SELECT DISTINCT category FROM {sql.CLEAN} WHERE category IS NOT NULL"
)


def year_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for the dashboard's year filter."""
    return reports.year_list(gold.dim_date(read_valid_reviews(spark, data_dir)))


YEAR_LIST_SQL = f"SELECT DISTINCT year FROM {sql.FACT}"


def sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of positive, neutral and negative reviews."""
    return reports.sentiment_share(read_facts(spark, data_dir))


SENTIMENT_SHARE_SQL = f"""
    SELECT sentiment, count(*) AS reviews, {sql.percent("count(*)", "sum(count(*)) OVER ()")} AS pct
    FROM {sql.FACT} GROUP BY sentiment
"""


def verified_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of reviews that come from verified purchases."""
    return reports.verified_share(read_facts(spark, data_dir))


VERIFIED_SHARE_SQL = f"""
    SELECT *, {sql.percent("verified", "reviews")} AS pct_verified
    FROM (SELECT count(*) AS reviews, {sql.count_if("verified_purchase_flag = 1")} AS verified FROM {sql.FACT})
"""


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and review count per category for the gauge charts."""
    return reports.category_ratings(
        gold.dim_category(read_clean_reviews(spark, data_dir))
    )


CATEGORY_RATINGS_SQL = (
    f"SELECT category, avg_rating, reviews FROM {sql.dim_category(sql.CLEAN)}"
)


def slice_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a sample dashboard filter to the fact table: negative and neutral Electronics reviews, 2021 to 2023."""
    fact_df = gold.fact_reviews(build_clean_reviews(read_bronze(spark, data_dir)))
    return reports.filter_reviews(
        fact_df, ["negative", "neutral"], [2021, 2022, 2023], ["Electronics"]
    )


SLICE_REVIEWS_SQL = f"""
    SELECT * FROM {sql.FACT} WHERE sentiment <> 'positive' AND year BETWEEN 2021 AND 2023 AND category = 'Electronics'
"""


def operational_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distinct user and product counts, mean helpful votes and the most frequent rating."""
    return reports.operational_kpis(read_facts(spark, data_dir))


OPERATIONAL_KPIS_SQL = f"SELECT {_OPERATIONAL_FIGURES} FROM {sql.FACT}"


def operational_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the operational KPIs for every combination of the three filters. Distinct counts are non-additive."""
    return cubes.operational_kpi_cube(read_facts(spark, data_dir))


OPERATIONAL_KPI_CUBE_SQL = (
    f"SELECT {_SELECTION}, {_OPERATIONAL_FIGURES} FROM {sql.FACT} {_ALL_SELECTIONS}"
)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed products with their titles."""
    return reports.top_products(
        read_facts(spark, data_dir), read_input(spark, data_dir, "product_titles")
    )


TOP_PRODUCTS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY reviews DESC, product_id))::INT AS rank, product_id, title, reviews
    FROM (SELECT product_id, count(*) AS reviews FROM {sql.FACT} GROUP BY ALL) LEFT JOIN {sql.TITLES} USING (product_id)
    QUALIFY rank <= 10
"""


def top_products_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed products per category, year and sentiment."""
    return cubes.top_products_by_slice(read_facts(spark, data_dir))


TOP_PRODUCTS_BY_SLICE_SQL = f"""
    SELECT category, year, sentiment,
           (row_number() OVER (PARTITION BY category, year, sentiment ORDER BY reviews DESC, product_id))::INT AS rank,
           product_id, reviews
    FROM (SELECT category, year, sentiment, product_id, count(*) AS reviews FROM {sql.FACT} GROUP BY ALL)
    QUALIFY rank <= 10
"""


def sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment distribution within each category."""
    return reports.sentiment_by_category(read_facts(spark, data_dir))


SENTIMENT_BY_CATEGORY_SQL = f"""
    SELECT *, {sql.percent("reviews", "sum(reviews) OVER (PARTITION BY category)")} AS pct
    FROM (SELECT category, sentiment, count(*) AS reviews FROM {sql.FACT} GROUP BY ALL)
"""


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of star ratings."""
    return reports.rating_histogram(read_facts(spark, data_dir))


RATING_HISTOGRAM_SQL = f"""
    SELECT rating, count(*) AS reviews, {sql.percent("count(*)", "sum(count(*)) OVER ()")} AS pct
    FROM {sql.FACT} GROUP BY rating
"""


def reviews_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by year and category."""
    return reports.reviews_by_year(read_facts(spark, data_dir))


REVIEWS_BY_YEAR_SQL = (
    f"SELECT year, category, count(*) AS reviews FROM {sql.FACT} GROUP BY ALL"
)
