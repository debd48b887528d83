"""Approximate queries with stated error bounds, fast enough for interactive use."""

from pyspark.sql import DataFrame, SparkSession

from starmill.plans import estimates
from starmill.plans.gold import filter_timestamped_reviews
from starmill.queries.layers import (
    read_bronze,
    read_clean_reviews,
    read_facts,
    read_valid_reviews,
)
from starmill.sources.scratch import checkpoint_to_parquet
from starmill.tables import MONTHLY_USER_SKETCHES
from starmill.warehouse import Warehouse


def approx_audience_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and products per category and year, including all subtotals, to within 5%."""
    return estimates.estimate_distinct_counts(read_facts(spark, data_dir))


def approx_trailing_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly user sketches, then estimate monthly, trailing-year and all-time distinct users from them alone."""
    sketches = estimates.monthly_user_sketches(
        filter_timestamped_reviews(read_valid_reviews(spark, data_dir))
    )
    return estimates.estimate_trailing_users(
        Warehouse.scratch(spark).table(MONTHLY_USER_SKETCHES).replace(sketches)
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of reviews per user, reviews per product and helpful votes."""
    clean = checkpoint_to_parquet(
        read_clean_reviews(spark, data_dir).select(
            "user_id", "product_id", "helpful_vote"
        )
    )
    return estimates.estimate_activity_quantiles(clean)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products and users with over 0.5% of the raw records, which can indicate data skew or automated reviews."""
    return estimates.find_heavy_hitters(
        read_bronze(spark, data_dir), {"product": "product_id", "user": "user_id"}
    )
