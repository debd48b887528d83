"""Review trends over time. Facts are pre-aggregated by day or month, so window sizes are bounded by the date range."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.measures import percentage, rounded_ratio
from starmill.functions.times import month_index, utc_date, utc_month

TRAILING_MONTHS = 12


def calendar_activity(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Compare weekend and weekday activity per quarter. Only days with reviews count towards `reviews_per_day`."""
    daily = fact.groupBy("date_key").agg(
        F.count("*").alias("n"), F.sum("rating").alias("rating_sum")
    )
    return (
        daily.join(dates, "date_key")
        .groupBy("year", "quarter", "is_weekend")
        .agg(
            F.sum("n").alias("reviews"),
            F.count("*").alias("active_days"),
            rounded_ratio(F.sum("n"), F.count("*")).alias("reviews_per_day"),
            rounded_ratio(F.sum("rating_sum"), F.sum("n")).alias("avg_rating"),
        )
    )


def product_rating_history(fact: DataFrame) -> DataFrame:
    """Return review counts and monthly, cumulative and trailing-year mean ratings per product and active month."""
    monthly = fact.groupBy(
        "product_id", utc_month("event_datetime").alias("month_start")
    ).agg(F.count("*").alias("reviews"), F.sum("rating").alias("rating_sum"))
    product_window = Window.partitionBy("product_id").orderBy("month")
    cumulative = product_window.rangeBetween(Window.unboundedPreceding, 0)
    trailing = product_window.rangeBetween(1 - TRAILING_MONTHS, 0)
    return monthly.withColumn("month", month_index("month_start")).select(
        "product_id",
        "month_start",
        "reviews",
        (F.col("rating_sum") / F.col("reviews")).alias("avg_rating"),
        F.sum("reviews").over(cumulative).alias("total_reviews"),
        (
            F.sum("rating_sum").over(cumulative) / F.sum("reviews").over(cumulative)
        ).alias("total_avg_rating"),
        (F.sum("rating_sum").over(trailing) / F.sum("reviews").over(trailing)).alias(
            "trailing_avg_rating"
        ),
    )


def review_bursts(
    fact: DataFrame, min_reviews: int = 8, factor: int = 5, lookback_days: int = 28
) -> DataFrame:
    """Find days when a product's review count is at least `min_reviews` and over `factor` times its recent daily mean."""
    daily = fact.groupBy("product_id", utc_date("event_datetime").alias("date")).agg(
        F.count("*").alias("reviews"),
        F.count_distinct("user_id").alias("users"),
        F.avg("rating").alias("avg_rating"),
    )
    lookback_window = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    with_baseline = daily.withColumn(
        "prior_reviews", F.coalesce(F.sum("reviews").over(lookback_window), F.lit(0))
    )
    is_burst = (F.col("reviews") >= min_reviews) & (
        F.col("reviews") * lookback_days > F.col("prior_reviews") * factor
    )
    return with_baseline.filter(is_burst).select(
        "product_id", "date", "reviews", "prior_reviews", "users", "avg_rating"
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute yearly active users and retention per cohort, where a user's cohort is the year of their first review."""
    user_years = fact.select("user_id", "year").distinct()
    cohorts = user_years.withColumn(
        "cohort_year", F.min("year").over(Window.partitionBy("user_id"))
    )
    active_counts = cohorts.groupBy("cohort_year", "year").agg(
        F.count("*").alias("active_users")
    )
    # Every user is active in their first year, so the maximum active count is the cohort size.
    with_cohort_size = active_counts.withColumn(
        "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_year"))
    )
    pct_active = percentage(F.col("active_users"), "cohort_users").alias("pct_active")
    return with_cohort_size.select(
        "cohort_year", "year", "cohort_users", "active_users", pct_active
    )
