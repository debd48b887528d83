"""Monthly review volume forecast per category, based on last year's total, damped growth and seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.measures import total
from starmill.operators.cleaning import drop_nulls

# Yearly decay factor that gives older years less weight in the seasonal profile.
SEASONAL_DECAY = 0.7
# Carry forward half of last year's growth, capped at MAX_GROWTH in either direction.
GROWTH_DAMPING, MAX_GROWTH = 0.5, 0.1


def forecast_volume(fact_df: DataFrame, year: int) -> DataFrame:
    """Return each month's actual `reviews` and its `forecast` from prior years, per category seen before `year`."""
    monthly = (
        drop_nulls(fact_df, ["category"])
        .filter(F.col("year") <= year)
        .groupBy("category", "year", "month")
        .count()
    )
    years_ago = year - F.col("year")
    count = F.col("count")
    # Explode each count across all twelve target months so that months without reviews still get a row.
    exploded = monthly.withColumn("target", F.explode(F.sequence(F.lit(1), F.lit(12))))
    same_month = F.col("month") == F.col("target")
    month_stats = exploded.groupBy("category", "target").agg(
        total(F.when(same_month & (years_ago == 0), count)).alias("reviews"),
        total(
            F.when(
                same_month & (years_ago > 0), count * F.pow(SEASONAL_DECAY, years_ago)
            )
        ).alias("season"),
        total(F.when(years_ago == 1, count)).alias("last_year"),
        total(F.when(years_ago == 2, count)).alias("year_before"),
        F.max(years_ago).alias("years_known"),
    )
    growth = (
        F.coalesce(F.try_divide("last_year", "year_before") - 1, F.lit(0.0))
        * GROWTH_DAMPING
    )
    level = F.col("last_year") * (
        1 + F.greatest(F.lit(-MAX_GROWTH), F.least(F.lit(MAX_GROWTH), growth))
    )
    seasonal_share = F.try_divide(
        "season", F.sum("season").over(Window.partitionBy("category"))
    )
    return month_stats.filter("years_known > 0").select(
        "category",
        F.make_date(F.lit(year), "target", F.lit(1)).alias("month_start"),
        "reviews",
        F.coalesce(level * seasonal_share, F.lit(0.0)).alias("forecast"),
    )
