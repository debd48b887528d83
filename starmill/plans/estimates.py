"""Approximate aggregates using fixed-size sketches, where exact results would shuffle every user or product id."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.times import month_index, utc_month
from starmill.operators.frames import union_all
from starmill.plans.cubes import all_categories
from starmill.plans.trends import TRAILING_MONTHS

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
QUANTILES = (0.5, 0.9, 0.99, 0.999)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Partial sketches are first merged in this many groups, so no single task has to merge all of them.
NUM_MERGE_GROUPS = 256


def estimate_distinct_counts(fact: DataFrame) -> DataFrame:
    """Estimate distinct users and products per category and year, merging the sketches for all subtotals."""
    sketches = _build_hll_sketches(
        fact, ["category", "year"], {"users": "user_id", "products": "product_id"}
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("users", "products")
    )
    cube = sketches.cube("category", "year").agg(all_categories(), *estimates)
    return cube.select("all_categories", "category", "year", "users", "products")


def monthly_user_sketches(fact: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of user ids per month. Duplicate reviews do not affect the result."""
    return _build_hll_sketches(
        fact.withColumn("month_start", utc_month("event_datetime")),
        ["month_start"],
        {"users": "user_id"},
    )


def estimate_trailing_users(sketches: DataFrame) -> DataFrame:
    """Estimate monthly, trailing-year and cumulative distinct users from `monthly_user_sketches` output."""
    # The unpartitioned window is safe: it has one row per calendar month, regardless of review volume.
    month_window = Window.orderBy("month")
    trailing = F.hll_union_agg("users").over(
        month_window.rangeBetween(1 - TRAILING_MONTHS, 0)
    )
    cumulative = F.hll_union_agg("users").over(
        month_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    return sketches.withColumn("month", month_index("month_start")).select(
        "month_start",
        F.hll_sketch_estimate("users").alias("month_users"),
        F.hll_sketch_estimate(trailing).alias("trailing_users"),
        F.hll_sketch_estimate(cumulative).alias("total_users"),
    )


def estimate_activity_quantiles(
    clean: DataFrame, quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Estimate quantiles of reviews per user, reviews per product and helpful votes, each with its exact count `n`.

    Scans `clean` three times, so pass a materialized table.
    """
    measures = {
        "reviews_per_user": clean.groupBy("user_id").agg(F.count("*").alias("value")),
        "reviews_per_product": clean.groupBy("product_id").agg(
            F.count("*").alias("value")
        ),
        "helpful_vote": clean.select(
            F.col("helpful_vote").cast("bigint").alias("value")
        ),
    }
    approx_quantiles = F.percentile_approx(
        "value", list(quantiles), QUANTILE_ACCURACY
    ).alias("value")
    summaries = union_all(
        df.agg(
            F.lit(name).alias("measure"), F.count("value").alias("n"), approx_quantiles
        )
        for name, df in measures.items()
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(quantiles)).alias("quantile"), "value"))
    return summaries.select("measure", "n", pairs).select(
        "measure", "quantile", "n", "value"
    )


def find_heavy_hitters(
    df: DataFrame, keys: Mapping[str, str], min_fraction: float = 0.005
) -> DataFrame:
    """Find non-null values that occur in more than `min_fraction` of the rows. `keys` maps key kinds to columns.

    Uses a single scan and shuffles only sketches. Returns every value above the threshold and none below half of it.
    The error in each count is less than a quarter of the threshold.
    """
    # The error of a frequent-items sketch is at most 3.5 / max_items_tracked of the row count.
    max_items_tracked = round(16 / min_fraction)
    k = round(2 / min_fraction)
    partial_sketches = df.groupBy(_merge_group()).agg(
        F.count("*").alias("n"),
        *(
            F.expr(f"approx_top_k_accumulate(`{column}`, {max_items_tracked})").alias(
                kind
            )
            for kind, column in keys.items()
        ),
    )
    top_k_structs = (
        F.struct(
            F.lit(kind).alias("key_kind"),
            F.expr(
                f"approx_top_k_estimate(approx_top_k_combine(`{kind}`, {max_items_tracked}), {k})"
            ).alias("top"),
        )
        for kind in keys
    )
    # Group by a constant: a global aggregate would also run the combine on empty partitions, where it fails.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("n").alias("n"), F.array(*top_k_structs).alias("kinds")
    )
    item_counts = merged.select("n", F.inline("kinds")).select(
        "n", "key_kind", F.inline("top")
    )
    heavy_hitters = item_counts.filter(
        F.col("item").isNotNull() & (F.col("count") > F.col("n") * min_fraction * 0.75)
    )
    return heavy_hitters.selectExpr(
        "key_kind", "item AS key_value", "count AS estimated_rows"
    )


def _build_hll_sketches(
    df: DataFrame, group_columns: Sequence[str], id_columns: Mapping[str, str]
) -> DataFrame:
    """Build a HyperLogLog sketch of each id column per group. `id_columns` maps output names to input columns."""
    # Hash the ids first because the sketch ignores empty strings, which are valid ids.
    sketches = (
        F.hll_sketch_agg(F.xxhash64(column), HLL_LG_CONFIG_K).alias(name)
        for name, column in id_columns.items()
    )
    partial_sketches = df.groupBy(*group_columns, _merge_group()).agg(*sketches)
    return partial_sketches.groupBy(*group_columns).agg(
        *(F.hll_union_agg(name).alias(name) for name in id_columns)
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % NUM_MERGE_GROUPS).alias("merge_group")
