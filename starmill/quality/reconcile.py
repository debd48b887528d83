"""Reconciliation reports between related tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.measures import rounded_mean, total
from starmill.operators.frames import union_all
from starmill.operators.joins import join_null_safe, find_orphans
from starmill.quality.profiles import count_by
from starmill.tables import DIMENSIONS, FACT_REVIEWS


def build_load_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a one-row summary of a Bronze load: files that added rows, rows added and the new row count."""
    file_counts = [
        count_by(before, "file_name", name="rows_before"),
        count_by(after, "file_name", name="rows_after"),
    ]
    per_file = (
        union_all(file_counts)
        .groupBy("file_name")
        .agg(
            (total("rows_after") - total("rows_before")).alias("added"),
            total("rows_after").alias("rows"),
        )
    )
    return per_file.agg(
        F.count_if(F.col("added") > 0).alias("files_loaded"),
        total("added").alias("rows_added"),
        total("rows").alias("rows_total"),
    )


def reconcile_silver_tables(clean: DataFrame, enriched: DataFrame) -> DataFrame:
    """Compare review counts and mean ratings between the Silver tables for each product in the clean table."""

    def aggregate_by_product(reviews: DataFrame, prefix: str) -> DataFrame:
        return reviews.groupBy("product_id").agg(
            F.count("*").alias(f"{prefix}_reviews"),
            rounded_mean("rating").alias(f"{prefix}_avg_rating"),
        )

    joined = aggregate_by_product(clean, "clean").join(
        aggregate_by_product(enriched, "enriched"), "product_id", "left"
    )
    return joined.fillna({"enriched_reviews": 0}).selectExpr(
        "product_id",
        "clean_reviews",
        "enriched_reviews",
        "clean_reviews - enriched_reviews AS review_gap",
        "clean_avg_rating",
        "enriched_avg_rating",
    )


def find_orphan_products(clean: DataFrame, titles: DataFrame) -> DataFrame:
    """Return reviewed products missing from the title lookup, with their review and distinct user counts."""
    product_counts = clean.groupBy("product_id").agg(
        F.count("*").alias("reviews"), F.count_distinct("user_id").alias("users")
    )
    return find_orphans(product_counts, "product_id", titles, "product_id")


def find_category_conflicts(products: DataFrame) -> DataFrame:
    """Return products with multiple rows in `dim_product`, which fan out a join on `product_id` alone.

    `main_category` is the category with the most reviews, with ties going to the one that sorts last.
    `stray_reviews` counts the reviews in all other categories.
    """
    category_stats = products.groupBy("product_id").agg(
        F.count("*").alias("categories"),
        F.max(F.struct("reviews", "category"))["category"].alias("main_category"),
        F.sum("reviews").alias("reviews"),
        (F.sum("reviews") - F.max("reviews")).alias("stray_reviews"),
    )
    return category_stats.filter("categories > 1")


def reconcile_star_schema(star_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each star schema table's row count and, where applicable, its review total and unmatched fact count."""
    fact = star_tables[FACT_REVIEWS.name]
    summaries = [
        fact.agg(
            F.lit(FACT_REVIEWS.name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
    ]
    for spec in DIMENSIONS:
        dimension = star_tables[spec.name]
        table_name_col = F.lit(spec.name).alias("table_name")
        review_aggs = (
            [total("reviews").alias("reviews")] if "reviews" in spec.columns else []
        )
        summaries.append(
            dimension.agg(table_name_col, F.count("*").alias("row_count"), *review_aggs)
        )
        unmatched = join_null_safe(
            fact.groupBy(*spec.key).count(), dimension, spec.key, "left_anti"
        )
        summaries.append(
            unmatched.agg(table_name_col, total("count").alias("unmatched_facts"))
        )
    measures = ("row_count", "reviews", "unmatched_facts")
    return (
        union_all(summaries)
        .groupBy("table_name")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )


def summarize_tables(
    tables: Mapping[tuple[str, str], DataFrame], check_results: DataFrame
) -> DataFrame:
    """Count rows, checks run, checks not passed and failures for each table, keyed by `(layer, name)`."""
    row_counts = union_all(
        df.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for (layer, name), df in tables.items()
    )
    return (
        row_counts.join(check_results, "table_name", "left")
        .groupBy("layer", "table_name", "row_count")
        .agg(
            F.count("status").alias("checks_run"),
            F.count_if(F.col("status") != "pass").alias("checks_failed"),
            total("failures").alias("failures"),
        )
    )
