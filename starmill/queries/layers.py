"""Shared source layers for queries, derived from the inputs in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.jobs.layers import rebuild_clean
from starmill.operators.joins import broadcast_if_small
from starmill.plans.bronze import to_bronze
from starmill.plans.gold import fact_reviews
from starmill.plans.silver import build_clean_reviews, get_valid_reviews
from starmill.sources.inputs import read_input
from starmill.sources.scratch import checkpoint_to_parquet
from starmill.warehouse import Warehouse

# Queries run as of this fixed time so that their results are reproducible.
RUN_TIME = datetime(2024, 4, 2, tzinfo=UTC)
# When a query loads the backlog in two deliveries, files that first landed at or after this time form the second.
SECOND_DELIVERY_TIME = datetime(2024, 3, 31, tzinfo=UTC)


def read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Split the backlog lines into two deliveries by each file's earliest landing time."""
    lines = read_input(spark, data_dir, "landing_lines")
    first_delivery_files = checkpoint_to_parquet(
        lines.filter(F.col("landed_at") < F.lit(SECOND_DELIVERY_TIME))
        .select("file_name")
        .distinct()
    )
    first_delivery_files = broadcast_if_small(first_delivery_files)
    return lines.join(first_delivery_files, "file_name", "left_semi"), lines.join(
        first_delivery_files, "file_name", "left_anti"
    )


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed reviews as Bronze rows."""
    return to_bronze(read_input(spark, data_dir, "landed_reviews"))


def read_valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid reviews without deduplicating, for queries whose results are unaffected by duplicates."""
    return get_valid_reviews(read_bronze(spark, data_dir))


def read_clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean reviews using a plan that supports column pruning."""
    return build_clean_reviews(read_bronze(spark, data_dir), prunable=True)


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows derived from `read_clean_reviews`."""
    return fact_reviews(read_clean_reviews(spark, data_dir))


def create_warehouse_with_clean_reviews(
    spark: SparkSession, data_dir: str, *, with_catalog: bool = False
) -> Warehouse:
    """Create a scratch warehouse and populate its clean Silver table."""
    warehouse = Warehouse.scratch(spark, with_catalog=with_catalog)
    rebuild_clean(warehouse, read_bronze(spark, data_dir))
    return warehouse
