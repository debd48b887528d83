"""Incremental refreshes. Each query builds its table from historical records, then applies later ones as a batch."""

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.jobs import incremental
from starmill.jobs.layers import rebuild_clean, rebuild_enriched, rebuild_star
from starmill.queries import layers_sql as sql
from starmill.queries.layers import RUN_TIME, read_bronze
from starmill.sources.table import TableSpec, ViewSpec
from starmill.tables import (
    DIM_PRODUCT,
    DIM_USER,
    FACT_REVIEWS,
    REVIEWS_CLEAN,
    REVIEWS_ENRICHED,
)
from starmill.warehouse import Warehouse

# Records that landed before this cutoff are historical; the rest form the incremental batch.
BATCH_START = datetime(2024, 3, 22, tzinfo=UTC)

_HISTORY = f"(SELECT * FROM {sql.BRONZE} WHERE landed_at < TIMESTAMPTZ '{BATCH_START}')"


def _build_change_type_sql(
    before_sql: str,
    after_sql: str,
    spec: TableSpec | ViewSpec,
    restatable_columns: tuple[str, ...] = (),
) -> str:
    def build_match_condition(columns) -> str:
        return " AND ".join(
            f'a."{column}" IS NOT DISTINCT FROM b."{column}"' for column in columns
        )

    return f"""
        SELECT a.*, CASE WHEN b.{spec.key[0]} IS NULL THEN 'inserted'
                         WHEN {build_match_condition(spec.columns)} THEN 'unchanged'
                         WHEN {build_match_condition(column for column in spec.columns if column not in restatable_columns)} THEN 'restated'
                         ELSE 'updated' END AS change
        FROM {after_sql} AS a LEFT JOIN {before_sql} AS b ON {build_match_condition(spec.key)}
    """


def silver_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch into the clean table and return all rows, labelled inserted, updated or unchanged."""
    warehouse, (history, batch) = Warehouse.scratch(spark), _split_history_and_batch(
        spark, data_dir
    )
    rebuild_clean(warehouse, history)
    incremental.merge_clean(warehouse, batch)
    return warehouse.table(REVIEWS_CLEAN).read(with_change=True)


SILVER_INCREMENTAL_MERGE_SQL = _build_change_type_sql(
    sql.clean(_HISTORY), sql.CLEAN, REVIEWS_CLEAN
)


def enriched_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch into the enriched table; return all rows, labelled inserted, updated, restated or unchanged."""
    warehouse, (history, batch) = Warehouse.scratch(spark), _split_history_and_batch(
        spark, data_dir
    )
    rebuild_enriched(warehouse, history, RUN_TIME)
    incremental.upsert_enriched(warehouse, batch, RUN_TIME)
    return incremental.read_enriched_with_change(warehouse)


ENRICHED_INCREMENTAL_UPSERT_SQL = _build_change_type_sql(
    sql.enriched(_HISTORY),
    sql.ENRICHED,
    REVIEWS_ENRICHED,
    ("avg_product_rating", "total_reviews_product"),
)


def dim_product_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the products in the batch and return the product dimension with each row's change type."""
    return _run_dimension_refresh(
        spark, data_dir, DIM_PRODUCT, incremental.refresh_dim_product
    )


DIM_PRODUCT_INCREMENTAL_SQL = _build_change_type_sql(
    sql.dim_product(sql.clean(_HISTORY)), sql.dim_product(sql.CLEAN), DIM_PRODUCT
)


def dim_user_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the users in the batch and return the user dimension with each row's change type."""
    return _run_dimension_refresh(
        spark, data_dir, DIM_USER, incremental.refresh_dim_user
    )


DIM_USER_INCREMENTAL_SQL = _build_change_type_sql(
    sql.dim_user(sql.clean(_HISTORY)), sql.dim_user(sql.CLEAN), DIM_USER
)


def fact_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving and corrected reviews into the fact table; report restatements per category and year."""
    return incremental.backfill_facts(
        *_create_warehouse_with_stale_gold(spark, data_dir, FACT_REVIEWS)
    )


FACT_LATE_BACKFILL_SQL = f"""
    WITH earlier AS {sql.fact(sql.clean(_HISTORY))}, later AS {sql.FACT}
    SELECT category, year, {sql.count_if("side = 'before'")} AS rows_before,
           {sql.count_if("side = 'after'")} AS rows_after, {sql.count_if("side = 'added'")} AS rows_added,
           {sql.count_if("side = 'removed'")} AS rows_removed, bool_or(side IN ('added', 'removed')) AS restated
    FROM (
        SELECT 'before' AS side, * FROM earlier
        UNION ALL SELECT 'after', * FROM later
        UNION ALL SELECT 'added', * FROM (FROM later EXCEPT ALL FROM earlier)
        UNION ALL SELECT 'removed', * FROM (FROM earlier EXCEPT ALL FROM later)
    )
    GROUP BY category, year
"""


def _split_history_and_batch(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    bronze = read_bronze(spark, data_dir)
    is_history = F.col("landed_at") < F.lit(BATCH_START)
    return bronze.filter(is_history), bronze.filter(~is_history)


def _create_warehouse_with_stale_gold(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> tuple[Warehouse, DataFrame]:
    """Return `(warehouse, batch)`, with the batch merged into Silver but not yet applied to the Gold table `spec`."""
    warehouse, (history, batch) = Warehouse.scratch(spark), _split_history_and_batch(
        spark, data_dir
    )
    build_gold = partial(
        rebuild_star, warehouse, [spec], rebuild_clean(warehouse, history)
    )
    run_concurrently(
        spark, build_gold, partial(incremental.merge_clean, warehouse, batch)
    )
    return warehouse, batch


def _run_dimension_refresh(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    refresh: Callable[[Warehouse, DataFrame], DataFrame],
) -> DataFrame:
    warehouse, batch = _create_warehouse_with_stale_gold(spark, data_dir, spec)
    refresh(warehouse, batch)
    return warehouse.table(spec).read(with_change=True)
