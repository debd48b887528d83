"""End-to-end pipeline runs that build a complete warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.jobs.gate import HOLD_REASONS, publish_checked_star
from starmill.jobs.layers import rebuild_star
from starmill.jobs.run import run_stages, summary
from starmill.jobs.views import publish_selections, view_row_counts
from starmill.operators.frames import union_all
from starmill.plans.silver import build_clean_reviews
from starmill.queries import layers_sql as sql
from starmill.queries import quality, reports
from starmill.queries.checks_sql import CHECK_RESULTS_SQL
from starmill.queries.layers import (
    RUN_TIME,
    read_bronze,
    read_deliveries,
    create_warehouse_with_clean_reviews,
)
from starmill.schemas import REVIEW_SCHEMA
from starmill.sources.inputs import read_input, stream_input
from starmill.sources.landing import restore_files
from starmill.tables import (
    DASHBOARD_FIGURES,
    FACT_REVIEWS,
    GOLD_CHECK_RESULTS,
    HELD_REVIEWS,
    PRODUCT_TITLES,
    REVIEWS_CLEAN,
    REVIEWS_ENRICHED,
    REVIEWS_RAW,
    STAR,
)
from starmill.warehouse import Warehouse


def warehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the topic and landed files through Gold and the checks; return row and check counts per table."""
    warehouse = Warehouse.scratch(spark, with_catalog=True)
    restore_files(read_input(spark, data_dir, "landing_lines"), warehouse.file_landing)
    messages_df = stream_input(spark, data_dir, "topic_messages")
    run_stages(
        warehouse,
        ["land", "bronze", "silver", "gold", "checks"],
        messages=messages_df,
        now=RUN_TIME,
    )
    return summary(warehouse)


_ALL_LANDED = f"""(
    SELECT * FROM {sql.parsed_lines(REVIEW_SCHEMA)}
    UNION ALL SELECT {sql.json_fields(REVIEW_SCHEMA)}, '' FROM {sql.MESSAGES} WHERE object IS NOT NULL
)"""
_TABLE_SIZES = " UNION ALL ".join(
    f"SELECT '{spec.layer}' AS layer, '{spec.name}' AS table_name, count(*) AS row_count FROM {spec.name}"
    for spec in (REVIEWS_RAW, REVIEWS_CLEAN, REVIEWS_ENRICHED, *STAR)
)

WAREHOUSE_END_TO_END_SQL = f"""
    {sql.warehouse(sql.bronze(_ALL_LANDED))}
    SELECT sizes.layer, table_name, row_count, count(status) AS checks_run,
           {sql.count_if("status <> 'pass'")} AS checks_failed, coalesce(sum(failures), 0)::BIGINT AS failures
    FROM ({_TABLE_SIZES}) AS sizes LEFT JOIN {CHECK_RESULTS_SQL} USING (table_name) GROUP BY ALL
"""


def warehouse_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an initial batch, then incrementally load the rest and the topic; return row and check counts per table."""
    warehouse, (initial_df, incremental_df) = Warehouse.scratch(spark), read_deliveries(
        spark, data_dir
    )
    restore_files(initial_df, warehouse.file_landing)
    run_stages(warehouse, ["bronze", "silver", "gold"], now=RUN_TIME)
    restore_files(incremental_df, warehouse.file_landing)
    run_stages(
        warehouse,
        messages=stream_input(spark, data_dir, "topic_messages"),
        incrementally=True,
        now=RUN_TIME,
    )
    return summary(warehouse)


WAREHOUSE_INCREMENTAL_RUN_SQL = WAREHOUSE_END_TO_END_SQL


def report_views_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the landed reviews, publish the 14 dashboard views and return their row counts."""
    warehouse = Warehouse.scratch(spark, with_catalog=True)
    run_concurrently(
        spark,
        lambda: warehouse.table(REVIEWS_RAW).append(read_bronze(spark, data_dir)),
        lambda: warehouse.table(PRODUCT_TITLES).replace(
            read_input(spark, data_dir, "product_titles")
        ),
    )
    run_stages(warehouse, ["silver", "gold", "checks", "views"], now=RUN_TIME)
    return view_row_counts(warehouse)


_VIEWS = (
    ("yearly_trend", "executive", reports.YEARLY_TREND_SQL),
    ("category_list", "executive", reports.CATEGORY_LIST_SQL),
    ("year_list", "executive", reports.YEAR_LIST_SQL),
    ("sentiment_share", "executive", reports.SENTIMENT_SHARE_SQL),
    ("verified_share", "executive", reports.VERIFIED_SHARE_SQL),
    ("category_ratings", "executive", reports.CATEGORY_RATINGS_SQL),
    ("operational_kpis", "operational", reports.OPERATIONAL_KPIS_SQL),
    ("top_products", "operational", reports.TOP_PRODUCTS_SQL),
    ("sentiment_by_category", "operational", reports.SENTIMENT_BY_CATEGORY_SQL),
    ("rating_histogram", "operational", reports.RATING_HISTOGRAM_SQL),
    ("layer_counts", "quality", quality.LAYER_COUNTS_SQL),
    ("rejection_reasons", "quality", quality.REJECTION_REASONS_SQL),
    ("stage_health", "quality", quality.STAGE_HEALTH_SQL),
    ("check_summary", "quality", quality.CHECK_SUMMARY_SQL),
)

REPORT_VIEWS_PUBLISH_SQL = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, '{dashboard}' AS dashboard, count(*) AS row_count FROM ({query})"
    for view, dashboard, query in _VIEWS
)


def dashboard_filters_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the dashboard metrics for every filter combination and read them back through the catalog."""
    warehouse = Warehouse.scratch(spark, with_catalog=True)
    run_concurrently(
        spark,
        lambda: rebuild_star(
            warehouse, [FACT_REVIEWS], build_clean_reviews(read_bronze(spark, data_dir))
        ),
        lambda: warehouse.table(PRODUCT_TITLES).replace(
            read_input(spark, data_dir, "product_titles")
        ),
    )
    publish_selections(warehouse)
    return spark.sql(
        f"SELECT * FROM {warehouse.catalog.name(DASHBOARD_FIGURES.layer, DASHBOARD_FIGURES.name)}"
    )


def _build_items_sql(report: str, cube_sql: str, metrics: str) -> str:
    casts = ", ".join(f"{name}::DOUBLE AS {name}" for name in metrics.split(", "))
    return f"""
        SELECT all_categories, category, year, sentiment, '{report}' AS report, item, value,
               NULL::INT AS rank, NULL::VARCHAR AS title
        FROM (SELECT * REPLACE ({casts}) FROM ({cube_sql})) UNPIVOT INCLUDE NULLS (value FOR item IN ({metrics}))
    """


def _build_counts_sql(report: str, group_column: str) -> str:
    return f"""(
        SELECT grouping(category) = 1 AS all_categories, category, year, sentiment, '{report}' AS report,
               {group_column}::VARCHAR AS item, count(*)::DOUBLE AS value
        FROM {sql.FACT} GROUP BY {group_column}, CUBE (category, year, sentiment)
    )"""


DASHBOARD_FILTERS_PUBLISH_SQL = f"""
    {_build_items_sql("executive_kpis", reports.EXECUTIVE_KPI_CUBE_SQL, "reviews, avg_rating, pct_positive, pct_verified")}
    UNION ALL
    {_build_items_sql("operational_kpis", reports.OPERATIONAL_KPI_CUBE_SQL, "users, products, avg_helpful_votes, top_rating")}
    UNION ALL
    SELECT *, NULL, NULL FROM {_build_counts_sql("rating_histogram", "rating")}
    UNION ALL
    SELECT counted.*,
           (row_number() OVER (PARTITION BY all_categories, category, year, sentiment ORDER BY value DESC, item))::INT
               AS rank,
           title
    FROM {_build_counts_sql("top_products", "product_id")} AS counted LEFT JOIN {sql.TITLES} ON item = product_id
    QUALIFY rank <= 10
"""


def gold_gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine reviews that fail a Gold check and publish the rest; count rows per table and quarantine reason."""
    warehouse = create_warehouse_with_clean_reviews(spark, data_dir, with_catalog=True)
    publish_checked_star(warehouse)
    count_dfs = (
        warehouse.read(spec).selectExpr(
            f"'{spec.name}' AS name", "count(*) AS row_count"
        )
        for spec in STAR
    )
    checks_by_table = warehouse.read(GOLD_CHECK_RESULTS).groupBy(
        F.col("table_name").alias("name")
    )
    published_df = union_all(count_dfs).join(
        checks_by_table.agg(
            F.count_if(F.col("status") == "pass").alias("checks_passed")
        ),
        "name",
    )
    reason_counts = (
        F.count_if(F.col("reason") == reason).alias(reason) for reason in HOLD_REASONS
    )
    quarantined_df = (
        warehouse.read(HELD_REVIEWS)
        .agg(*reason_counts)
        .unpivot([], list(HOLD_REASONS), "name", "row_count")
    )
    return union_all(
        [
            published_df.selectExpr("'published' AS kind", "*"),
            quarantined_df.selectExpr("'held' AS kind", "*"),
        ]
    )


_JUDGED = f"""(
    SELECT *, coalesce(own_fault, CASE WHEN count(review_key) OVER (PARTITION BY review_key) > 1
                                       THEN 'key_collision' END) AS reason
    FROM (
        SELECT *, CASE WHEN category IS NULL THEN 'null_category'
                       WHEN category NOT IN ('Electronics', 'Home_and_Kitchen') THEN 'unknown_category'
                       WHEN event_datetime IS NOT NULL AND rating <> floor(rating) THEN 'fractional_rating'
                  END AS own_fault,
               CASE WHEN own_fault IS NULL THEN user_id || '|' || product_id || '|' || event_datetime || '|' || rating
               END AS review_key
        FROM {sql.CLEAN}
    )
)"""

GOLD_GATED_PUBLISH_SQL = f"""
    WITH judged AS {_JUDGED}, good AS (FROM judged WHERE reason IS NULL)
    SELECT 'published' AS kind, 'fact_reviews' AS name, count(*) AS row_count, 11::BIGINT AS checks_passed
    FROM {sql.fact("good")}
    UNION ALL SELECT 'published', 'dim_date', count(*), 6 FROM {sql.dim_date("good")}
    UNION ALL SELECT 'published', 'dim_product', count(*), 5 FROM {sql.dim_product("good")}
    UNION ALL SELECT 'published', 'dim_user', count(*), 4 FROM {sql.dim_user("good")}
    UNION ALL SELECT 'published', 'dim_category', count(*), 4 FROM {sql.dim_category("good")}
    UNION ALL SELECT 'held', name, count(reason), NULL
    FROM unnest({list(HOLD_REASONS)}) AS listed(name) LEFT JOIN judged ON name = reason GROUP BY name
"""
