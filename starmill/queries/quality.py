"""Queries for data profiling, audits, data quality checks and the quality dashboard."""

from pyspark.sql import DataFrame, SparkSession

from starmill.concurrency import run_concurrently
from starmill.functions.times import ZONED_TIMESTAMP_PATTERN
from starmill.jobs.audits import (
    quarantine_lines,
    store_check_failures,
    store_check_results,
)
from starmill.jobs.layers import rebuild_enriched, rebuild_star
from starmill.plans import gold, reports, silver
from starmill.quality import delivery, reconcile
from starmill.quality.checks import run_checks
from starmill.quality.lines import detect_schema_drift
from starmill.quality.profiles import completeness, counts_with_total, profile
from starmill.quality.suites import GOLD_CHECKS, SILVER_CHECKS
from starmill.queries import layers_sql as sql
from starmill.queries.checks_sql import FAILING_VALUES_SQL, CHECK_RESULTS_SQL
from starmill.queries.layers import (
    RUN_TIME,
    read_bronze,
    read_clean_reviews,
    create_warehouse_with_clean_reviews,
)
from starmill.queries.silver import SILVER_REJECTED_ROWS_SQL
from starmill.schemas import MAX_RATING, MIN_RATING, REVIEW_SCHEMA
from starmill.sources.inputs import read_input
from starmill.sources.scratch import checkpoint_to_parquet
from starmill.warehouse import Warehouse

_TYPED_FIELDS = {
    name: sql_type for name, sql_type in REVIEW_SCHEMA.items() if sql_type != "string"
}


def landing_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed and mistyped lines, and count blank, malformed, mistyped and valid lines per file."""
    return quarantine_lines(
        Warehouse.scratch(spark), read_input(spark, data_dir, "landing_lines")
    )


_ANY_MISTYPED = " OR ".join(
    f"""(json_type(object, '$.{name}') <> 'NULL' AND "{name}" IS NULL)"""
    for name in _TYPED_FIELDS
)

LANDING_LINE_AUDIT_SQL = rf"""
    SELECT file_name, count(*) AS lines, {sql.count_if("class = 1")} AS blank, {sql.count_if("class = 2")} AS malformed,
           {sql.count_if("class = 3")} AS mistyped, {sql.count_if("class = 4")} AS sound
    FROM (
        SELECT file_name, CASE WHEN regexp_full_match(line, '[ \t]*') THEN 1 WHEN object IS NULL THEN 2
                               WHEN {_ANY_MISTYPED} THEN 3 ELSE 4 END AS class
        FROM (
            SELECT *, {sql.json_fields(_TYPED_FIELDS)}
            FROM (SELECT *, {sql.json_object("line")} AS object FROM landing_lines)
        )
    )
    GROUP BY file_name
"""


def landing_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed fields and JSON types to detect schema drift that would cause silent data loss in Bronze."""
    return detect_schema_drift(read_input(spark, data_dir, "landing_lines"))


LANDING_FIELD_DRIFT_SQL = f"""
    SELECT field,
           CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_type,
           count(*) AS lines, count(DISTINCT file_name) AS files, {sql.utc("min(landed_at)")} AS first_landed_at,
           field IN {tuple(REVIEW_SCHEMA)} AS in_schema
    FROM (
        SELECT file_name, landed_at, unnest(json_keys(object)) AS field, unnest(json_type(object, '$.*')) AS kind
        FROM (SELECT *, {sql.json_object("line")} AS object FROM landing_lines)
    )
    GROUP BY 1, 2
"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per topic partition that landed once, were duplicated, were lost or are still pending."""
    input_names = ("topic_messages", "landed_reviews", "consumer_offsets")
    return delivery.audit_delivery(
        *(read_input(spark, data_dir, name) for name in input_names)
    )


DELIVERY_AUDIT_SQL = f"""
    SELECT topic, msg_partition, count(*) AS messages, {sql.count_if("copies = 1")} AS landed_once,
           {sql.count_if("copies > 1")} AS landed_repeatedly, sum(greatest(copies - 1, 0))::BIGINT AS extra_copies,
           {sql.count_if("copies = 0 AND msg_offset < next_offset")} AS lost,
           {sql.count_if("copies = 0 AND coalesce(msg_offset >= next_offset, true)")} AS pending
    FROM (
        SELECT topic, msg_partition, msg_offset, count(file_name) AS copies
        FROM topic_messages LEFT JOIN landed_reviews
        ON topic = _kafka_topic AND msg_partition = _kafka_partition AND msg_offset = _kafka_offset
        GROUP BY ALL
    ) LEFT JOIN {sql.COMMITS} USING (topic, msg_partition)
    GROUP BY topic, msg_partition
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of topic offsets that are missing from the landed records."""
    return delivery.find_offset_gaps(read_input(spark, data_dir, "landed_reviews"))


OFFSET_GAPS_SQL = """
    SELECT *, last_missing - first_missing + 1 AS missing
    FROM (
        SELECT _kafka_topic AS topic, _kafka_partition AS msg_partition,
               lag(_kafka_offset) OVER (PARTITION BY _kafka_topic, _kafka_partition ORDER BY _kafka_offset) + 1
                   AS first_missing,
               _kafka_offset - 1 AS last_missing
        FROM landed_reviews
        WHERE _kafka_topic IS NOT NULL AND _kafka_partition IS NOT NULL AND _kafka_offset IS NOT NULL
    )
    WHERE first_missing <= last_missing
"""


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and oldest timestamp of retained, unconsumed messages per consumer group and partition."""
    input_names = ("topic_messages", "consumer_offsets")
    return delivery.compute_consumer_lag(
        *(read_input(spark, data_dir, name) for name in input_names)
    )


CONSUMER_LAG_SQL = f"""
    WITH followed AS (
        SELECT DISTINCT group_id, topic, msg_partition
        FROM (SELECT group_id, topic FROM consumer_offsets) JOIN topic_messages USING (topic)
    ), positions AS (SELECT * FROM consumer_offsets FULL JOIN followed USING (group_id, topic, msg_partition))
    SELECT c.*, count(msg_offset) AS pending, {sql.utc("min(msg_time)")} AS oldest_pending
    FROM positions AS c LEFT JOIN topic_messages AS m
    ON c.topic = m.topic AND c.msg_partition = m.msg_partition AND coalesce(msg_offset >= next_offset, true)
    GROUP BY ALL
"""


def landing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily latency statistics and counts of events landed within a minute, an hour and a day of being sent."""
    return delivery.compute_landing_latency(
        read_input(spark, data_dir, "landed_reviews")
    )


LANDING_LATENCY_SQL = f"""
    SELECT landed_date, count(*) AS events, count(*) - count(delay) AS unmeasured,
           {sql.count_if("delay <= 60")} AS within_minute, {sql.count_if("delay <= 3600")} AS within_hour,
           {sql.count_if("delay <= 86400")} AS within_day, {sql.rounded("sum(delay)", "count(delay)")} AS avg_seconds,
           max(delay) AS max_seconds
    FROM (
        SELECT {sql.utc("landed_at")}::DATE AS landed_date,
               if(regexp_matches(ingestion_ts, '{ZONED_TIMESTAMP_PATTERN}'), TRY_CAST(ingestion_ts AS TIMESTAMPTZ), NULL) AS sent,
               date_diff('second', sent, landed_at) AS elapsed, CASE WHEN elapsed >= 0 THEN elapsed END AS delay
        FROM landed_reviews WHERE _kafka_topic IS NOT NULL
    )
    GROUP BY landed_date
"""


def bronze_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Bronze rows per category, alongside the total row count."""
    return counts_with_total(read_bronze(spark, data_dir), "category")


BRONZE_CATEGORY_COUNTS_SQL = f"""
    SELECT category, count(*) AS row_count, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM {sql.BRONZE} GROUP BY category
"""


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, null IDs, null ratings and out-of-range ratings in Bronze."""
    required_columns = ("event_id", "user_id", "product_id", "rating")
    return profile(
        read_bronze(spark, data_dir),
        required_columns,
        {"rating": (MIN_RATING, MAX_RATING)},
    )


BRONZE_PROFILE_SQL = f"""
    SELECT count(*) AS total_rows, count(*) - count(event_id) AS null_event_id,
           count(*) - count(user_id) AS null_user_id, count(*) - count(product_id) AS null_product_id,
           count(*) - count(rating) AS null_rating, {sql.count_if("rating < 1 OR rating > 5")} AS rating_out_of_range
    FROM {sql.BRONZE}
"""


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each review column by landing date and origin."""
    return completeness(read_input(spark, data_dir, "landed_reviews"))


COLUMN_COMPLETENESS_SQL = f"""
    SELECT landed_date, origin, column_name, count(*) AS row_count, count(*) - count(cell) AS "nulls",
           {sql.count_if("trim(cell, ' ') = ''")} AS blanks,
           {sql.percent(sql.count_if("trim(cell, ' ') <> ''"))} AS pct_filled
    FROM (
        SELECT {sql.utc("landed_at")}::DATE AS landed_date, if(_kafka_topic IS NULL, 'bulk', 'event') AS origin,
               unnest({list(REVIEW_SCHEMA)}) AS column_name,
               unnest([{", ".join(f'"{name}"::VARCHAR' for name in REVIEW_SCHEMA)}]) AS cell
        FROM landed_reviews
    )
    GROUP BY ALL
"""


def orphan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviewed products that are missing from the title lookup table."""
    return reconcile.find_orphan_products(
        read_clean_reviews(spark, data_dir),
        read_input(spark, data_dir, "product_titles"),
    )


ORPHAN_PRODUCTS_SQL = f"""
    SELECT product_id, count(*) AS reviews, count(DISTINCT user_id) AS users
    FROM {sql.CLEAN} ANTI JOIN product_titles USING (product_id) GROUP BY ALL
"""


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products reviewed in multiple categories, with their main category and the review count outside it."""
    return reconcile.find_category_conflicts(
        gold.dim_product(read_clean_reviews(spark, data_dir))
    )


PRODUCT_CATEGORY_CONFLICTS_SQL = f"""
    SELECT product_id, count(*) AS categories,
           first(category ORDER BY {sql.greatest_first("n", "category")}) AS main_category,
           sum(n)::BIGINT AS reviews, (sum(n) - max(n))::BIGINT AS stray_reviews
    FROM (SELECT product_id, category, count(*) AS n FROM {sql.CLEAN} GROUP BY ALL)
    GROUP BY product_id HAVING count(*) > 1
"""


def silver_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 25 checks on the stored enriched table; store and return each check's failure count and status."""
    warehouse = Warehouse.scratch(spark)
    bronze_df = read_bronze(spark, data_dir)
    rebuild_enriched(warehouse, bronze_df, RUN_TIME)
    return store_check_results(warehouse, "silver", reviews_raw=bronze_df).drop(
        "table_name"
    )


SILVER_CHECKS_SQL = f"""
    {sql.warehouse(sql.BRONZE)} SELECT * EXCLUDE (layer, table_name) FROM {CHECK_RESULTS_SQL} WHERE layer = 'silver'
"""


def silver_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the values that fail Silver checks, such as fractional ratings and unknown event types."""
    warehouse = Warehouse.scratch(spark)
    bronze_df = read_bronze(spark, data_dir)
    rebuild_enriched(warehouse, bronze_df, RUN_TIME)
    return store_check_failures(warehouse, "silver", reviews_raw=bronze_df)


SILVER_CHECK_FAILURES_SQL = f"""
    {sql.warehouse(sql.BRONZE)} SELECT * FROM {FAILING_VALUES_SQL} WHERE table_name = 'reviews_enriched'
"""


def gold_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 30 checks on the stored star schema; store and return each check's failure count and status."""
    warehouse = create_warehouse_with_clean_reviews(spark, data_dir)
    rebuild_star(warehouse)
    return store_check_results(warehouse, "gold")


GOLD_CHECKS_SQL = f"{sql.warehouse(sql.BRONZE)} SELECT * EXCLUDE (layer) FROM {CHECK_RESULTS_SQL} WHERE layer = 'gold'"


def gold_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the values that fail Gold checks, such as duplicate review keys and unknown categories."""
    warehouse = create_warehouse_with_clean_reviews(spark, data_dir)
    rebuild_star(warehouse)
    return store_check_failures(warehouse, "gold")


GOLD_CHECK_FAILURES_SQL = f"""
    {sql.warehouse(sql.BRONZE)} SELECT * FROM {FAILING_VALUES_SQL} WHERE table_name <> 'reviews_enriched'
"""


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the Bronze, Silver and Gold layers."""
    # Derive the Silver and Gold counts in one aggregation so the reviews are deduplicated only once.
    counts_df = read_clean_reviews(spark, data_dir).selectExpr(
        "count(*) AS reviews", "count(event_datetime) AS facts"
    )
    unpivoted_df = counts_df.selectExpr("stack(2, 'silver', reviews, 'gold', facts)")
    return (
        read_bronze(spark, data_dir)
        .selectExpr("'bronze' AS layer", "count(*) AS row_count")
        .union(unpivoted_df)
    )


LAYER_COUNTS_SQL = f"""
    SELECT 'bronze' AS layer, count(*) AS row_count FROM landed_reviews
    UNION ALL SELECT 'silver', count(*) FROM {sql.CLEAN}
    UNION ALL SELECT 'gold', count(*) FROM {sql.FACT}
"""


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected during cleaning, grouped by the first rule they fail."""
    return reports.rejection_reasons(read_bronze(spark, data_dir))


REJECTION_REASONS_SQL = f"""
    SELECT listed.reason, count(rejected.reason) AS row_count
    FROM unnest(['null_user', 'null_rating', 'rating_out_of_range', 'null_product', 'duplicate']) AS listed(reason)
    LEFT JOIN ({SILVER_REJECTED_ROWS_SQL}) AS rejected ON listed.reason = rejected.reason
    GROUP BY listed.reason
"""


def stage_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the health status of Bronze, Silver, Gold and the data quality checks."""
    tables = _build_main_tables(spark, data_dir)
    layer_dfs = (
        tables[name] for name in ("reviews_raw", "reviews_clean", "fact_reviews")
    )
    return reports.stage_health(
        *layer_dfs, run_checks(tables, SILVER_CHECKS), run_checks(tables, GOLD_CHECKS)
    )


STAGE_HEALTH_SQL = f"""
    {sql.warehouse(sql.BRONZE)}
    SELECT layer AS stage, row_count AS observed, row_count > 0 AS healthy FROM ({LAYER_COUNTS_SQL})
    UNION ALL SELECT 'checks', count(*), count(*) = 0 FROM {CHECK_RESULTS_SQL} WHERE status = 'fail'
"""


def check_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of the 55 checks pass, warn and fail, per layer and in total."""
    tables = _build_main_tables(spark, data_dir)
    return reports.check_summary(
        run_checks(tables, SILVER_CHECKS), run_checks(tables, GOLD_CHECKS)
    )


CHECK_SUMMARY_SQL = f"""
    {sql.warehouse(sql.BRONZE)}
    SELECT layer, count(*) AS checks, {sql.count_if("status = 'pass'")} AS passed,
           {sql.count_if("status = 'warn'")} AS warned, {sql.count_if("status = 'fail'")} AS failed
    FROM (SELECT unnest([layer, 'total']) AS layer, status FROM {CHECK_RESULTS_SQL})
    GROUP BY layer
"""


def _build_main_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build the eight main tables, keyed by name. Silver tables are checkpointed because many checks read them."""
    bronze_df = read_bronze(spark, data_dir)
    clean_df, enriched_df = run_concurrently(
        spark,
        lambda: checkpoint_to_parquet(silver.build_clean_reviews(bronze_df)),
        lambda: checkpoint_to_parquet(
            silver.build_enriched_reviews(bronze_df, RUN_TIME)
        ),
    )
    star_tables = {name: build(clean_df) for name, build in gold.BUILDERS.items()}
    return {
        "reviews_raw": bronze_df,
        "reviews_clean": clean_df,
        "reviews_enriched": enriched_df,
        **star_tables,
    }
