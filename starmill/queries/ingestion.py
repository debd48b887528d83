"""Ingestion queries: Kafka topic to landing directory, and landing directory to Bronze."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.jobs.repair import replay_lost_messages
from starmill.operators.cleaning import coalesce_id
from starmill.operators.frames import union_all
from starmill.operators.joins import broadcast_if_small
from starmill.quality.delivery import compute_consumer_progress
from starmill.quality.profiles import count_by
from starmill.quality.reconcile import build_load_report
from starmill.quality.suites import EVENT_EXPECTATIONS
from starmill.queries import layers_sql as sql
from starmill.queries.layers import SECOND_DELIVERY_TIME, read_bronze, read_deliveries
from starmill.schemas import (
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    NARROW_EVENT_SCHEMA,
    KAFKA_METADATA_SCHEMA,
    REVIEW_SCHEMA,
)
from starmill.sources.inputs import INPUT_SCHEMAS, read_input, stream_input
from starmill.sources.landing import list_landing_files, read_landing, restore_files
from starmill.sources.scratch import checkpoint_to_parquet, new_scratch_path
from starmill.sources.table import TableSpec
from starmill.sources.topic import (
    PARTITION_KEY,
    KAFKA_METADATA_COLUMNS,
    decode_messages,
    encode_messages,
)
from starmill.streaming.consumer import land_from_committed_offsets, land_topic
from starmill.streaming.loader import load_bronze, load_bronze_monitored
from starmill.streaming.sinks import append_monitored, get_expectation_totals
from starmill.tables import (
    CONSUMER_OFFSETS,
    EXPECTATION_COUNTS,
    REVIEWS_MONITORED,
    REVIEWS_RAW,
)
from starmill.warehouse import Warehouse

log = logging.getLogger(__name__)

# When a query runs the consumer twice, the first run stops in each partition before the first message at or after
# this time.
CONSUMER_STOP = datetime(2024, 3, 30, tzinfo=UTC)

_LOAD_AUDIT_COLUMNS = ("file_name", "_bronze_load_ts")
_DELIVERIES = f"""(
    SELECT file_name, min(landed_at) < TIMESTAMPTZ '{SECOND_DELIVERY_TIME}' AS is_first FROM landing_lines GROUP BY ALL
)"""


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each landed review as a message keyed by product, write it to an outbox, and return it decoded."""
    columns = {name: MESSAGE_SCHEMA[name] for name in ("topic", "msg_key", "msg_value")}
    outbox = Warehouse.scratch(spark).table(
        TableSpec("bronze", "topic_outbox", columns)
    )
    events = coalesce_id(
        read_input(spark, data_dir, "landed_reviews"), "product_id", ["asin"]
    )
    published = outbox.append(encode_messages(events))
    decoded = decode_messages(
        published,
        {
            name: EVENT_SCHEMA[name]
            for name in ("event_id", "user_id", "rating", "timestamp")
        },
    )
    return decoded.withColumns(
        {name: F.col(name).cast("string") for name in ("msg_key", "msg_value")}
    )


def topic_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into size-limited JSON Lines files and return the events with their Kafka metadata."""
    warehouse = Warehouse.scratch(spark)
    land_topic(warehouse, stream_input(spark, data_dir, "topic_messages"))
    landed = read_landing(
        spark, warehouse.topic_landing, {**EVENT_SCHEMA, **KAFKA_METADATA_SCHEMA}
    )
    return landed.select(*KAFKA_METADATA_COLUMNS.values(), *EVENT_SCHEMA)


TOPIC_TO_LANDING_SQL = f"""
    SELECT topic AS _kafka_topic, msg_partition AS _kafka_partition, msg_offset AS _kafka_offset,
           * EXCLUDE (topic, msg_partition, msg_offset, msg_time)
    FROM {sql.EVENTS}
"""


def topic_resume_from_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the landing consumer from its committed offsets, commit the new ones and return per-partition progress."""
    warehouse = Warehouse.scratch(spark)
    warehouse.table(CONSUMER_OFFSETS).replace(
        read_input(spark, data_dir, "consumer_offsets")
    )
    return land_from_committed_offsets(
        warehouse, read_input(spark, data_dir, "topic_messages")
    )


TOPIC_RESUME_FROM_COMMITS_SQL = f"""
    SELECT topic, msg_partition, min(msg_offset) FILTER (WHERE due) AS first_offset, {sql.count_if("due")} AS consumed,
           {sql.count_if("due AND object IS NOT NULL")} AS landed,
           coalesce(max(msg_offset) FILTER (WHERE due) + 1, max(next_offset)) AS next_offset
    FROM (
        SELECT *, coalesce(msg_offset >= next_offset, true) AS due
        FROM {sql.MESSAGES} LEFT JOIN {sql.COMMITS} USING (topic, msg_partition)
    )
    GROUP BY topic, msg_partition
"""


def stream_consumer_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic in two runs, split at `CONSUMER_STOP`, and audit the committed offsets after each."""
    warehouse = Warehouse.scratch(spark)
    messages = read_input(spark, data_dir, "topic_messages")
    end_offsets = (
        messages.filter(F.col("msg_time") >= F.lit(CONSUMER_STOP))
        .groupBy(*PARTITION_KEY)
        .agg(F.min("msg_offset"))
    )
    with_end_offsets = messages.join(
        broadcast_if_small(
            checkpoint_to_parquet(end_offsets.toDF(*PARTITION_KEY, "end"))
        ),
        list(PARTITION_KEY),
        "left",
    )
    is_second_run = F.coalesce(F.col("msg_offset") >= F.col("end"), F.lit(False))

    topic_dir = new_scratch_path(spark, "topic")
    reports = []
    for run_no, run_filter in enumerate((~is_second_run, is_second_run), start=1):
        with_end_offsets.filter(run_filter).drop("end").write.mode("append").parquet(
            f"{topic_dir}/topic_messages.parquet"
        )
        land_topic(warehouse, stream_input(spark, topic_dir, "topic_messages"))
        landed = read_landing(spark, warehouse.topic_landing, KAFKA_METADATA_SCHEMA)
        progress = compute_consumer_progress(
            messages, landed, warehouse.table(CONSUMER_OFFSETS).read()
        )
        # Checkpoint now: Spark treats two scans of the same directory as identical even if their file listings differ.
        reports.append(
            checkpoint_to_parquet(progress.select(F.lit(run_no).alias("run_no"), "*"))
        )
    return union_all(reports)


STREAM_CONSUMER_COMMITS_SQL = f"""
    SELECT run_no::INT AS run_no, topic, msg_partition, max(msg_offset) FILTER (WHERE there) + 1 AS next_offset,
           {sql.count_if("there AND object IS NOT NULL")} AS landed,
           {sql.count_if("there AND object IS NULL")} AS skipped, {sql.count_if("NOT there")} AS lag
    FROM (
        SELECT *, run_no = 2 OR max(msg_time) OVER so_far < TIMESTAMPTZ '{CONSUMER_STOP}' AS there
        FROM (SELECT *, unnest([1, 2]) AS run_no FROM {sql.MESSAGES})
        WINDOW so_far AS (PARTITION BY run_no, topic, msg_partition ORDER BY msg_offset)
    )
    GROUP BY ALL
"""


def lost_message_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay topic messages that were committed but never reached Bronze, and return the appended rows."""
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: warehouse.table(REVIEWS_RAW).append(read_bronze(spark, data_dir)),
        lambda: warehouse.table(CONSUMER_OFFSETS).replace(
            read_input(spark, data_dir, "consumer_offsets")
        ),
    )
    recovered = replay_lost_messages(
        warehouse, read_input(spark, data_dir, "topic_messages")
    )
    return recovered.select(
        *KAFKA_METADATA_COLUMNS.values(), *EVENT_SCHEMA, "event_datetime"
    )


_LOST = f"""(
    SELECT topic, msg_partition, msg_offset, {sql.json_fields({**EVENT_SCHEMA, "asin": "string"})}, '' AS file_name
    FROM {sql.MESSAGES} JOIN {sql.COMMITS} USING (topic, msg_partition)
    ANTI JOIN landed_reviews ON topic = _kafka_topic AND msg_partition = _kafka_partition AND msg_offset = _kafka_offset
    WHERE msg_offset < next_offset AND object IS NOT NULL
)"""

LOST_MESSAGE_REPLAY_SQL = f"""
    SELECT topic AS _kafka_topic, msg_partition AS _kafka_partition, msg_offset AS _kafka_offset,
           * EXCLUDE (topic, msg_partition, msg_offset, asin, file_name, _source)
    FROM {sql.bronze(_LOST)}
"""


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending files in the landing directory with their sizes in bytes."""
    return list_landing_files(
        spark, _create_warehouse_with_backlog(spark, data_dir).file_landing
    )


LANDING_INVENTORY_SQL = "SELECT file_name, sum(strlen(line) + 1)::BIGINT AS size_bytes FROM landing_lines GROUP BY ALL"


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into `reviews_raw` and return the table, with one row per non-blank line."""
    warehouse = _create_warehouse_with_backlog(spark, data_dir, with_catalog=True)
    load_bronze(warehouse)
    return warehouse.read(REVIEWS_RAW).drop(*_LOAD_AUDIT_COLUMNS)


BRONZE_INGEST_SQL = (
    f"SELECT * EXCLUDE (file_name) FROM {sql.bronze(sql.parsed_lines(REVIEW_SCHEMA))}"
)


def bronze_ingest_monitored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files into the narrow Bronze table and return it, recording metrics for four expectations."""
    warehouse = _create_warehouse_with_backlog(spark, data_dir)
    for result in load_bronze_monitored(warehouse).collect():
        log.info("Expectation %s: %d rows passed and %d failed.", *result)
    return warehouse.table(REVIEWS_MONITORED).read().drop(*_LOAD_AUDIT_COLUMNS)


BRONZE_INGEST_MONITORED_SQL = f"""
    SELECT * EXCLUDE (file_name) REPLACE (nullif(category, '') AS category),
           'reviews_2023' AS _source, {sql.WHOLE_SECONDS} AS event_datetime
    FROM {sql.parsed_lines(NARROW_EVENT_SCHEMA)}
"""


def bronze_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what three Bronze loads add: after the first delivery, with no new files, and after the second."""
    warehouse = Warehouse.scratch(spark)
    first_delivery, second_delivery = read_deliveries(spark, data_dir)
    reports = []
    bronze_before = warehouse.table(REVIEWS_RAW).read()
    for run_no, delivery in enumerate((first_delivery, None, second_delivery), start=1):
        if delivery is not None:
            restore_files(delivery, warehouse.file_landing)
        load_bronze(warehouse)
        bronze_after = warehouse.read(REVIEWS_RAW)
        reports.append(
            build_load_report(bronze_before, bronze_after).select(
                F.lit(run_no).alias("run_no"), "*"
            )
        )
        bronze_before = bronze_after
    return union_all(reports)


BRONZE_INGEST_RESTART_SQL = f"""
    WITH loaded AS (SELECT * FROM {sql.parsed_lines(EVENT_SCHEMA)} JOIN {_DELIVERIES} USING (file_name))
    SELECT 1 AS run_no, count(DISTINCT file_name) AS files_loaded, count(*) AS rows_added, count(*) AS rows_total
    FROM loaded WHERE is_first
    UNION ALL SELECT 2, 0, 0, count(*) FROM loaded WHERE is_first
    UNION ALL SELECT 3, count(DISTINCT file_name) FILTER (WHERE NOT is_first), {sql.count_if("NOT is_first")}, count(*)
    FROM loaded
"""


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a `locale` column to Bronze between two loads and return row counts per category and locale."""
    warehouse = Warehouse.scratch(spark)
    first_delivery, second_delivery = read_deliveries(spark, data_dir)
    restore_files(first_delivery, warehouse.file_landing)
    load_bronze(warehouse)
    warehouse.table(REVIEWS_RAW).add_columns({"locale": "string"})
    restore_files(second_delivery, warehouse.file_landing)
    load_bronze(warehouse)
    return count_by(warehouse.read(REVIEWS_RAW), "category", "locale")


BRONZE_SCHEMA_EVOLUTION_SQL = f"""
    SELECT category, CASE WHEN NOT is_first THEN locale END AS locale, count(*) AS row_count
    FROM {sql.bronze(sql.parsed_lines({**REVIEW_SCHEMA, "locale": "string"}))} JOIN {_DELIVERIES} USING (file_name)
    GROUP BY ALL
"""


def bronze_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed records into a table unchanged and return passed and failed row counts per expectation."""
    warehouse = Warehouse.scratch(spark)
    sink = warehouse.table(
        TableSpec("bronze", "reviews_landed", INPUT_SCHEMAS["landed_reviews"])
    )
    counts_table = warehouse.table(EXPECTATION_COUNTS)
    append_monitored(
        stream_input(spark, data_dir, "landed_reviews"),
        sink,
        EVENT_EXPECTATIONS,
        counts_table,
    )
    return get_expectation_totals(sink, EVENT_EXPECTATIONS, counts_table)


BRONZE_EXPECTATIONS_SQL = f"""
    SELECT expectation, passed, total - passed AS failed
    FROM (
        SELECT count(*) AS total, count(event_id) AS event_id_not_null, count(user_id) AS user_id_not_null,
               count(product_id) AS product_id_not_null, {sql.count_if("rating BETWEEN 1 AND 5")} AS rating_valid
        FROM landed_reviews
    ) UNPIVOT (passed FOR expectation IN (event_id_not_null, user_id_not_null, product_id_not_null, rating_valid))
"""


def _create_warehouse_with_backlog(
    spark: SparkSession, data_dir: str, *, with_catalog: bool = False
) -> Warehouse:
    """Create a scratch warehouse and restore the files archived in `landing_lines` to its landing directory."""
    warehouse = Warehouse.scratch(spark, with_catalog=with_catalog)
    restore_files(read_input(spark, data_dir, "landing_lines"), warehouse.file_landing)
    return warehouse
