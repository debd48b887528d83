"""Streaming queries. Each streams the whole topic into a live table and returns its final state."""

from pyspark.sql import DataFrame, SparkSession

from starmill.queries import layers_sql as sql
from starmill.queries.layers import read_clean_reviews
from starmill.sources.inputs import read_input, stream_input
from starmill.streaming import live
from starmill.tables import (
    LATEST_EVENTS,
    LIVE_CATEGORY_TOTALS,
    LIVE_PRODUCT_WINDOWS,
    LIVE_RATING_SHIFT,
    LIVE_THROUGHPUT,
)
from starmill.warehouse import Warehouse

_VALID_EVENTS = (
    f"(SELECT * FROM {sql.EVENTS} WHERE event_id IS NOT NULL AND {sql.IS_VALID})"
)


def stream_latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each event, handling redeliveries, updates and late-arriving messages."""
    warehouse = Warehouse.scratch(spark)
    live.keep_latest_events(warehouse, stream_input(spark, data_dir, "topic_messages"))
    return warehouse.table(LATEST_EVENTS).read()


STREAM_LATEST_EVENTS_SQL = f"""
    SELECT event_id, user_id, product_id, rating, "timestamp", msg_partition, msg_offset,
           count(*) OVER (PARTITION BY event_id) AS deliveries
    FROM {_VALID_EVENTS}
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY {sql.greatest_first("timestamp", "topic", "msg_partition", "msg_offset")}
    ) = 1
"""


def stream_category_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment counts and mean rating per category, deduplicating redelivered events."""
    warehouse = Warehouse.scratch(spark)
    live.keep_category_totals(
        warehouse, stream_input(spark, data_dir, "topic_messages")
    )
    return live.compute_category_kpis(warehouse.table(LIVE_CATEGORY_TOTALS).read())


STREAM_CATEGORY_KPIS_SQL = f"""
    SELECT category, count(*) AS events, {sql.count_if("rating >= 4")} AS positive,
           {sql.count_if("rating = 3")} AS neutral, {sql.count_if("rating < 4 AND rating <> 3")} AS negative,
           {sql.MEAN_RATING} AS avg_rating
    FROM (
        SELECT DISTINCT event_id, "timestamp", rating, nullif(trim(category, ' '), '') AS category FROM {_VALID_EVENTS}
    )
    GROUP BY category
"""


def stream_throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message rate and volume per topic partition in 30-second tumbling windows."""
    warehouse = Warehouse.scratch(spark)
    live.keep_throughput(warehouse, stream_input(spark, data_dir, "topic_messages"))
    return warehouse.table(LIVE_THROUGHPUT).read()


STREAM_THROUGHPUT_WINDOWS_SQL = f"""
    SELECT topic, msg_partition, time_bucket(INTERVAL 30 SECOND, {sql.utc("msg_time")}) AS window_start,
           count(*) AS messages, coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS payload_bytes,
           count(*) / 30 AS messages_per_second
    FROM topic_messages GROUP BY ALL
"""


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most reviewed products, with titles, per 24-hour window sliding every six hours."""
    warehouse = Warehouse.scratch(spark)
    live.keep_product_windows(
        warehouse, stream_input(spark, data_dir, "topic_messages")
    )
    windows = warehouse.table(LIVE_PRODUCT_WINDOWS).read()
    return live.rank_trending_products(
        windows, read_input(spark, data_dir, "product_titles")
    )


STREAM_TRENDING_PRODUCTS_SQL = f"""
    SELECT window_start, (row_number() OVER (PARTITION BY window_start ORDER BY events DESC, product_id))::INT AS rank,
           product_id, title, events
    FROM (
        SELECT time_bucket(INTERVAL 6 HOUR, {sql.utc("msg_time")}) - to_hours(hours_back) AS window_start, product_id,
               count(DISTINCT event_id) AS events
        FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM {_VALID_EVENTS}) GROUP BY ALL
    ) LEFT JOIN {sql.TITLES} USING (product_id)
    QUALIFY rank <= 10
"""


def stream_product_rating_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's mean rating in the stream with its warehouse baseline to detect sudden drops."""
    warehouse = Warehouse.scratch(spark)
    live.maintain_rating_shift(
        warehouse,
        stream_input(spark, data_dir, "topic_messages"),
        read_clean_reviews(spark, data_dir),
    )
    return warehouse.table(LIVE_RATING_SHIFT).read()


STREAM_PRODUCT_RATING_SHIFT_SQL = f"""
    SELECT product_id, live.n AS live_ratings, live.mean AS live_avg_rating, coalesce(kept.n, 0) AS stored_reviews,
           kept.mean AS stored_avg_rating, live.mean - kept.mean AS shift
    FROM (
        SELECT product_id, count(*) AS n, avg(rating) AS mean
        FROM (SELECT DISTINCT product_id, event_id, rating FROM {_VALID_EVENTS}) GROUP BY ALL
    ) AS live
    LEFT JOIN (SELECT product_id, count(*) AS n, avg(rating) AS mean FROM {sql.CLEAN} GROUP BY ALL) AS kept
    USING (product_id)
    WHERE live.n >= 5
"""
