"""Live tables maintained directly from the topic.

Events can be redelivered, edited or days late, and none may be dropped, so there are no watermarks: results are
independent of batching and arrival order, and state grows with the number of distinct events. Each job processes the
backlog and stops, or runs continuously until the `until` event is set.
"""

from collections.abc import Sequence
from threading import Event

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.labels import sentiment
from starmill.functions.measures import rounded_ratio, total
from starmill.operators.cleaning import filter_between, drop_nulls, trim_columns
from starmill.operators.frames import union_all
from starmill.operators.joins import bloom_filter_by_keys
from starmill.operators.ranking import top_per_group
from starmill.plans.reports import TOP_PRODUCTS, get_latest_titles
from starmill.schemas import EVENT_SCHEMA, MAX_RATING, MIN_RATING, SENTIMENTS
from starmill.sources.scratch import checkpoint_to_parquet
from starmill.sources.table import Table
from starmill.sources.topic import PARTITION_KEY, OFFSET_KEY, decode_messages
from starmill.streaming.sinks import run_foreach_batch, upsert_stream
from starmill.tables import (
    LATEST_EVENTS,
    LIVE_CATEGORY_TOTALS,
    LIVE_PRODUCT_TOTALS,
    LIVE_PRODUCT_WINDOWS,
    LIVE_RATING_SHIFT,
    LIVE_THROUGHPUT,
)
from starmill.warehouse import Warehouse

_ID_COLUMNS = ("event_id", "user_id", "product_id")
_USED_FIELDS = {
    name: EVENT_SCHEMA[name]
    for name in (*_ID_COLUMNS, "rating", "category", "timestamp")
}


def decode_valid_events(messages: DataFrame) -> DataFrame:
    """Decode messages and keep the events that have all three IDs and a rating within the valid range."""
    return filter_between(
        drop_nulls(decode_messages(messages, _USED_FIELDS), _ID_COLUMNS),
        "rating",
        MIN_RATING,
        MAX_RATING,
    )


def compute_running_totals(
    stream_df: DataFrame, keys: Sequence[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate a stream by key and add `change`: "inserted" in a key's first micro-batch, otherwise "updated".

    This relies on `current_timestamp` being constant within a micro-batch, including when the batch is replayed.
    """
    change_type = (
        F.when(F.min("batch_time") == F.max("batch_time"), "inserted")
        .otherwise("updated")
        .alias("change")
    )
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(*aggregates, change_type)
    )


def deduplicate_keys(stream_df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily redelivered event
    does not cause task skew.
    """
    return (
        compute_running_totals(stream_df, keys)
        .filter("change = 'inserted'")
        .drop("change")
    )


def keep_latest_events(
    warehouse: Warehouse, messages: DataFrame, until: Event | None = None
) -> None:
    """Maintain `latest_events`: each event's latest valid version and delivery count. Ties go to the later message."""
    latest_version = F.max(
        F.struct("timestamp", *OFFSET_KEY, "user_id", "product_id", "rating")
    ).alias("newest")
    latest_df = compute_running_totals(
        decode_valid_events(messages),
        ["event_id"],
        latest_version,
        F.count("*").alias("deliveries"),
    )
    upsert_stream(
        latest_df.select("*", "newest.*"), warehouse.table(LATEST_EVENTS), until
    )


def keep_throughput(
    warehouse: Warehouse,
    messages: DataFrame,
    until: Event | None = None,
    window_seconds: int = 30,
) -> None:
    """Maintain `live_throughput`: message and byte counts per partition and message-time window.

    Messages that cannot be decoded are included.
    """
    throughput_df = compute_running_totals(
        messages,
        [*PARTITION_KEY, F.window("msg_time", f"{window_seconds} seconds")],
        F.count("*").alias("messages"),
        total(F.octet_length("msg_value")).alias("payload_bytes"),
        (F.count("*") / window_seconds).alias("messages_per_second"),
    )
    upsert_stream(
        throughput_df.withColumn("window_start", F.col("window.start")),
        warehouse.table(LIVE_THROUGHPUT),
        until,
    )


def keep_category_totals(
    warehouse: Warehouse, messages: DataFrame, until: Event | None = None
) -> None:
    """Maintain `live_category_totals`. Duplicates count once; edits to timestamp, rating or category count again."""
    table = warehouse.table(LIVE_CATEGORY_TOTALS)
    events = trim_columns(decode_valid_events(messages), ["category"])

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        sentiment_counts = (
            F.count_if(sentiment(F.col("rating")) == label).alias(label)
            for label in SENTIMENTS
        )
        aggregates = [
            F.count("*").alias("events"),
            *sentiment_counts,
            F.sum("rating").alias("rating_sum"),
        ]
        _accumulate_totals(
            table, batch_df.groupBy("category").agg(*aggregates), batch_name
        )

    run_foreach_batch(
        deduplicate_keys(events, ["event_id", "timestamp", "rating", "category"]),
        table,
        write_batch,
        until,
    )


def compute_category_kpis(totals_df: DataFrame) -> DataFrame:
    """Return sentiment counts and average rating per category from `live_category_totals`."""
    return totals_df.withColumn(
        "avg_rating", rounded_ratio("rating_sum", "events")
    ).drop("rating_sum")


def keep_product_windows(
    warehouse: Warehouse,
    messages: DataFrame,
    until: Event | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> None:
    """Maintain `live_product_windows`: distinct event counts per product and sliding message-time window."""
    table = warehouse.table(LIVE_PRODUCT_WINDOWS)
    windowed_df = decode_valid_events(messages).withColumn(
        "window_start", F.window("msg_time", length, slide).start
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        _accumulate_totals(
            table,
            batch_df.groupBy(*table.spec.key).agg(F.count("*").alias("events")),
            batch_name,
        )

    run_foreach_batch(
        deduplicate_keys(windowed_df, [*table.spec.key, "event_id"]),
        table,
        write_batch,
        until,
    )


def rank_trending_products(
    windows_df: DataFrame, titles_df: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Return the top `k` products by event count in each window of `live_product_windows`, with their titles."""
    top_products_df = top_per_group(
        windows_df, ["window_start"], [F.desc("events"), "product_id"], k
    )
    enriched_df = top_products_df.join(
        get_latest_titles(
            bloom_filter_by_keys(titles_df, top_products_df, ["product_id"])
        ),
        "product_id",
        "left",
    )
    return enriched_df.select("window_start", "rank", "product_id", "title", "events")


def maintain_rating_shift(
    warehouse: Warehouse,
    messages: DataFrame,
    clean_df: DataFrame,
    until: Event | None = None,
    min_ratings: int = 5,
) -> None:
    """Maintain `live_rating_shift`: each product's average rating on the topic versus the reviews in `clean_df`.

    A product is included once it has at least `min_ratings` distinct (event, rating) pairs.
    """
    totals_table = warehouse.table(LIVE_PRODUCT_TOTALS)
    shift_table = warehouse.table(LIVE_RATING_SHIFT)
    baseline_df = checkpoint_to_parquet(
        clean_df.groupBy("product_id").agg(
            F.count("*").alias("reviews"), F.avg("rating").alias("stored_avg_rating")
        )
    )

    def compute_rating_shift(live_totals_df: DataFrame) -> DataFrame:
        eligible_df = live_totals_df.filter(F.col("live_ratings") >= min_ratings).drop(
            "change"
        )
        live_avg = F.col("rating_sum") / F.col("live_ratings")
        derived_columns = {
            "live_avg_rating": live_avg,
            "stored_reviews": F.coalesce("reviews", F.lit(0)),
            "shift": live_avg - F.col("stored_avg_rating"),
        }
        return eligible_df.join(
            bloom_filter_by_keys(baseline_df, eligible_df, ["product_id"]),
            "product_id",
            "left",
        ).withColumns(derived_columns)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        aggregates = [
            F.count("*").alias("live_ratings"),
            F.sum("rating").alias("rating_sum"),
        ]
        shift_table.upsert(
            compute_rating_shift(
                _accumulate_totals(
                    totals_table,
                    batch_df.groupBy("product_id").agg(*aggregates),
                    batch_name,
                )
            ),
            batch_name,
        )

    if totals_table.exists():
        # The baseline may have changed since the last run, even for products that receive no new ratings.
        shift_table.replace(compute_rating_shift(totals_table.read()))
    run_foreach_batch(
        deduplicate_keys(
            decode_valid_events(messages), ["product_id", "event_id", "rating"]
        ),
        totals_table,
        write_batch,
        until,
    )


def _accumulate_totals(
    table: Table, increments_df: DataFrame, batch_name: str
) -> DataFrame:
    """Add a micro-batch's sums to the table's running totals and return the new totals for the affected keys."""
    if not table.exists():
        return table.upsert(increments_df, batch_name)
    keys = table.spec.key
    aggregates = [
        F.sum(column).alias(column)
        for column in increments_df.columns
        if column not in keys
    ]
    change_type = (
        F.when(F.count("*") == 1, "inserted").otherwise("updated").alias("change")
    )
    # Persist because the increments are used twice and the streaming state must be updated only once.
    increments_df = increments_df.withColumn("in_batch", F.lit(True)).persist()
    try:
        combined_df = union_all(
            [increments_df, bloom_filter_by_keys(table.read(), increments_df, keys)]
        )
        totals_df = combined_df.groupBy(*keys).agg(
            *aggregates, change_type, F.max("in_batch").alias("in_batch")
        )
        return table.upsert(totals_df.filter("in_batch"), batch_name)
    finally:
        increments_df.unpersist()
