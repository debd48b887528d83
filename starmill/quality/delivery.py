"""Audits of delivery from the topic to Bronze: message loss, duplicates, latency and consumer lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.measures import rounded_mean, total
from starmill.functions.times import utc_date, parse_zoned_timestamp
from starmill.operators.cleaning import drop_nulls
from starmill.operators.frames import union_all
from starmill.operators.gaps import find_gaps
from starmill.operators.joins import broadcast_if_small
from starmill.sources.scratch import checkpoint_to_parquet
from starmill.sources.topic import (
    LANDING_GROUP,
    PARTITION_KEY,
    OFFSET_KEY,
    KAFKA_METADATA_COLUMNS,
    with_committed_offset,
)

LATENCY_TARGETS = {"within_minute": 60, "within_hour": 3_600, "within_day": 86_400}


def audit_delivery(
    messages: DataFrame,
    landed: DataFrame,
    commits: DataFrame,
    group: str = LANDING_GROUP,
) -> DataFrame:
    """Count the messages per topic partition that landed once, were duplicated, were lost or are pending.

    A message that never landed is lost if the consumer group has committed past it. Only offsets are compared.
    """
    landed_counts = (
        _get_landed_offsets(landed)
        .groupBy(*OFFSET_KEY)
        .agg(F.count("*").alias("copies"))
    )
    with_commits = with_committed_offset(
        messages.select(*OFFSET_KEY).join(landed_counts, list(OFFSET_KEY), "left"),
        commits,
        group,
    )
    is_missing = F.col("copies").isNull()
    is_committed = F.coalesce(F.col("msg_offset") < F.col("next_offset"), F.lit(False))
    return with_commits.groupBy(*PARTITION_KEY).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("copies") == 1).alias("landed_once"),
        F.count_if(F.col("copies") > 1).alias("landed_repeatedly"),
        total(F.col("copies") - 1).alias("extra_copies"),
        F.count_if(is_missing & is_committed).alias("lost"),
        F.count_if(is_missing & ~is_committed).alias("pending"),
    )


def find_offset_gaps(landed: DataFrame) -> DataFrame:
    """Find missing offset ranges between the landed records of each topic partition, without reading the topic."""
    gaps = find_gaps(_get_landed_offsets(landed), PARTITION_KEY, "msg_offset")
    return gaps.withColumn(
        "missing", F.try_subtract(F.col("last_missing") + 1, "first_missing")
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Return the count and oldest timestamp of pending messages per consumer group and subscribed topic partition.

    Without a committed offset, all retained messages are pending. Lag is a message count, because offsets have gaps
    and subtracting them would overstate it.
    """
    subscriptions = broadcast_if_small(commits.select("group_id", "topic").distinct())
    with_commits = messages.join(subscriptions, "topic").join(
        broadcast_if_small(commits), ["group_id", *PARTITION_KEY], "left"
    )
    pending = with_commits.filter("next_offset IS NULL OR msg_offset >= next_offset")
    return (
        union_all([commits, pending.select(*commits.columns, "msg_time")])
        .groupBy("group_id", *PARTITION_KEY, "next_offset")
        .agg(
            F.count("msg_time").alias("pending"),
            F.min("msg_time").alias("oldest_pending"),
        )
    )


def compute_consumer_progress(
    messages: DataFrame,
    landed: DataFrame,
    commits: DataFrame,
    group: str = LANDING_GROUP,
) -> DataFrame:
    """Return the group's committed offset, landed line count, skipped message count and lag per topic partition."""
    all_offsets = union_all(
        [
            messages.select(*OFFSET_KEY),
            _get_landed_offsets(landed).withColumn("line", F.lit(1)),
        ]
    )
    with_commits = with_committed_offset(
        all_offsets.groupBy(*OFFSET_KEY).agg(F.count("line").alias("lines")),
        commits,
        group,
    )
    is_committed = F.coalesce(F.col("msg_offset") < F.col("next_offset"), F.lit(False))
    return with_commits.groupBy(*PARTITION_KEY, "next_offset").agg(
        F.sum("lines").alias("landed"),
        F.count_if(is_committed & (F.col("lines") == 0)).alias("skipped"),
        F.count_if(~is_committed).alias("lag"),
    )


def find_lost_messages(
    messages: DataFrame,
    landed: DataFrame,
    commits: DataFrame,
    group: str = LANDING_GROUP,
) -> DataFrame:
    """Return retained messages below the group's committed offset that have no matching landed record."""
    committed = with_committed_offset(
        messages.select(*OFFSET_KEY), commits, group
    ).filter("msg_offset < next_offset")
    # Anti-join on offsets first to avoid shuffling the payloads of messages that were not lost.
    lost_offsets = checkpoint_to_parquet(
        committed.select(*OFFSET_KEY).join(
            _get_landed_offsets(landed).distinct(), list(OFFSET_KEY), "left_anti"
        )
    )
    return messages.join(
        broadcast_if_small(lost_offsets), list(OFFSET_KEY), "left_semi"
    )


def compute_landing_latency(landed: DataFrame) -> DataFrame:
    """Compute send-to-landing latency per UTC landing date, measured against `LATENCY_TARGETS`.

    An event is `unmeasured` if its send time is null, is not a timestamp with a time zone, or is after `landed_at`.
    """
    delay_seconds = F.unix_seconds("landed_at") - F.unix_seconds(
        parse_zoned_timestamp(F.col("ingestion_ts"))
    )
    events = drop_nulls(landed, ["_kafka_topic"]).withColumn("delay", delay_seconds)
    valid_delay = F.when(F.col("delay") >= 0, F.col("delay"))
    return events.groupBy(utc_date("landed_at").alias("landed_date")).agg(
        F.count("*").alias("events"),
        F.count_if(valid_delay.isNull()).alias("unmeasured"),
        *(
            F.count_if(valid_delay <= limit).alias(name)
            for name, limit in LATENCY_TARGETS.items()
        ),
        rounded_mean(valid_delay).alias("avg_seconds"),
        F.max(valid_delay).alias("max_seconds"),
    )


def _get_landed_offsets(landed: DataFrame) -> DataFrame:
    offsets = landed.select(
        *(
            F.col(field).alias(column)
            for column, field in KAFKA_METADATA_COLUMNS.items()
        )
    )
    return drop_nulls(offsets, OFFSET_KEY)
