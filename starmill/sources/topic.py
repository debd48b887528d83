"""Message serialization and Kafka I/O for the review topic.

The rest of the library takes messages as a DataFrame matching `schemas.MESSAGE_SCHEMA`, whether they come from
a broker or from a Parquet copy of the topic.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions import json_text
from starmill.functions.labels import empty_as_null
from starmill.operators.cleaning import parse_objects
from starmill.operators.joins import broadcast_if_small
from starmill.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA, Schema

REVIEW_TOPIC = "product-reviews"
LANDING_GROUP = "bronze-writer"
PARTITION_KEY = ("topic", "msg_partition")
OFFSET_KEY = (*PARTITION_KEY, "msg_offset")
# Split a large backlog into micro-batches of this size, so that a failure replays only the last one.
MESSAGES_PER_BATCH = 100_000_000

# Maps the topic, partition and offset columns to their field names in landed records.
KAFKA_METADATA_COLUMNS = {
    "topic": "_kafka_topic",
    "msg_partition": "_kafka_partition",
    "msg_offset": "_kafka_offset",
}

_KAFKA_COLUMNS = {
    "topic": "topic",
    "msg_partition": "partition",
    "msg_offset": "offset",
    "msg_key": "key",
    "msg_value": "value",
    "msg_time": "timestamp",
}
_PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.compression.type": "gzip"}


def encode_messages(
    events: DataFrame, topic: str = REVIEW_TOPIC, key_col: str = "product_id"
) -> DataFrame:
    """Serialize each event as a UTF-8 JSON message. An empty key becomes null, which can go to any partition.

    An infinite rating is encoded as a number that overflows a double. JSON has no NaN, so it is encoded as a string.
    """
    # Quotes inside string values are escaped, so the pattern can only match the rating field itself.
    payload = F.regexp_replace(
        F.to_json(F.struct(*EVENT_SCHEMA)),
        '"rating":"(-?)Infinity"',
        r'"rating":$1\1e999',
    )
    return events.select(
        F.lit(topic).alias("topic"),
        empty_as_null(F.col(key_col)).cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
    )


def decode_messages(messages: DataFrame, schema: Schema = EVENT_SCHEMA) -> DataFrame:
    """Keep messages containing a UTF-8 JSON object and add the `schema` fields. Missing or mistyped fields are null."""
    parsed_df = parse_objects(messages, _decode_payload(), schema).filter(
        "record IS NOT NULL"
    )
    return parsed_df.selectExpr(
        *messages.columns, *(f"record.`{field}`" for field in schema)
    )


def with_landing_line(messages: DataFrame) -> DataFrame:
    """Add `line`: the full payload plus Kafka metadata on one line, or null if it is not a UTF-8 JSON object."""
    payload = F.col("line")
    kafka_metadata = {
        field: F.col(column) for column, field in KAFKA_METADATA_COLUMNS.items()
    }
    line = F.when(
        json_text.is_object(payload), json_text.upsert_members(payload, kafka_metadata)
    )
    # The explode blocks predicate pushdown, so a downstream filter on `line` does not evaluate the expression twice.
    return messages.withColumn("line", _decode_payload()).withColumn(
        "line", F.explode(F.array(line))
    )


def with_committed_offset(
    messages: DataFrame, offsets_df: DataFrame, group: str
) -> DataFrame:
    """Add `next_offset`: the consumer group's committed offset for the message's partition, or null if it has none."""
    group_offsets_df = offsets_df.filter(F.col("group_id") == group).select(
        *PARTITION_KEY, "next_offset"
    )
    return messages.join(
        broadcast_if_small(group_offsets_df), list(PARTITION_KEY), "left"
    )


def filter_unconsumed_messages(
    messages: DataFrame, offsets_df: DataFrame, group: str
) -> DataFrame:
    """Return messages at or after the group's committed offsets, and all messages in partitions without one.

    The offsets, one per partition, are inlined as a predicate that can be pushed down to skip consumed messages.
    """
    conditions = [
        (F.col("topic") != topic)
        | (F.col("msg_partition") != partition)
        | (F.col("msg_offset") >= offset)
        for topic, partition, offset in offsets_df.filter(F.col("group_id") == group)[
            [*PARTITION_KEY, "next_offset"]
        ].collect()
    ]
    # Combine conditions pairwise to keep the expression tree shallow, even with many partitions.
    while len(conditions) > 1:
        conditions = [*conditions[2:], conditions[0] & conditions[1]]
    return messages.filter(conditions[0]) if conditions else messages


def read_kafka(
    spark: SparkSession,
    brokers: str,
    topic: str = REVIEW_TOPIC,
    *,
    streaming: bool,
    **options: str,
) -> DataFrame:
    """Read a topic from the earliest offset. Requires Spark's Kafka connector, to which `options` are passed."""
    reader = spark.readStream if streaming else spark.read
    default_options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": str(MESSAGES_PER_BATCH),
        # Split the offset range of a hot partition, which would otherwise be read by a single task.
        "minPartitions": str(spark.sparkContext.defaultParallelism),
    }
    return from_kafka_columns(
        reader.format("kafka").options(**(default_options | options)).load()
    )


def write_kafka(messages: DataFrame, brokers: str, **options: str) -> None:
    """Publish encoded messages to their topics. Requires Spark's Kafka connector, to which `options` are passed."""
    writer_options = {
        "kafka.bootstrap.servers": brokers,
        **_PRODUCER_OPTIONS,
        **options,
    }
    to_kafka_columns(messages).write.format("kafka").options(**writer_options).save()


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka connector's columns to match `MESSAGE_SCHEMA`."""
    return kafka_df.select(
        *(
            F.col(_KAFKA_COLUMNS[name]).cast(MESSAGE_SCHEMA[name]).alias(name)
            for name in MESSAGE_SCHEMA
        )
    )


def to_kafka_columns(messages: DataFrame) -> DataFrame:
    """Select and rename the columns expected by the Kafka sink."""
    return messages.select("topic", "msg_key", "msg_value").withColumnsRenamed(
        _KAFKA_COLUMNS
    )


def _decode_payload() -> Column:
    return F.try_validate_utf8(F.col("msg_value").cast("string"))
