"""Input record schemas and review domain constants."""

from collections.abc import Mapping

# Maps column names to Spark SQL types, in column order.
Schema = Mapping[str, str]

# Accepted values for the categorical fields. If a file name contains both categories, the first takes precedence.
CATEGORIES = ("Electronics", "Home_and_Kitchen")
EVENT_TYPES = ("review", "purchase", "view")
SENTIMENTS = ("positive", "neutral", "negative")
MIN_RATING, MAX_RATING = 1, 5

DEFAULT_EVENT_TYPE = "review"
DEFAULT_SOURCE = "reviews_2023"

# Payload of a review event on the Kafka topic.
EVENT_SCHEMA = {
    "event_id": "string",
    "user_id": "string",
    "product_id": "string",
    "event_type": "string",
    "rating": "double",
    "category": "string",
    "timestamp": "bigint",
    "verified_purchase": "boolean",
    "helpful_vote": "bigint",
    "data_source": "string",
    "ingestion_ts": "string",
}

# Kafka partition, offset and topic, added when an event lands.
KAFKA_METADATA_SCHEMA = {
    "_kafka_partition": "bigint",
    "_kafka_offset": "bigint",
    "_kafka_topic": "string",
}

# Covers both landed events and bulk export rows. The latter use `asin` as the product ID and include the review text.
REVIEW_SCHEMA = {
    "event_id": "string",
    "user_id": "string",
    "asin": "string",
    "parent_asin": "string",
    **EVENT_SCHEMA,
    **KAFKA_METADATA_SCHEMA,
    "text": "string",
    "title": "string",
}

# Landed event schema with the 32-bit types used by the monitored Bronze table.
NARROW_EVENT_SCHEMA = {
    **EVENT_SCHEMA,
    **KAFKA_METADATA_SCHEMA,
    "rating": "float",
    "helpful_vote": "int",
    "_kafka_partition": "int",
}

MESSAGE_SCHEMA = {
    "topic": "string",
    "msg_partition": "bigint",
    "msg_offset": "bigint",
    "msg_key": "binary",
    "msg_value": "binary",
    "msg_time": "timestamp",
}
COMMIT_SCHEMA = {
    "group_id": "string",
    "topic": "string",
    "msg_partition": "bigint",
    "next_offset": "bigint",
}
TITLE_SCHEMA = {"product_id": "string", "title": "string", "updated_at": "timestamp"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
