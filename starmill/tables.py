"""Warehouse table definitions: layer, name, schema, partitioning and key."""

from starmill.schemas import (
    COMMIT_SCHEMA,
    NARROW_EVENT_SCHEMA,
    REVIEW_SCHEMA,
    TITLE_SCHEMA,
)
from starmill.sources.table import TableSpec, ViewSpec

_BY_CATEGORY = ("category",)
_LOAD_COLUMNS = {
    "_source": "string",
    "event_datetime": "timestamp",
    "file_name": "string",
    "_bronze_load_ts": "timestamp",
}
_REVIEW_COLUMNS = {
    "user_id": "string",
    "product_id": "string",
    "event_type": "string",
    "rating": "float",
    "sentiment": "string",
    "category": "string",
    "verified_purchase": "boolean",
    "helpful_vote": "int",
    "event_datetime": "timestamp",
}
_ORIGIN_COLUMNS = {"data_source": "string", "ingestion_ts": "string"}
_CHECK_COLUMNS = {
    "table_name": "string",
    "column_name": "string",
    "check_name": "string",
}
_CHECK_RESULT_COLUMNS = {
    **_CHECK_COLUMNS,
    "severity": "string",
    "failures": "bigint",
    "status": "string",
}
_CHECK_FAILURE_COLUMNS = {
    **_CHECK_COLUMNS,
    "failing_value": "string",
    "row_count": "bigint",
}

# Bronze: raw records and ingestion metadata.

REVIEWS_RAW = TableSpec(
    "bronze", "reviews_raw", {**REVIEW_SCHEMA, **_LOAD_COLUMNS}, _BY_CATEGORY
)

REVIEWS_MONITORED = TableSpec(
    "bronze",
    "reviews_monitored",
    {**NARROW_EVENT_SCHEMA, **_LOAD_COLUMNS},
    _BY_CATEGORY,
)

EXPECTATION_COUNTS = TableSpec(
    "bronze",
    "expectation_counts",
    {
        "table_name": "string",
        "batch": "string",
        "expectation": "string",
        "passed": "bigint",
        "failed": "bigint",
    },
)

QUARANTINED_LINES = TableSpec(
    "bronze",
    "quarantined_lines",
    {"file_name": "string", "line_no": "bigint", "line": "string", "class": "string"},
)

CONSUMER_OFFSETS = TableSpec("bronze", "consumer_offsets", COMMIT_SCHEMA)

# Silver: validated, deduplicated reviews. The clean table keeps the millisecond timestamp, which is part of its key.

REVIEWS_CLEAN = TableSpec(
    "silver",
    "reviews_clean",
    {**_REVIEW_COLUMNS, **_ORIGIN_COLUMNS, "timestamp": "bigint"},
    _BY_CATEGORY,
    key=("user_id", "product_id", "timestamp"),
)

ENRICHED_EVENTS = TableSpec(
    "silver",
    "enriched_events",
    {
        "event_id": "string",
        **_REVIEW_COLUMNS,
        "review_year": "int",
        "review_month": "int",
        "review_day": "int",
        "day_of_week": "int",
        **_ORIGIN_COLUMNS,
    },
    key=("event_id",),
)

PRODUCT_STATS = TableSpec(
    "silver",
    "product_stats",
    {
        "product_id": "string",
        "avg_product_rating": "double",
        "total_reviews_product": "bigint",
    },
    key=("product_id",),
)

# Statistics are stored once per product, so a new event does not require rewriting that product's other events.
REVIEWS_ENRICHED = ViewSpec(
    "silver",
    "reviews_enriched",
    {**ENRICHED_EVENTS.columns, **PRODUCT_STATS.columns},
    """
    SELECT events.*, avg_product_rating, total_reviews_product
    FROM {enriched_events} AS events LEFT JOIN {product_stats} AS stats ON events.product_id = stats.product_id
    """,
    (ENRICHED_EVENTS, PRODUCT_STATS),
    key=ENRICHED_EVENTS.key,
)

REVIEWS_REJECTED = TableSpec(
    "silver",
    "reviews_rejected",
    {**REVIEW_SCHEMA, "file_name": "string", "reason": "string"},
)

SENTIMENT_COUNTS = TableSpec(
    "silver",
    "sentiment_counts",
    {"category": "string", "sentiment": "string", "reviews": "bigint"},
)

# The last processed Bronze version, whether Gold was skipped, and the quality gate's run count at that point.
REFRESH_PROGRESS = TableSpec(
    "silver",
    "refresh_progress",
    {"bronze_version": "bigint", "silver_only": "boolean", "gate_runs": "bigint"},
)

SILVER_CHECK_RESULTS = TableSpec(
    "silver", "silver_check_results", _CHECK_RESULT_COLUMNS
)
SILVER_CHECK_FAILURES = TableSpec(
    "silver", "silver_check_failures", _CHECK_FAILURE_COLUMNS
)

# Gold: the star schema. The fact table has no unique key, so it is overwritten by (category, year) partition.

FACT_REVIEWS = TableSpec(
    "gold",
    "fact_reviews",
    {
        "review_key": "string",
        "user_id": "string",
        "product_id": "string",
        "date_key": "int",
        "category": "string",
        "rating": "float",
        "helpful_vote": "int",
        "verified_purchase_flag": "int",
        "sentiment": "string",
        "event_type": "string",
        "year": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
        "event_datetime": "timestamp",
        **_ORIGIN_COLUMNS,
    },
    partition_by=("category", "year"),
)

DIM_DATE = TableSpec(
    "gold",
    "dim_date",
    {
        "date_key": "int",
        "date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
        "quarter": "int",
        "is_weekend": "boolean",
    },
    key=("date_key",),
)

DIM_PRODUCT = TableSpec(
    "gold",
    "dim_product",
    {
        "product_id": "string",
        "category": "string",
        "avg_rating": "double",
        "reviews": "bigint",
        "helpful_votes": "bigint",
        "avg_helpful_votes": "double",
        "first_review": "timestamp",
        "last_review": "timestamp",
    },
    key=("product_id", "category"),
)

DIM_USER = TableSpec(
    "gold",
    "dim_user",
    {
        "user_id": "string",
        "reviews": "bigint",
        "avg_rating": "double",
        "verified": "bigint",
        "pct_verified": "double",
        "first_review": "timestamp",
        "last_review": "timestamp",
        "categories": "bigint",
    },
    key=("user_id",),
)

DIM_CATEGORY = TableSpec(
    "gold",
    "dim_category",
    {
        "category": "string",
        "reviews": "bigint",
        "products": "bigint",
        "users": "bigint",
        "avg_rating": "double",
        "positive": "bigint",
        "neutral": "bigint",
        "negative": "bigint",
        "pct_positive": "double",
    },
    key=("category",),
)

PRODUCT_TITLES = TableSpec("gold", "product_titles", TITLE_SCHEMA)

PRODUCT_FAMILIES = TableSpec(
    "gold",
    "product_families",
    {"product_id": "string", "family_id": "string", "reviews": "bigint"},
)

HELD_REVIEWS = TableSpec(
    "gold", "held_reviews", {**REVIEWS_CLEAN.columns, "reason": "string"}
)

DASHBOARD_FIGURES = TableSpec(
    "gold",
    "dashboard_figures",
    {
        "all_categories": "boolean",
        "category": "string",
        "year": "int",
        "sentiment": "string",
        "report": "string",
        "item": "string",
        "value": "double",
        "rank": "int",
        "title": "string",
    },
)

GOLD_CHECK_RESULTS = TableSpec("gold", "gold_check_results", _CHECK_RESULT_COLUMNS)
GOLD_CHECK_FAILURES = TableSpec("gold", "gold_check_failures", _CHECK_FAILURE_COLUMNS)

MONTHLY_USER_SKETCHES = TableSpec(
    "gold",
    "monthly_user_sketches",
    {"month_start": "date", "users": "binary"},
    key=("month_start",),
)

# Live tables, updated from the topic. They store sums and counts; averages are derived at read time.

LATEST_EVENTS = TableSpec(
    "silver",
    "latest_events",
    {
        "event_id": "string",
        "user_id": "string",
        "product_id": "string",
        "rating": "double",
        "timestamp": "bigint",
        "msg_partition": "bigint",
        "msg_offset": "bigint",
        "deliveries": "bigint",
    },
    key=("event_id",),
)

LIVE_THROUGHPUT = TableSpec(
    "gold",
    "live_throughput",
    {
        "topic": "string",
        "msg_partition": "bigint",
        "window_start": "timestamp",
        "messages": "bigint",
        "payload_bytes": "bigint",
        "messages_per_second": "double",
    },
    key=("topic", "msg_partition", "window_start"),
)

LIVE_CATEGORY_TOTALS = TableSpec(
    "gold",
    "live_category_totals",
    {
        "category": "string",
        "events": "bigint",
        "positive": "bigint",
        "neutral": "bigint",
        "negative": "bigint",
        "rating_sum": "double",
    },
    key=("category",),
)

LIVE_PRODUCT_WINDOWS = TableSpec(
    "gold",
    "live_product_windows",
    {"window_start": "timestamp", "product_id": "string", "events": "bigint"},
    key=("window_start", "product_id"),
)

LIVE_PRODUCT_TOTALS = TableSpec(
    "gold",
    "live_product_totals",
    {"product_id": "string", "live_ratings": "bigint", "rating_sum": "double"},
    key=("product_id",),
)

LIVE_RATING_SHIFT = TableSpec(
    "gold",
    "live_rating_shift",
    {
        "product_id": "string",
        "live_ratings": "bigint",
        "live_avg_rating": "double",
        "stored_reviews": "bigint",
        "stored_avg_rating": "double",
        "shift": "double",
    },
    key=("product_id",),
)

DIMENSIONS = (DIM_DATE, DIM_PRODUCT, DIM_USER, DIM_CATEGORY)
STAR = (FACT_REVIEWS, *DIMENSIONS)

BY_NAME = {
    spec.name: spec
    for spec in list(globals().values())
    if isinstance(spec, TableSpec | ViewSpec)
}
STORED = {name: spec for name, spec in BY_NAME.items() if isinstance(spec, TableSpec)}
VIEWS = [spec for spec in BY_NAME.values() if isinstance(spec, ViewSpec)]
