"""Silver layer: validated, deduplicated Bronze reviews in two tables.

The clean table has one row per user, product and millisecond timestamp, includes bulk rows, and feeds Gold. The
enriched table has the latest version of each event, so it excludes bulk rows, which have no event id.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.labels import sentiment
from starmill.functions.measures import rounded_mean
from starmill.functions.times import epoch_millis_to_timestamp, utc_date
from starmill.operators.cleaning import (
    add_calendar,
    cast_columns,
    fill_defaults,
    filter_between,
    drop_nulls,
    trim_columns,
)
from starmill.operators.dedupe import deduplicate_by_key
from starmill.operators.joins import join_skewed_lookup
from starmill.schemas import DEFAULT_EVENT_TYPE, DEFAULT_SOURCE, MAX_RATING, MIN_RATING
from starmill.tables import ENRICHED_EVENTS, REVIEWS_CLEAN

REVIEW_KEY = REVIEWS_CLEAN.key

# Deduplication keeps the row that sorts last. Both orderings cover every output column, so it is deterministic.
_DETAIL_COLUMNS = (
    "category",
    "verified_purchase",
    "helpful_vote",
    "event_type",
    "data_source",
    "ingestion_ts",
)
CLEAN_DEDUP_ORDER = ("rating", *_DETAIL_COLUMNS)
EVENT_DEDUP_ORDER = (
    "event_datetime",
    "rating",
    "product_id",
    "user_id",
    *_DETAIL_COLUMNS,
)

# Rejection reasons for Bronze rows, mapped to their SQL conditions. A row gets the first reason that matches.
INVALID_REASONS = {
    "null_user": "user_id IS NULL",
    "null_rating": "rating IS NULL",
    "rating_out_of_range": f"rating NOT BETWEEN {MIN_RATING} AND {MAX_RATING}",
    "null_product": "product_id IS NULL",
}
INVALID_REASON_SQL = "CASE {} END".format(
    " ".join(
        f"WHEN {condition} THEN '{reason}'"
        for reason, condition in INVALID_REASONS.items()
    )
)


def get_valid_reviews(bronze: DataFrame) -> DataFrame:
    """Return valid Bronze rows cast to Silver types, without deduplicating.

    Sufficient for querying which users reviewed which products and when, and saves a shuffle over `build_clean_reviews`.
    """
    return derive_clean_columns(trim_columns(_validate_and_cast(bronze), ["category"]))


def build_clean_reviews(bronze: DataFrame, *, prunable: bool = False) -> DataFrame:
    """Build the clean table. Validation runs before deduplication, so an invalid duplicate never replaces a valid row.

    Set `prunable` when only some columns will be read; see `deduplicate_by_key`.
    """
    deduplicated = deduplicate_by_key(
        get_valid_reviews(bronze), REVIEW_KEY, CLEAN_DEDUP_ORDER, prunable=prunable
    )
    return derive_clean_columns(deduplicated).select(*REVIEWS_CLEAN.columns)


def derive_clean_columns(reviews: DataFrame) -> DataFrame:
    """Add the clean table's derived columns, which can be recomputed instead of shuffled."""
    return reviews.withColumns(
        {
            "sentiment": sentiment(F.col("rating")),
            "event_datetime": epoch_millis_to_timestamp(F.col("timestamp"), "seconds"),
        }
    )


def build_enriched_reviews(bronze: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build the enriched table. `now` fills missing ingestion timestamps and defaults to the current time."""
    events = latest_events(bronze, now)
    return join_product_stats(events, product_stats(events))


def get_event_versions(bronze: DataFrame, now: datetime | None = None) -> DataFrame:
    """Return all valid versions of each event, cast to Silver types and with defaults for missing fields."""
    defaults = {
        "event_type": DEFAULT_EVENT_TYPE,
        "data_source": DEFAULT_SOURCE,
        "ingestion_ts": f"{(now or datetime.now(UTC)).astimezone(UTC):%Y-%m-%d %H:%M:%S}",
    }
    return fill_defaults(drop_nulls(_validate_and_cast(bronze), ["event_id"]), defaults)


def latest_events(
    bronze: DataFrame, now: datetime | None = None, *, prunable: bool = False
) -> DataFrame:
    """Return the latest valid version of each event, with calendar fields but without product statistics."""
    latest = deduplicate_by_key(
        get_event_versions(bronze, now),
        ["event_id"],
        EVENT_DEDUP_ORDER,
        prunable=prunable,
    )
    return derive_event_columns(latest).select(*ENRICHED_EVENTS.columns)


def derive_event_columns(events: DataFrame) -> DataFrame:
    """Add the enriched table's sentiment and calendar fields."""
    with_calendar = add_calendar(
        events, utc_date("event_datetime"), ["year", "month", "day", "day_of_week"]
    )
    renamed = with_calendar.withColumnsRenamed(
        {"year": "review_year", "month": "review_month", "day": "review_day"}
    )
    return renamed.withColumn("sentiment", sentiment(F.col("rating")))


def product_stats(reviews: DataFrame) -> DataFrame:
    """Compute the mean rating and review count per product, across categories."""
    return reviews.groupBy("product_id").agg(
        rounded_mean("rating").alias("avg_product_rating"),
        F.count("*").alias("total_reviews_product"),
    )


def join_product_stats(events: DataFrame, stats: DataFrame) -> DataFrame:
    """Join product statistics to events, keeping hot product keys distributed across all tasks to avoid skew."""
    return join_skewed_lookup(
        events,
        stats,
        ["product_id"],
        weight=F.col("total_reviews_product"),
        spread_by=["event_id"],
    )


def _validate_and_cast(bronze: DataFrame) -> DataFrame:
    valid = filter_between(
        drop_nulls(bronze, ["user_id", "product_id"]), "rating", MIN_RATING, MAX_RATING
    )
    return cast_columns(valid, {"rating": "float", "helpful_vote": "int"})
