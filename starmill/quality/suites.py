"""Data quality suites: 25 checks on the enriched Silver table, 30 on the star schema, and four load expectations."""

from starmill.quality.checks import (
    Check,
    accepted_values,
    not_null,
    relationships,
    unique,
)
from starmill.schemas import CATEGORIES, EVENT_TYPES, MAX_RATING, MIN_RATING, SENTIMENTS
from starmill.tables import REVIEWS_ENRICHED

ACCEPTED_RATINGS = range(MIN_RATING, MAX_RATING + 1)
DAYS_OF_WEEK = range(1, 8)


def _build_not_null_checks(table: str, *columns: str) -> list[Check]:
    return [not_null(table, column) for column in columns]


SILVER_CHECKS = (
    *_build_not_null_checks("reviews_enriched", *REVIEWS_ENRICHED.columns),
    unique("reviews_enriched", "event_id"),
    accepted_values("reviews_enriched", "rating", ACCEPTED_RATINGS),
    accepted_values("reviews_enriched", "sentiment", SENTIMENTS),
    accepted_values("reviews_enriched", "category", CATEGORIES),
    accepted_values("reviews_enriched", "event_type", EVENT_TYPES),
    accepted_values("reviews_enriched", "day_of_week", DAYS_OF_WEEK),
    relationships(
        "reviews_enriched", "event_id", "reviews_raw", "event_id", severity="warn"
    ),
)

GOLD_CHECKS = (
    *_build_not_null_checks("dim_date", "date_key", "date", "year", "month", "quarter"),
    unique("dim_date", "date_key"),
    *_build_not_null_checks(
        "dim_product", "product_id", "category", "avg_rating", "reviews"
    ),
    accepted_values("dim_product", "category", CATEGORIES),
    *_build_not_null_checks("dim_user", "user_id", "reviews", "avg_rating"),
    unique("dim_user", "user_id"),
    *_build_not_null_checks("dim_category", "category", "reviews"),
    unique("dim_category", "category"),
    accepted_values("dim_category", "category", CATEGORIES),
    *_build_not_null_checks(
        "fact_reviews",
        "review_key",
        "user_id",
        "product_id",
        "date_key",
        "rating",
        "sentiment",
        "category",
    ),
    unique("fact_reviews", "review_key"),
    accepted_values("fact_reviews", "rating", ACCEPTED_RATINGS),
    accepted_values("fact_reviews", "sentiment", SENTIMENTS),
    accepted_values("fact_reviews", "category", CATEGORIES),
)

# SQL predicates that every event should satisfy at load time.
EVENT_EXPECTATIONS = {
    "event_id_not_null": "event_id IS NOT NULL",
    "user_id_not_null": "user_id IS NOT NULL",
    "product_id_not_null": "product_id IS NOT NULL",
    "rating_valid": f"rating BETWEEN {MIN_RATING} AND {MAX_RATING}",
}
