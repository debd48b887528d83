"""Test reports on edge-case and boundary rows against Python references independent of the library and its SQL."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, product
from math import copysign, floor
from statistics import fmean
from typing import NamedTuple

import pytest

from starmill.queries.listing import all_queries
from starmill.schemas import REVIEW_SCHEMA
from tests import samples
from tests.comparison import rows
from tests.samples import DAY, T0, E, H, make_review


def make_product_reviews(
    product_id: str, num_users: int, days_ago: int = 0
) -> list[dict]:
    return [
        make_review(
            None, f"c{n}", product_id, 1.0 + n % 5, timestamp=T0 - days_ago * DAY
        )
        for n in range(num_users)
    ]


BOUNDARY_REVIEWS = [
    # Burst thresholds: 7 vs. 8 reviews, and a high-volume day 28 vs. 29 days earlier.
    *make_product_reviews("seven", 7),
    *make_product_reviews("eight", 8),
    *(
        row
        for days in (28, 29)
        for row in make_product_reviews(f"day {days}", 8)
        + make_product_reviews(f"day {days}", 45, days)
    ),
    # Trailing 12-month window: 11 vs. 12 months before November 2023.
    *make_product_reviews("history", 1)
    + make_product_reviews("history", 2, 330)
    + make_product_reviews("history", 4, 360),
    # Review counts on both sides of each tier boundary.
    *(
        row
        for size in (9, 10, 99, 100, 999, 1000)
        for row in make_product_reviews(f"tier {size}", size)
    ),
    *(
        make_review(None, f"busy {size}", "often", timestamp=T0 + n)
        for size in (99, 100)
        for n in range(size)
    ),
]
INPUTS = samples.make_edge_case_inputs()
LANDED_REVIEWS = INPUTS["landed_reviews"] + BOUNDARY_REVIEWS


class CleanReview(NamedTuple):
    user: str
    product: str
    day: date | None
    rating: float
    category: str | None
    verified: bool | None
    votes: int | None

    @property
    def year(self) -> int:
        return self.day.year

    @property
    def sentiment(self) -> str:
        return (
            "positive"
            if self.rating >= 4
            else "neutral" if self.rating == 3 else "negative"
        )


def group_by(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def max_nulls_first(tuples: Iterable[tuple]) -> tuple:
    return max(
        tuples, key=lambda values: [(value is not None, value) for value in values]
    )


def rounded_ratio(numerator: float, denominator: int) -> float | None:
    if not denominator:
        return None
    return copysign(
        floor(abs(Fraction(numerator)) * 100 / denominator + Fraction(1, 2)) / 100,
        numerator,
    )


def mean_rating(reviews: list[CleanReview]) -> float | None:
    return rounded_ratio(sum(r.rating for r in reviews), len(reviews))


def users(reviews: Iterable[CleanReview]) -> set[str]:
    return {r.user for r in reviews}


def resolve_product_id(record: dict) -> str | None:
    return record.get("asin") if record["product_id"] is None else record["product_id"]


def resolve_category(record: dict) -> str | None:
    labels = (label for label in (E, H) if label in record["file_name"])
    return (
        next(labels, None) if record["category"] is None else record["category"]
    ) or None


def sanitize_timestamp(timestamp: int | None) -> int | None:
    return (
        timestamp
        if timestamp is not None
        and 0 <= timestamp // DAY <= (date.max - date(1970, 1, 1)).days
        else None
    )


def deduplicate_review(key: tuple, duplicates: list[dict]) -> CleanReview:
    def clean_attributes(record: dict) -> tuple:
        votes = record.get("helpful_vote")
        category = (resolve_category(record) or "").strip(" ") or None
        votes = votes if -(2**31) <= (votes or 0) < 2**31 else None
        return record["rating"], category, record["verified_purchase"], votes

    day = (
        None
        if sanitize_timestamp(key[2]) is None
        else date(1970, 1, 1) + timedelta(key[2] // DAY)
    )
    return CleanReview(
        *key[:2], day, *max_nulls_first(map(clean_attributes, duplicates))
    )


VALID_REVIEWS = [
    r
    for r in LANDED_REVIEWS
    if None not in (r["user_id"], resolve_product_id(r))
    and 1 <= (r["rating"] or 0) <= 5
]
CLEAN = [
    deduplicate_review(*group)
    for group in group_by(
        VALID_REVIEWS, lambda r: (r["user_id"], resolve_product_id(r), r["timestamp"])
    ).items()
]
FACTS = [r for r in CLEAN if r.day]


def counts(reviews: list[CleanReview], *fields: str) -> list[tuple]:
    return [
        (*key, n)
        for key, n in Counter(
            tuple(getattr(r, field) for field in fields) for r in reviews
        ).items()
    ]


def iter_filter_combinations() -> Iterable[tuple[tuple, list[CleanReview]]]:
    for all_categories, by_year, by_sentiment in product(
        (False, True), (None, True), (None, True)
    ):
        groups = defaultdict(list)
        for r in FACTS:
            category = None if all_categories else r.category
            groups[
                all_categories,
                category,
                by_year and r.year,
                by_sentiment and r.sentiment,
            ].append(r)
        yield from groups.items()


def rank_top_k(counter: Counter, k: int) -> Iterable[tuple]:
    return enumerate(
        sorted(counter.items(), key=lambda entry: (-entry[1], entry[0]))[:k], start=1
    )


def executive_kpi_cube():
    for key, group in iter_filter_combinations():
        positive = sum(r.rating >= 4 for r in group)
        verified = sum(r.verified is True for r in group)
        yield *key, len(group), mean_rating(group), rounded_ratio(
            100 * positive, len(group)
        ), rounded_ratio(100 * verified, len(group))


def operational_kpi_cube():
    for key, group in iter_filter_combinations():
        votes = [r.votes for r in group if r.votes is not None]
        ((_, (modal_rating, _)),) = rank_top_k(Counter(r.rating for r in group), 1)
        yield *key, len(users(group)), len({r.product for r in group}), rounded_ratio(
            sum(votes), len(votes)
        ), modal_rating


def top_products_by_slice():
    for key, group in group_by(
        FACTS, lambda r: (r.category, r.year, r.sentiment)
    ).items():
        yield from (
            (*key, rank, *entry)
            for rank, entry in rank_top_k(Counter(r.product for r in group), 10)
        )


def calendar_activity():
    for key, group in group_by(
        FACTS, lambda r: (r.year, (r.day.month + 2) // 3, r.day.weekday() >= 5)
    ).items():
        active_days = len({r.day for r in group})
        yield *key, len(group), active_days, rounded_ratio(
            len(group), active_days
        ), mean_rating(group)


def product_rating_history():
    for product_id, group in group_by(FACTS, lambda r: r.product).items():
        for month in {r.day.replace(day=1) for r in group}:
            ratings_with_age = [
                (12 * (month.year - r.year) + month.month - r.day.month, r.rating)
                for r in group
            ]
            monthly, trailing_year, cumulative = (
                [rating for age, rating in ratings_with_age if 0 <= age < window]
                for window in (1, 12, 10**6)
            )
            yield product_id, month, len(monthly), fmean(monthly), len(
                cumulative
            ), fmean(cumulative), fmean(trailing_year)


def review_bursts():
    by_product_day = group_by(FACTS, lambda r: (r.product, r.day))
    for (product_id, day), group in by_product_day.items():
        prior_count = sum(
            len(by_product_day.get((product_id, day - timedelta(lag)), ()))
            for lag in range(1, 29)
        )
        if len(group) >= 8 and len(group) > 5 * Fraction(prior_count, 28):
            yield product_id, day, len(group), prior_count, len(users(group)), fmean(
                r.rating for r in group
            )


def reviewer_cohort_retention():
    cohort_by_user = {
        user: min(r.year for r in group)
        for user, group in group_by(FACTS, lambda r: r.user).items()
    }
    cohort_sizes = Counter(cohort_by_user.values())
    for (cohort, year), group in group_by(
        FACTS, lambda r: (cohort_by_user[r.user], r.year)
    ).items():
        yield cohort, year, cohort_sizes[cohort], len(users(group)), rounded_ratio(
            100 * len(users(group)), cohort_sizes[cohort]
        )


def reviewer_tier_ratings():
    by_user = Counter(r.user for r in CLEAN)
    by_product = Counter((r.product, r.category) for r in CLEAN)

    def get_tiers(r: CleanReview) -> tuple:
        review_counts = by_user[r.user], by_product[r.product, r.category]
        return tuple(
            max(tier for tier in (1, 2, 10, 100, 1000) if tier <= count)
            for count in review_counts
        )

    return [
        (*key, len(group), len(users(group)), mean_rating(group))
        for key, group in group_by(FACTS, get_tiers).items()
    ]


def category_audience_overlap():
    audiences = {
        category: users(group)
        for category, group in group_by(CLEAN, lambda r: r.category).items()
        if category
    }
    for (a, users_a), (b, users_b) in combinations(sorted(audiences.items()), 2):
        if users_a & users_b:
            yield a, b, len(users_a), len(users_b), len(users_a & users_b), len(
                users_a & users_b
            ) / len(users_a | users_b)


def also_reviewed_products():
    audiences = {
        product_id: users(group)
        for product_id, group in group_by(CLEAN, lambda r: r.product).items()
    }
    for source_id, source_users in audiences.items():
        overlap_counts = +Counter(
            {
                other_id: len(source_users & other_users)
                for other_id, other_users in audiences.items()
                if other_id != source_id
            }
        )
        yield from (
            (source_id, rank, *entry, len(source_users))
            for rank, entry in rank_top_k(overlap_counts, 5)
        )


def column_completeness():
    groups = group_by(
        LANDED_REVIEWS,
        lambda r: (r["landed_at"].date(), "event" if r.get("_kafka_topic") else "bulk"),
    )
    for (key, group), column in product(groups.items(), REVIEW_SCHEMA):
        values = [record.get(column) for record in group]
        nulls = values.count(None)
        blanks = sum(isinstance(v, str) and not v.strip(" ") for v in values)
        yield *key, column, len(group), nulls, blanks, rounded_ratio(
            100 * (len(group) - nulls - blanks), len(group)
        )


def silver_variants_reconcile():
    events = group_by(
        (r for r in VALID_REVIEWS if r["event_id"] is not None), lambda r: r["event_id"]
    )
    latest_events = [
        max_nulls_first(
            (sanitize_timestamp(r["timestamp"]), r["rating"], resolve_product_id(r))
            for r in group
        )
        for group in events.values()
    ]
    for product_id, group in group_by(CLEAN, lambda r: r.product).items():
        event_ratings = [
            rating
            for _, rating, event_product_id in latest_events
            if event_product_id == product_id
        ]
        yield product_id, len(group), len(event_ratings), len(group) - len(
            event_ratings
        ), mean_rating(group), rounded_ratio(sum(event_ratings), len(event_ratings))


def orphan_products():
    known_product_ids = {row["product_id"] for row in INPUTS["product_titles"]}
    return [
        (p, len(group), len(users(group)))
        for p, group in group_by(CLEAN, lambda r: r.product).items()
        if p not in known_product_ids
    ]


def expected_sentiment_by_category():
    totals = dict(counts(FACTS, "category"))
    return [
        (*row, rounded_ratio(100 * row[2], totals[row[0]]))
        for row in counts(FACTS, "category", "sentiment")
    ]


def expected_verified_share():
    verified = sum(r.verified is True for r in FACTS)
    return [(len(FACTS), verified, rounded_ratio(100 * verified, len(FACTS)))]


def expected_category_ratings():
    return [
        (category, mean_rating(group), len(group))
        for category, group in group_by(CLEAN, lambda r: r.category).items()
        if category
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return samples.write_inputs(
        tmp_path_factory.mktemp("edges"), **INPUTS | {"landed_reviews": LANDED_REVIEWS}
    )


def test_boundary_reviews_cover_both_sides_of_burst_thresholds():
    assert {row[0] for row in review_bursts()} & {"seven", "eight"} == {"eight"}
    assert [
        row[0] for row in review_bursts() if row[0].startswith("day") and row[2] == 8
    ] == ["day 29"]


def test_check_summary_matches_expected_counts(spark, tmp_path):
    # The fractional rating fails accepted_values in both layers, and the null vote count fails one more Silver check.
    data_dir = samples.write_inputs(tmp_path, landed_reviews=[make_review(rating=3.5)])
    expected = [
        ("silver", 25, 23, 0, 2),
        ("gold", 30, 29, 0, 1),
        ("total", 55, 52, 0, 3),
    ]
    assert rows(all_queries()["check_summary"](spark, data_dir)) == Counter(expected)
