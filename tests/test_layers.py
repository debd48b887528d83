"""Test Bronze, Silver, Gold and the reports against hand-computed results for 13 sample records."""

import hashlib
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from starmill.plans import gold, reports, silver
from starmill.quality import reconcile
from starmill.sources.scratch import checkpoint_to_parquet
from starmill.tables import DIMENSIONS, REVIEWS_CLEAN, REVIEWS_ENRICHED, STAR
from tests import samples
from tests.comparison import rows
from tests.samples import EDGE_CASE_REVIEWS, NOW, T0, E, H, make_review


@pytest.fixture(scope="module")
def bronze(spark):
    return checkpoint_to_parquet(samples.bronze(spark, EDGE_CASE_REVIEWS))


@pytest.fixture(scope="module")
def clean(bronze):
    return checkpoint_to_parquet(silver.build_clean_reviews(bronze))


@pytest.fixture(scope="module")
def fact(clean):
    return gold.fact_reviews(clean)


def test_tables_match_declared_schemas(bronze, clean):
    silver_tables = [
        (REVIEWS_CLEAN, clean),
        (REVIEWS_ENRICHED, silver.build_enriched_reviews(bronze)),
    ]
    for spec, df in [
        *silver_tables,
        *((spec, gold.BUILDERS[spec.name](clean)) for spec in STAR),
    ]:
        assert df.dtypes == list(spec.columns.items()), spec.name


def test_clean_reviews(clean):
    assert rows(
        clean,
        "user_id",
        "product_id",
        "rating",
        "sentiment",
        "category",
        "helpful_vote",
    ) == Counter(
        [
            ("u1", "p1", 5.0, "positive", E, 1),
            ("u1", "p1", 5.0, "positive", E, None),
            ("u2", "p2", 3.0, "neutral", H, None),
            ("u2", "p1", 3.5, "negative", E, -4),
            ("u3", "p1", 1.0, "negative", H, None),
            ("u4", "p3", 4.0, "positive", E, None),
            ("u4", "p4", 2.0, "negative", None, None),
            ("u4", "p4", 4.0, "positive", None, None),
        ]
    )


def test_invalid_duplicate_never_replaces_valid_record(spark):
    duplicates = samples.bronze(
        spark,
        [
            make_review(rating=6.0),
            make_review(rating=2.0),
            make_review(user_id=None, timestamp=T0 + 1),
        ],
    )
    assert (
        rows(silver.build_clean_reviews(duplicates), "rating")
        == rows(silver.latest_events(duplicates), "rating")
        == {(2.0,): 1}
    )


def test_enriched_reviews_keep_latest_version_of_each_event(bronze):
    enriched = silver.build_enriched_reviews(bronze, NOW)
    stat_columns = ("avg_product_rating", "total_reviews_product")
    assert rows(
        enriched, "event_id", "rating", "category", "day_of_week", *stat_columns
    ) == Counter(
        [
            ("e1", 5.0, E, 3, 3.63, 4),
            ("e2", 5.0, E, 3, 3.63, 4),
            ("e3", 3.5, " Electronics ", 3, 3.63, 4),
            ("e8", 1.0, H, 7, 3.63, 4),
            ("e9", 4.0, E, None, 4.0, 1),
            ("e10", 4.0, None, 1, 4.0, 1),
        ]
    )
    defaults = ("review", "reviews_2023", "2024-04-02 00:00:00")
    assert rows(enriched, "event_type", "data_source", "ingestion_ts") == {defaults: 6}


def test_facts_in_same_second_share_review_key_and_are_not_deduplicated(fact):
    key_counts = rows(fact, "review_key")
    assert key_counts.total() == 7
    assert key_counts.most_common(1) == [
        ((hashlib.sha256(b"u1|p1|2023-11-14 22:13:20|5.0").hexdigest(),), 2)
    ]


def test_dim_date_has_only_days_with_reviews(clean):
    days = [(14, 3, False), (18, 7, True), (19, 1, True)]
    expected = [
        (20231100 + day, date(2023, 11, day), 2023, 11, day, weekday, 4, is_weekend)
        for day, weekday, is_weekend in days
    ]
    assert rows(gold.dim_date(clean)) == Counter(expected)


def test_dim_product_has_one_row_per_product_and_category(clean):
    products = gold.dim_product(clean)
    assert rows(
        products.withColumn("first_review", F.isnotnull("first_review")).drop(
            "last_review"
        )
    ) == Counter(
        [
            ("p1", E, 4.5, 3, -3, -1.5, True),
            ("p1", H, 1.0, 1, None, None, True),
            ("p2", H, 3.0, 1, None, None, True),
            ("p3", E, 4.0, 1, None, None, False),
            ("p4", None, 3.0, 2, None, None, True),
        ]
    )
    assert rows(reconcile.find_category_conflicts(products)) == {("p1", 2, E, 4, 1): 1}


def test_dim_user_counts_null_verified_purchase_as_unverified(clean):
    expected = [
        ("u1", 2, 5.0, 1, 50.0, 1),
        ("u2", 2, 3.25, 1, 50.0, 2),
        ("u3", 1, 1.0, 1, 100.0, 1),
    ]
    expected.append(("u4", 3, 3.33, 3, 100.0, 1))
    assert rows(gold.dim_user(clean).drop("first_review", "last_review")) == Counter(
        expected
    )


def test_dim_category_excludes_null_category(clean):
    expected = [(E, 4, 2, 3, 4.38, 3, 0, 1, 75.0), (H, 2, 2, 2, 2.0, 0, 1, 1, 0.0)]
    assert rows(gold.dim_category(clean)) == Counter(expected)


def test_star_join_does_not_drop_or_duplicate_facts(clean, fact):
    joined = gold.star_join(
        fact, *(gold.BUILDERS[spec.name](clean) for spec in DIMENSIONS)
    )
    expected = {
        ("p1", E, 3, 4.38): 3,
        ("p1", H, 1, 2.0): 1,
        ("p2", H, 1, 2.0): 1,
        ("p4", None, 2, None): 2,
    }
    assert (
        rows(joined, "product_id", "category", "product_reviews", "category_avg_rating")
        == expected
    )


@pytest.mark.parametrize(
    ("filters", "figures"),
    [
        ({}, (7, 3.36, 42.86, 71.43)),
        ({"categories": [E]}, (3, 4.5, 66.67, 66.67)),
        (
            {"sentiments": ["negative", "neutral"], "years": [2023], "categories": [H]},
            (2, 2.0, 0.0, 50.0),
        ),
        ({"years": []}, (0, None, None, None)),
    ],
)
def test_executive_kpis_reflect_review_filters(fact, filters, figures):
    assert (
        tuple(reports.executive_kpis(reports.filter_reviews(fact, **filters)).first())
        == figures
    )


def test_rating_mode_breaks_ties_by_lowest_rating(fact):
    assert tuple(reports.operational_kpis(fact).first()) == (4, 3, -1.5, 5.0)
    assert tuple(
        reports.operational_kpis(reports.filter_reviews(fact, categories=[H])).first()
    ) == (2, 2, None, 1.0)


def test_top_products_uses_latest_non_null_title(spark, fact):
    versions = [
        ("undated", None),
        ("old", NOW.replace(year=2020)),
        ("new", NOW.replace(year=2021)),
        (None, NOW),
    ]
    titles = [
        {"product_id": "p1", "title": title, "updated_at": updated_at}
        for title, updated_at in versions * 2
    ]
    top_products = reports.top_products(
        fact, samples.make_dataframe(spark, "product_titles", titles), k=2
    )
    assert rows(top_products) == Counter([(1, "p1", "new", 4), (2, "p4", None, 2)])
