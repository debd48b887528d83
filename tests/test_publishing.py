"""Test the quality gate, stored dashboard selections and product families against hand-computed results."""

from collections import Counter

import pytest

from starmill import tables
from starmill.jobs import gate, layers
from starmill.plans import families, silver
from starmill.warehouse import Warehouse
from tests import samples
from tests.comparison import rows
from tests.faults import crash
from tests.samples import EDGE_CASE_REVIEWS, E, H, make_review


@pytest.fixture(scope="module")
def gated(spark) -> Warehouse:
    warehouse = Warehouse.scratch(spark, with_catalog=True)
    extra_reviews = [
        make_review(user_id="u5", category="Toys"),
        make_review(user_id="u6", rating=2.5, timestamp=None),
    ]
    layers.rebuild_clean(
        warehouse, samples.bronze(spark, EDGE_CASE_REVIEWS + extra_reviews)
    )
    assert gate.publish_checked_star(warehouse)
    return warehouse


def test_quarantined_reviews_record_first_reason_and_are_excluded_from_counts(gated):
    quarantined = [
        ("u4", "null_category"),
        ("u5", "unknown_category"),
        ("u2", "fractional_rating"),
        ("u1", "key_collision"),
    ]
    assert rows(gated.read(tables.HELD_REVIEWS), "user_id", "reason") == Counter(
        [*quarantined, quarantined[0], quarantined[3]]
    )
    assert rows(gated.read(tables.DIM_USER), "user_id", "reviews") == Counter(
        (u, 1) for u in ("u2", "u3", "u4", "u6")
    )


def test_failed_check_or_crash_leaves_published_tables_unchanged(
    spark, gated, monkeypatch
):
    def get_table_versions() -> list[int]:
        return [
            Warehouse(spark, gated.root).table(spec).version()
            for spec in (*tables.STAR, tables.REVIEWS_CLEAN)
        ]

    with crash("after", tables.GOLD_CHECK_RESULTS):
        gate.publish_checked_star(gated)
    monkeypatch.setattr(gate, "CATEGORIES", (E, H, "Toys"))
    assert not gate.publish_checked_star(gated)
    assert rows(gated.read(tables.GOLD_CHECK_RESULTS), "status") == {
        ("pass",): 27,
        ("fail",): 3,
    }
    assert get_table_versions() == [1] * 6
    assert spark.table(gated.catalog.name("gold", "fact_reviews")).count() == 2


def test_product_family_is_most_frequent_parent_and_is_not_transitive(spark):
    parent_links = [
        ("a", "F"),
        ("a", "G"),
        ("a", "G"),
        ("b", "G"),
        ("b", "H"),
        ("b", ""),
        ("b", ""),
        ("G", "Z"),
    ]
    records = [
        make_review(rating=None, asin=asin, parent_asin=parent)
        for asin, parent in parent_links
    ]
    ratings = [
        ("u1", "a", 5.0),
        ("u1", "b", 4.0),
        ("u2", "b", 2.0),
        ("u2", "a", 2.0),
        ("u3", "alone", 1.0),
    ]
    bronze_df = samples.bronze(
        spark, records + [make_review(None, *values) for values in ratings]
    )
    clean_df = silver.build_clean_reviews(bronze_df)
    result_df = families.family_ratings(
        clean_df, families.product_families(bronze_df, clean_df)
    )
    assert rows(result_df) == Counter(
        [("G", 2, 4, 2, 3.25, "a"), ("alone", 1, 1, 1, 1.0, "alone")]
    )
