"""Test that incremental jobs match a full rebuild and write only changed data."""

from collections import Counter
from datetime import timedelta

import pytest

from starmill import tables
from starmill.jobs import compaction, incremental, layers
from starmill.plans import gold, silver
from starmill.sources.scratch import checkpoint_to_parquet
from starmill.warehouse import Warehouse
from tests import samples
from tests.comparison import get_physical_plan, rows, count_scanned_rows
from tests.faults import crash
from tests.samples import DAY, NOW, T0, E, H, make_review

HISTORY = [
    make_review("e1", "u1", "p1", 2.0),
    make_review("e2", "u2", "p2", 4.0, timestamp=T0 - 400 * DAY),
    make_review("e3", "u3", "p2", 2.0, timestamp=T0 - 400 * DAY),
    make_review("e4", "u4", "p3", 5.0, H, T0 - 800 * DAY),
]


@pytest.fixture
def built(spark, warehouse):
    layers.rebuild_clean(warehouse, samples.bronze(spark, HISTORY))
    return warehouse


@pytest.fixture
def correction(spark):
    """Return a Bronze batch with a new rating and category for the first review, plus a stale and an invalid duplicate of others."""
    updates = [
        HISTORY[0] | {"rating": 5.0, "category": H},
        HISTORY[1] | {"rating": 1.0},
        HISTORY[2] | {"rating": 9.0},
    ]
    return samples.bronze(spark, updates)


def test_merge_clean_writes_only_superseding_rows_and_is_idempotent(built, correction):
    assert rows(incremental.merge_clean(built, correction), "user_id", "change") == {
        ("u1", "updated"): 1
    }
    assert incremental.merge_clean(built, correction).isEmpty()
    assert rows(built.read(tables.REVIEWS_CLEAN), "rating") == {
        (5.0,): 2,
        (4.0,): 1,
        (2.0,): 1,
    }


def test_refresh_dim_product_deletes_stale_row_after_category_change(built, correction):
    layers.rebuild_star(built, [tables.DIM_PRODUCT])
    incremental.merge_clean(built, correction)
    changes = incremental.refresh_dim_product(built, correction)
    assert rows(changes, "product_id", "category", "change") == Counter(
        [("p1", E, "deleted"), ("p1", H, "inserted")]
    )
    assert rows(built.read(tables.DIM_PRODUCT), "product_id", "category") == Counter(
        [("p1", H), ("p2", E), ("p3", H)]
    )


def test_backfill_rewrites_only_changed_partitions_and_drops_empty_ones(
    built, correction
):
    layers.rebuild_star(built, [tables.FACT_REVIEWS])
    incremental.merge_clean(built, correction)
    assert rows(incremental.backfill_facts(built, correction)) == Counter(
        [
            (E, 2023, 1, 0, 0, 1, True),
            (H, 2023, 0, 1, 1, 0, True),
            (E, 2022, 2, 2, 0, 0, False),
            (H, 2021, 1, 1, 0, 0, False),
        ]
    )
    facts = built.table(tables.FACT_REVIEWS).read(with_change=True)
    assert rows(facts, "year", "change") == {
        (2023, "updated"): 1,
        (2022, "unchanged"): 2,
        (2021, "unchanged"): 1,
    }


def test_overwritten_partitions_are_not_scanned_after_repeated_backfills(spark):
    warehouse = Warehouse.scratch(spark, with_catalog=True)
    layers.rebuild_star(
        warehouse,
        [tables.FACT_REVIEWS],
        silver.build_clean_reviews(samples.bronze(spark, HISTORY)),
    )
    late_reviews = [
        make_review(
            user_id=f"late{day}", category=(E, None)[day % 2], timestamp=T0 - 400 * DAY
        )
        for day in range(5)
    ]
    for day in range(5):
        layers.rebuild_clean(
            warehouse, samples.bronze(spark, HISTORY + late_reviews[: day + 1])
        )
        incremental.backfill_facts(
            warehouse, samples.bronze(spark, [late_reviews[day]])
        )
    for facts in (
        warehouse.read(tables.FACT_REVIEWS),
        spark.table(warehouse.catalog.name("gold", "fact_reviews")),
    ):
        assert count_scanned_rows(facts) == facts.count() == 9
        assert "Join" not in get_physical_plan(facts)


def test_upsert_after_crash_updates_both_products_without_rewriting_other_events(
    spark, warehouse
):
    layers.rebuild_enriched(warehouse, samples.bronze(spark, HISTORY), NOW)
    updates = samples.bronze(spark, [make_review("e2", "u2", "p1", 3.0)])
    with crash("before", tables.ENRICHED_EVENTS):
        incremental.upsert_enriched(warehouse, updates, NOW)
    assert rows(
        incremental.upsert_enriched(warehouse, updates, NOW), "event_id", "change"
    ) == {("e2", "updated"): 1}
    enriched = rows(
        warehouse.read(tables.REVIEWS_ENRICHED),
        "event_id",
        "avg_product_rating",
        "total_reviews_product",
    )
    assert enriched == Counter(
        [("e1", 2.5, 2), ("e2", 2.5, 2), ("e3", 2.0, 1), ("e4", 5.0, 1)]
    )


def test_refresh_matches_rebuild_despite_crash_compaction_and_clock_rollback(
    spark, warehouse
):
    reviews = samples.make_edge_case_inputs()["landed_reviews"]
    raw_table = warehouse.table(tables.REVIEWS_RAW)

    def load_and_refresh(batch_index: int) -> None:
        raw_table.append(
            samples.bronze(
                spark, reviews[batch_index::3], NOW - timedelta(seconds=batch_index)
            ).coalesce(1)
        )
        incremental.refresh(warehouse, NOW)

    load_and_refresh(0)
    with crash("before", tables.FACT_REVIEWS):
        load_and_refresh(1)
    compaction.compact(raw_table, ["product_id"])
    load_and_refresh(2)

    clean = checkpoint_to_parquet(silver.build_clean_reviews(raw_table.read()))
    rebuilt_tables = {name: build(clean) for name, build in gold.BUILDERS.items()}
    rebuilt_tables |= {
        "reviews_clean": clean,
        "reviews_enriched": silver.build_enriched_reviews(raw_table.read(), NOW),
    }
    for name, expected in rebuilt_tables.items():
        assert rows(warehouse.read(tables.BY_NAME[name])) == rows(expected), name

    compaction.compact(raw_table, ["product_id"])
    writes_before = [table.live_writes() for table in warehouse.stored_tables()]
    incremental.refresh(warehouse, NOW)
    assert [table.live_writes() for table in warehouse.stored_tables()] == writes_before
