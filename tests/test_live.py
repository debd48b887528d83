"""Test that live tables converge to the same result regardless of batch boundaries or stream failures."""

import pytest

from starmill import tables
from starmill.plans.silver import build_clean_reviews
from starmill.queries import live as queries
from starmill.queries.layers import read_clean_reviews
from starmill.sources.inputs import read_input, stream_input
from starmill.streaming import live
from tests import samples
from tests.comparison import assert_matches_sql, rows
from tests.faults import crash
from tests.samples import line, make_message, make_review


@pytest.fixture
def odd(data_dirs) -> str:
    return data_dirs["odd"]


@pytest.fixture
def interrupted(spark, warehouse, tmp_path):
    """Return a helper that runs a job on the edge-case messages in three out-of-order batches, crashing in the second."""

    def run_with_crash(job, spec, failure_point: str):
        message_rows = samples.make_edge_case_inputs()["topic_messages"]

        def process_batch(batch: list[dict]) -> None:
            samples.add_input(tmp_path, "topic_messages", batch)
            job(warehouse, stream_input(spark, str(tmp_path), "topic_messages"))

        process_batch(message_rows[400:])
        with crash(failure_point, spec):
            process_batch(message_rows[:200])
        process_batch(message_rows[200:400])
        return warehouse.read(spec)

    return run_with_crash


def test_latest_events(interrupted, odd):
    latest_events = interrupted(live.keep_latest_events, tables.LATEST_EVENTS, "after")
    assert_matches_sql(latest_events, queries.STREAM_LATEST_EVENTS_SQL, odd)


def test_throughput(interrupted, odd):
    throughput = interrupted(live.keep_throughput, tables.LIVE_THROUGHPUT, "before")
    assert_matches_sql(throughput, queries.STREAM_THROUGHPUT_WINDOWS_SQL, odd)


def test_category_totals(interrupted, odd):
    category_totals = interrupted(
        live.keep_category_totals, tables.LIVE_CATEGORY_TOTALS, "after"
    )
    assert_matches_sql(
        live.compute_category_kpis(category_totals),
        queries.STREAM_CATEGORY_KPIS_SQL,
        odd,
    )


def test_trending_products(spark, interrupted, odd):
    product_windows = interrupted(
        live.keep_product_windows, tables.LIVE_PRODUCT_WINDOWS, "before"
    )
    trending = live.rank_trending_products(
        product_windows, read_input(spark, odd, "product_titles")
    )
    assert_matches_sql(trending, queries.STREAM_TRENDING_PRODUCTS_SQL, odd)


def test_rating_shift(spark, interrupted, odd):
    def run_job(warehouse, messages):
        live.maintain_rating_shift(warehouse, messages, read_clean_reviews(spark, odd))

    rating_shift = interrupted(run_job, tables.LIVE_RATING_SHIFT, "before")
    assert_matches_sql(rating_shift, queries.STREAM_PRODUCT_RATING_SHIFT_SQL, odd)


def test_rating_shift_reflects_baseline_changes_without_new_messages(
    spark, warehouse, tmp_path
):
    samples.add_input(
        tmp_path,
        "topic_messages",
        [make_message(n, line(f"e{n}", rating=1.0)) for n in range(5)],
    )
    for baseline_rating in (5.0, 3.0):
        clean = build_clean_reviews(
            samples.bronze(spark, [make_review(rating=baseline_rating)])
        )
        live.maintain_rating_shift(
            warehouse, stream_input(spark, str(tmp_path), "topic_messages"), clean
        )
        assert rows(warehouse.read(tables.LIVE_RATING_SHIFT), "shift") == {
            (1.0 - baseline_rating,): 1
        }
