"""Test models against brute-force results and for accuracy on held-out reviews. The review texts are synthetic."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmill.models import biases, recommendations, themes
from starmill.operators.frames import union_all
from tests.comparison import rows
from tests.samples import make_review

CUTOFF_MS = 1_672_531_200_000
# Measure accuracy at two dataset sizes, because a solver that converges on one can diverge on the other.
REALISTIC_DATASETS = ("given", "large")
ALL_DATASETS = pytest.mark.parametrize("data", [*REALISTIC_DATASETS, "odd", "empty"])


def test_biases_match_brute_force_when_hot_keys_are_sharded(spark):
    ratings = [
        (f"u{n % 7 * (n % 2)}", f"p{n % 5 * (n % 3)}", n, 1.0 + n * n % 5)
        for n in range(120)
    ]
    ratings_df = spark.createDataFrame(
        ratings, "user_id string, product_id string, timestamp bigint, rating double"
    )
    model = biases.fit_biases(ratings_df, sweeps=2, ratings_per_shard=10)

    mean = np.mean([row[3] for row in ratings])
    expected = defaultdict(float)
    for key_idx, other_idx in [(1, 0), (0, 1)] * 2:
        for key in {row[key_idx] for row in ratings}:
            residuals = [
                row[3] - mean - expected[row[other_idx]]
                for row in ratings
                if row[key_idx] == key
            ]
            expected[key] = sum(residuals) / (len(residuals) + biases.DAMPING)
    actual_df = model.products.select("product_id", "bias").union(
        model.users.select("user_id", "bias")
    )
    assert dict(actual_df.collect()) == pytest.approx(expected)


def validate_and_group_recommendations(
    result_rows: list, reviewed_by_user: dict[str, set]
) -> dict[str, list]:
    """Return each user's ranked products, asserting that the list is complete, sorted and excludes reviewed ones."""
    by_user = defaultdict(list)
    catalogue = set().union(*reviewed_by_user.values())
    for row in sorted(result_rows):
        by_user[row.user_id].append(row)
    assert by_user.keys() <= reviewed_by_user.keys()
    for user, seen in reviewed_by_user.items():
        recommended = {row.product_id for row in by_user[user]}
        scores = [row.score for row in by_user[user]]
        assert (
            recommended <= catalogue
            and recommended.isdisjoint(seen)
            and len(recommended) == min(10, len(catalogue) - len(seen))
        )
        assert [row.rank for row in by_user[user]] == list(
            range(1, len(recommended) + 1)
        )
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
    return {
        user: [row.product_id for row in user_rows]
        for user, user_rows in by_user.items()
    }


@pytest.mark.parametrize("block_rows", [3, 50, 10_000])
def test_cooccurrence_counts_are_independent_of_block_size(spark, block_rows):
    histories = {
        user: [f"p{(n * 37) % 101}" for n in range(size)]
        for user, size in dict(a=2, b=101, c=1, d=9).items()
    }
    expected = Counter(
        tuple(sorted((product, other)))
        for products in histories.values()
        for i, product in enumerate(products)
        for other in products[i + 1 :][: recommendations.RULE_STEPS]
    )
    records = [
        (user, product, i)
        for user, products in histories.items()
        for i, product in enumerate(products)
    ]
    history_df = spark.createDataFrame(records, ["user_id", "product_id", "timestamp"])
    assert {
        row[:2]: row.support
        for row in recommendations.count_cooccurrences(history_df, block_rows).collect()
    } == expected


def test_recommends_remaining_products_when_user_reviewed_most_of_catalogue(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "HOT_KEY_ROWS", 25)
    reviewed_by_user = {
        "hot": {f"p{n:03}" for n in range(100)},
        "other": {"x", "y", "z"},
    }
    history = [
        (user, product, 0)
        for user, products in reviewed_by_user.items()
        for product in products
    ]
    result_df = recommendations.recommend(
        spark.createDataFrame(history, ["user_id", "product_id", "timestamp"])
    )
    assert validate_and_group_recommendations(result_df.collect(), reviewed_by_user)[
        "hot"
    ] == ["x", "y", "z"]


def test_candidates_per_partition_stay_bounded_with_many_users(spark, monkeypatch):
    union_dfs = []

    def union_all_spy(dfs):
        union_dfs.append(union_all(dfs))
        return union_dfs[-1]

    monkeypatch.setattr(recommendations, "union_all", union_all_spy)
    monkeypatch.setattr(recommendations, "ROWS_PER_TASK", 2000)
    reviews_df = spark.range(6000).selectExpr(
        "id div 3 AS user_id", "id % 900 AS product_id", "id AS timestamp"
    )
    result_df = recommendations.recommend(reviews_df)
    for df in (union_dfs[-1], result_df):
        partition_sizes = Counter(
            row[0] for row in df.select(F.spark_partition_id()).collect()
        )
        assert (
            partition_sizes.total() >= 20_000 and max(partition_sizes.values()) < 3000
        )


def test_recommendations_are_independent_of_sharding_and_partitioning(
    spark, large_tables, monkeypatch
):
    sizes = {None: 30, "long": 45} | {f"u{n}": 2 + n % 9 for n in range(40)}
    history = [
        (user, f"p{(3 * n + i) % 70}", i)
        for n, user in enumerate(sizes)
        for i in range(sizes[user])
    ]
    reviews_df = spark.createDataFrame(
        history, "user_id string, product_id string, timestamp bigint"
    )
    expected = rows(recommendations.recommend(reviews_df))
    assert expected.total() == 10 * len(sizes)
    monkeypatch.setattr(recommendations, "HOT_KEY_ROWS", 8)
    monkeypatch.setattr(recommendations, "ROWS_PER_TASK", 150)
    assert rows(recommendations.recommend(reviews_df)) == expected


def test_extracts_complaint_themes_and_ignores_common_words(spark):
    review_counts = {
        ("p1", "negative", "the kettle leaks water"): 30,
        ("p2", "negative", "the kettle is rusty"): 20,
        ("p1", "positive", "the kettle is good, boils water"): 100,
    }
    reviews = [
        ("Kitchen", *row, "")
        for row, count in review_counts.items()
        for _ in range(count)
    ]
    reviews_df = spark.createDataFrame(
        reviews, ["category", "product_id", "sentiment", "text", "title"]
    )
    by_theme = {
        row.theme: row for row in themes.extract_complaint_themes(reviews_df).collect()
    }
    assert {
        theme: (row.pct_of_negative, row.top_product_id)
        for theme, row in by_theme.items()
    } == {
        "leaks": (60.0, "p1"),
        "rusty": (40.0, "p2"),
    }
    assert by_theme["leaks"].related_terms == "water"
