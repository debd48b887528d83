"""Test the generic DataFrame operators against plain Python reference results."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from starmill.operators import changes, cleaning, joins
from starmill.operators.components import connected_components
from starmill.operators.dedupe import deduplicate_by_key
from starmill.operators.gaps import find_gaps
from tests.comparison import find_connected_components, get_physical_plan, rows


def nulls_lowest(row: tuple) -> list:
    return [(value is not None, value) for value in row]


@pytest.mark.parametrize("prunable", [False, True])
def test_deduplicate_by_key_matches_brute_force(spark, prunable):
    rng = random.Random(3)
    choices = (
        [None, *range(30)],
        [None, 1, 2],
        [None, "", "￮", "😀"],
        [None, False, True],
    )
    data = [tuple(map(rng.choice, choices)) for _ in range(200)]
    df = spark.createDataFrame(data, "k int, a int, b string, c boolean").repartition(5)
    expected = {row[0]: row for row in sorted(data, key=nulls_lowest)}
    assert rows(
        deduplicate_by_key(df, ["k"], ["a", "b", "c"], prunable=prunable)
    ) == Counter(expected.values())


def test_cleaning_steps(spark):
    df = spark.createDataFrame(
        [
            (None, "b", " x ", 2**31, 1.0),
            ("", "c", "  ", 7, 5.0),
            (None, None, "y", 1, 3.0),
            ("d", "e", "z", 1, 5.5),
        ],
        "id string, other string, label string, votes bigint, rating double",
    )
    df = cleaning.drop_nulls(cleaning.coalesce_id(df, "id", ["other"]), ["id"])
    df = cleaning.cast_columns(
        cleaning.filter_between(df, "rating", 1, 5), {"votes": "int"}
    )
    df = cleaning.fill_defaults(cleaning.trim_columns(df, ["label"]), {"label": "none"})
    assert rows(df, "id", "label", "votes") == Counter(
        [("b", "x", None), ("", "none", 7)]
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_join_skewed_lookup_preserves_rows_and_distributes_hot_key(
    spark, large_tables, hot_key
):
    df = spark.range(3000).withColumn(
        "k", F.when(F.col("id") % 10 > 0, F.lit(hot_key)).otherwise(F.col("id") + 1)
    )
    counts_df = df.groupBy("k").count()
    joined_df = joins.join_skewed_lookup(
        df, counts_df, ["k"], weight=F.col("count"), spread_by=["id"], hot_from=100
    )
    actual = joined_df.select("id", "count", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [
        (n, 2700 if n % 10 else 1) for n in range(3000)
    ]
    assert max(Counter(row[2] for row in actual).values()) < 1000


def test_join_skewed_lookup_is_correct_when_hot_keys_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 2)
    df = spark.range(100).selectExpr("id", "id % 10 AS k")
    joined_df = joins.join_skewed_lookup(
        df,
        df.groupBy("k").count(),
        ["k"],
        weight=F.col("count"),
        spread_by=["id"],
        hot_from=1,
    )
    assert rows(joined_df, "id", "count") == Counter((n, 10) for n in range(100))


@pytest.mark.parametrize("hot_from", [1, 100])
def test_join_skewed_lookup_uses_requested_partition_count_and_matches_null_keys(
    spark, hot_from
):
    df = spark.range(1000).selectExpr("id", "nullif(id % 100, 0) AS k")
    lookup_df = df.groupBy("k").agg(
        F.count("*").alias("count"), F.min("id").alias("first")
    )
    joined_df = joins.join_skewed_lookup(
        df,
        lookup_df,
        ["k"],
        weight=F.col("count"),
        spread_by=["id"],
        hot_from=hot_from,
        tasks=7,
    )
    actual = joined_df.select("id", "first", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in actual) == [(n, n % 100) for n in range(1000)]
    assert {row[2] for row in actual} == set(range(7))


@pytest.mark.parametrize(("words", "most_keys"), [(joins.FILTER_WORDS, 105), (4, 1000)])
def test_bloom_filter_keeps_all_rows_per_key_and_has_no_false_negatives(
    spark, words, most_keys
):
    df = spark.range(3000).selectExpr("nullif(id % 1000, 0) AS k")
    keys_df = spark.range(100).selectExpr("int(nullif(id, 0)) AS k")
    key_counts = rows(joins.bloom_filter_by_keys(df, keys_df, ["k"], words))
    assert key_counts.keys() >= rows(keys_df).keys()
    assert set(key_counts.values()) == {3}
    assert len(key_counts) <= most_keys


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_broadcast_if_small_uses_measured_size(
    spark, large_tables, max_bytes, is_broadcast
):
    joined_df = spark.range(1000).join(
        joins.broadcast_if_small(spark.range(50), max_bytes), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 50


def test_find_orphans_ignores_null_keys(spark):
    child_df = spark.createDataFrame([(1,), (2,), (2,), (None,)], "k int")
    parent_df = spark.createDataFrame([(1,), (1,), (None,)], "id int")
    assert rows(joins.find_orphans(child_df, "k", parent_df, "id")) == {(2,): 2}


def test_diff_by_key_is_null_safe(spark):
    before_df = spark.createDataFrame(
        [(None, 1), (1, None), (2, None), (3, 3)], "k int, v int"
    )
    after_df = spark.createDataFrame(
        [(None, 2), (1, None), (2, 0), (4, None)], "k int, v int"
    )
    expected = [
        (None, 2, "updated"),
        (2, 0, "updated"),
        (3, None, "deleted"),
        (4, None, "inserted"),
    ]
    assert rows(changes.diff_by_key(before_df, after_df, ["k"])) == Counter(expected)


def test_upserts_only_rows_that_are_new_or_outrank_existing_rows(spark):
    target_df = spark.createDataFrame(
        [(1, 5), (2, 5), (3, 5), (None, None), (9, 9)], "k int, v int"
    )
    source_df = spark.createDataFrame(
        [(1, 4), (2, 5), (3, 6), (3, 7), (None, 0), (4, None), (4, None)],
        "k int, v int",
    )
    expected = [
        (3, 7, "updated", 5),
        (None, 0, "updated", None),
        (4, None, "inserted", None),
    ]
    upserts_df = changes.get_rows_to_upsert(target_df, source_df, ["k"], ["v"])
    assert rows(upserts_df, "k", "v", "change", "displaced.v") == Counter(expected)


def test_diff_as_multisets_counts_duplicates(spark):
    before_df, after_df = (
        spark.createDataFrame(zip(values), "v int")
        for values in ([1, 1, 2, None], [1, 2, None, None])
    )
    assert rows(changes.diff_as_multisets(before_df, after_df)) == Counter(
        [(1, -1), (None, 1)]
    )


def test_find_gaps_across_word_and_block_boundaries(spark):
    rng = random.Random(5)
    boundaries = [-(2**63) + 70, -(2**43), 0, 2**22, 2**43, 2**63 - 71]
    numbers = {
        "borders": [
            boundary + rng.randint(-70, 70)
            for boundary in boundaries
            for _ in range(150)
        ],
        "ends": [-(2**63), 2**63 - 1],
        "whole": list(range(300)),
    }
    df = spark.createDataFrame(
        [(g, n) for g, values in numbers.items() for n in [*values, None]],
        "g string, n bigint",
    )
    expected = [
        (g, a + 1, b - 1)
        for g, values in numbers.items()
        for a, b in pairwise(sorted(values))
        if b - a > 1
    ]
    assert rows(find_gaps(df, ["g"], "n")) == Counter(expected)


def test_connected_components_handles_long_chain_star_self_loop_and_cycle(spark):
    edges = [
        *pairwise(range(-2000, 0)),
        *((1, leaf) for leaf in range(2, 40)),
        (200, 200),
        (300, 301),
        (301, 300),
    ]
    labelled_nodes = connected_components(
        spark.createDataFrame(edges, "src bigint, dst bigint")
    ).collect()
    assert sorted(row.node for row in labelled_nodes) == sorted(
        {node for edge in edges for node in edge}
    )
    assert find_connected_components(
        map(tuple, labelled_nodes)
    ) == find_connected_components(edges)
    assert len({row.component for row in labelled_nodes}) == 4
