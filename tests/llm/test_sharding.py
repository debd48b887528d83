"""Tests for sharding with virtual slots and a versioned slot map."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.sharding import (
    SlotMap,
    SlotMapStore,
    assign_shards,
    line_size_bytes,
    write_shards,
)
from tests.comparison import get_physical_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)


@pytest.fixture
def maps(spark, tmp_path) -> SlotMapStore:
    return SlotMapStore(spark, str(tmp_path / "maps"))


def make_records(spark, count: int) -> DataFrame:
    return spark.range(count).selectExpr(
        "id AS doc_id", "repeat('é', int(pow(2, id % 11))) AS text"
    )


def compute_skew_ratio(df: DataFrame, slot_map: SlotMap) -> float:
    shard_sizes = dict(
        assign_shards(df, slot_map)
        .groupBy("shard")
        .agg(F.sum(line_size_bytes("text")))
        .collect()
    ).values()
    assert len(shard_sizes) == slot_map.shards
    return max(shard_sizes) / min(shard_sizes)


def test_resharding_moves_only_required_slots(spark, maps):
    df = make_records(spark, 20_000)
    initial_map, scaled_out_map, scaled_in_map = (
        maps.rebalance(df, shard_count, size=line_size_bytes("text"))
        for shard_count in (16, 17, 12)
    )
    assert (
        max(
            compute_skew_ratio(df, slot_map)
            for slot_map in (initial_map, scaled_out_map, scaled_in_map)
        )
        < 1.011
    )
    assert {
        scaled_out_map.shard_of[slot]
        for slot in scaled_out_map.moved_since(initial_map)
    } == {16}
    assert (
        min(
            scaled_out_map.shard_of[slot]
            for slot in scaled_in_map.moved_since(scaled_out_map)
        )
        == 12
    )
    assert [maps.read(1), maps.read(2), maps.read()] == [
        initial_map,
        scaled_out_map,
        scaled_in_map,
    ]


def test_rebalance_updates_slot_map_only_when_skewed(spark, maps, tmp_path):
    initial_map = maps.rebalance(
        make_records(spark, 500), 8, size=line_size_bytes("text")
    )
    assert (
        maps.rebalance(
            make_records(spark, 500).repartition(3), 8, size=line_size_bytes("text")
        )
        == initial_map
    )
    (tmp_path / "maps" / "version=2" / "_temporary").mkdir(parents=True)
    assert maps.read() == initial_map

    larger_df = make_records(spark, 1500)
    rebalanced_map = maps.rebalance(larger_df, 8, size=line_size_bytes("text"))
    assert (
        compute_skew_ratio(larger_df, rebalanced_map)
        < 1.011
        < compute_skew_ratio(larger_df, initial_map)
    )
    assert (
        rebalanced_map.version == 3
        and len(rebalanced_map.moved_since(initial_map)) < 100
    )


def test_positions_are_contiguous_with_nulls_duplicates_and_long_text(
    spark, maps, tmp_path
):
    df = (
        make_documents(spark, [*EDGE_CASE_TEXTS, "x" * 3_000_000])
        .union(make_records(spark, 200))
        .union(make_records(spark, 20))
    )
    df = df.withColumn("doc_id", F.nullif("doc_id", F.lit(3)))
    slot_map = maps.rebalance(df, 4, size=line_size_bytes("text"), slots=64)
    sharded_df = assign_shards(df, slot_map)
    positions_by_shard = defaultdict(list)
    for shard, position in sorted(rows(sharded_df, "shard", "position").elements()):
        positions_by_shard[shard].append(position)
    assert all(
        positions == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )
    assert rows(sharded_df, "doc_id", "text") == rows(df)
    assert rows(sharded_df) == rows(assign_shards(df.repartition(5), slot_map))

    write_shards(df, slot_map, str(tmp_path / "shards"))
    columns = ("doc_id", "text", "shard")
    assert rows(spark.read.parquet(str(tmp_path / "shards")), *columns) == rows(
        sharded_df, *columns
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_rows_are_numbered_and_written_across_multiple_tasks(
    spark, maps, tmp_path, hot_key
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id"))
    skewed_df = session.range(12_000).select("id", skewed_key.alias("doc_id"))
    slot_map = maps.rebalance(skewed_df, 3, size=F.lit(1), slots=512)
    sharded_rows = (
        assign_shards(skewed_df, slot_map)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in sharded_rows).values()) < 12_000 / 8

    write_shards(skewed_df, slot_map, str(tmp_path / "shards"))
    for shard in range(3):
        expected = sorted(
            (row.position, row.id) for row in sharded_rows if row.shard == shard
        )
        parts = [
            pq.read_table(file)
            for file in sorted((tmp_path / "shards").glob(f"shard={shard}/*.parquet"))
        ]
        assert (
            list(
                enumerate(row_id for part in parts for row_id in part["id"].to_pylist())
            )
            == expected
        )
        assert max(map(len, parts)) < 12_000 / 8


def test_preserves_extra_columns_handles_empty_input_and_avoids_python_udfs(
    spark, maps
):
    slot_map = maps.rebalance(make_records(spark, 0), 16, size=line_size_bytes("text"))
    assert Counter(slot_map.shard_of) == dict.fromkeys(range(16), 256)
    assert assign_shards(make_records(spark, 0), slot_map).collect() == []
    sharded_df = assign_shards(
        with_conflicting_columns(make_records(spark, 5)).withColumn(
            "shard", F.lit("old")
        ),
        slot_map,
    )
    assert_conflicting_columns_preserved(sharded_df)
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )
