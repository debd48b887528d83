"""Test that estimates stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from starmill.plans.estimates import find_heavy_hitters


@pytest.fixture(params=["large", "odd", "empty"])
def data_dir(request, data_dirs) -> str:
    return data_dirs[request.param]


def assert_counts_close(estimated: list, exact: list, key_length: int) -> None:
    estimates_by_key = {tuple(row[:key_length]): row[key_length:] for row in estimated}
    assert len(estimated) == len(exact)
    assert estimates_by_key == {
        row[:key_length]: pytest.approx(row[key_length:], rel=0.05, abs=2)
        for row in exact
    }


def test_find_heavy_hitters_handles_empty_shuffle_partitions(spark, large_tables):
    single_partition_df = spark.range(0, 10, numPartitions=1).selectExpr(
        "string(id % 2) AS key"
    )
    assert sorted(
        find_heavy_hitters(single_partition_df, {"user": "key"}).collect()
    ) == [("user", "0", 5), ("user", "1", 5)]


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    key = F.when(F.col("id") % 190 == 0, "heavy").when(
        F.col("id") % 3 > 0, F.col("id").cast("string")
    )
    heavy_hitters = find_heavy_hitters(
        spark.range(300_000).select(key.alias("key")), {"user": "key"}
    ).collect()
    assert [tuple(row) for row in heavy_hitters] == [
        ("user", "heavy", pytest.approx(300_000 / 190, abs=375))
    ]
