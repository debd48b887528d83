"""Test that multi-stage jobs return the same rows when executors lose shuffle and cached data mid-run."""

import pytest

from starmill.queries import incremental
from starmill.queries.listing import get_equivalent_sql
from tests.comparison import assert_matches_sql
from tests.faults import simulate_executor_loss, losing_executor_data


@pytest.mark.parametrize(
    ("query", "every_seconds"),
    [(incremental.dim_product_incremental, 1)],
)
def test_lost_shuffles_and_caches_are_recomputed(
    spark, data_dirs, large_tables, query, every_seconds
):
    with losing_executor_data(spark, every_seconds):
        result_df = query(spark, data_dirs["odd"])
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, get_equivalent_sql(query), data_dirs["odd"])
