"""Test that every query with a SQL equivalent matches DuckDB on the provided, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starmill.queries.listing import all_queries, get_equivalent_sql
from tests.comparison import assert_matches_sql

QUERIES = all_queries()
CASES = [
    (name, dataset)
    for dataset in ("given", "odd", "empty")
    for name, query in QUERIES.items()
    if get_equivalent_sql(query)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Yield a future per selected comparison. They run concurrently as each is too small to keep the cores busy."""

    def compare(name: str, dataset: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[dataset]),
            get_equivalent_sql(QUERIES[name]),
            data_dirs[dataset],
        )

    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare, *case) for case in selected}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_equivalent_sql(comparisons, case):
    comparisons[case].result()


def test_every_query_has_a_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
