"""Compare every exact query with its reference SQL in DuckDB.

The sample dataset exercises the default code paths. In the messy dataset, nearly every key is
treated as a hot key. Small Spark jobs are mostly idle, so comparisons run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from jobledger import queries
from jobledger.queries import sql
from tests.support import assert_matches_sql, get_sample_dir, with_hot_keys


@pytest.fixture(scope="module", params=["sample", "messy"])
def comparisons(request, spark, messy_dir):
    """Submit a comparison per selected query on one dataset and yield the futures by query name."""
    is_messy = request.param == "messy"
    data_dir = messy_dir if is_messy else get_sample_dir("sf0.001")
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [
        case["name"] for case in selected if case["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        assert_matches_sql(
            queries.get_query_registry()[name](spark, data_dir), name, data_dir
        )

    with with_hot_keys(spark, is_messy), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.list_statement_names())
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
