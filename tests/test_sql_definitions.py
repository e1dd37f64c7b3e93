"""Tests that each query with a SQL definition matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from farehouse.plans.catalog import QUERIES
from farehouse.plans.definitions import read_sql_definition, sql_file
from tests.comparison import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_file(query).exists()]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since each leaves most cores idle on data this small."""
    items = [item for item in request.session.items if item.module is request.module]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in items)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(results, data_dir, name):
    expected = run_sql(data_dir, read_sql_definition(QUERIES[name]))
    assert_same_rows(results[name].result(), expected)
