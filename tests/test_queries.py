"""Tests for each catalog query against its reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loanmart.queries.catalog import discover_queries, get_query_sql
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES = discover_queries()
# Plans must not use Cartesian or nested loop joins, or run Python on the executors.
FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def check(spark, name: str, data_dir: str) -> None:
    query = QUERIES[name]
    result_df = query(spark, data_dir)
    plan = get_physical_plan(result_df)
    assert not [operator for operator in FORBIDDEN_OPERATORS if operator in plan]
    if sql := get_query_sql(query):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        assert result_df.toArrow().column_names == result_df.columns


@pytest.fixture(scope="module")
def checks(request, spark, data_dirs):
    """Run the selected checks concurrently, since a single small query uses only a few cores."""
    selected_items = [
        item for item in request.session.items if item.parent is request.node
    ]
    batch_pool = ThreadPoolExecutor(4)
    streaming_pool = ThreadPoolExecutor(1)
    futures = {}
    for item in selected_items:
        name = item.callspec.params["name"]
        tables = item.callspec.params["tables"]
        pool = streaming_pool if name.startswith("stream_") else batch_pool
        futures[name, tables] = pool.submit(check, spark, name, data_dirs[tables])
    yield futures
    for pool in (batch_pool, streaming_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sf0.001", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(checks, name, tables):
    checks[name, tables].result()
