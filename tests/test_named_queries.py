"""Test named queries against reference SQL on typical and edge-case data, and on empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from barscope.plans.catalog import discover_queries
from tests.comparing import assert_same_rows, run_reference_query

QUERIES = discover_queries()

# Reference SQL files are named after their output, which matches the query name except for these.
STATEMENT_NAMES = {
    "ingest_job": "ingested_bars",
    "feature_job": "market_data",
    "feature_job_from_csv": "market_data_from_csv",
    "feature_job_padded": "padded_market_data",
}
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if name in STATEMENT_NAMES
    or (resources.files("barscope.plans.sql") / f"{name}.sql").is_file()
]

# Expected row counts for queries that return rows even when their input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "ingest_summary": 1,
    "run_metrics": 1,
    "full_job": 1,
    "full_job_from_csv": 1,
    "daily_rerun_job": 2,
    "detector_agreement": 6,
    "detector_recall": 6,
    "report_without_anomalies": 10,
    "threshold_sweep": 27,
}


def run_queries_concurrently(spark, query_names, data_dir):
    """Run queries in a thread pool and yield a mapping of query names to futures.

    A single small query leaves most cores idle. Each query gets its own session because jobs
    create views.
    """

    def run_query(name):
        result_df = QUERIES[name](spark.newSession(), data_dir)
        return (
            result_df.toArrow(),
            result_df._jdf.queryExecution().executedPlan().toString(),
        )

    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


def get_selected_queries(request, test_name):
    """Return the query names selected for the given test in this pytest session."""
    items = [item for item in request.session.items if item.originalname == test_name]
    return dict.fromkeys(item.callspec.params["name"] for item in items)


@pytest.fixture(scope="module", params=["small_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    yield from run_queries_concurrently(
        spark, get_selected_queries(request, "test_matches_its_statement"), tables
    )


@pytest.fixture(scope="module")
def results_without_input(request, spark, empty_tables):
    yield from run_queries_concurrently(
        spark, get_selected_queries(request, "test_runs_on_empty_tables"), empty_tables
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_its_statement(name, tables, results):
    actual, plan = results[name].result()
    assert_same_rows(
        actual, run_reference_query(tables, STATEMENT_NAMES.get(name, name))
    )
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(name, results_without_input):
    actual, _ = results_without_input[name].result()
    assert actual.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
