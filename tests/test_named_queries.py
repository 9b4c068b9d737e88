"""Validate each named query against its reference SQL in DuckDB, where one is defined."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from clinlake.queries import expected_result_sql, get_queries_by_name
from clinlake.schemas import DECLARED_COLUMNS
from tests.compare import CLUSTER_SETTINGS, assert_same_rows, run_sql
from tests.made_up import write_exports

QUERIES = get_queries_by_name()


@pytest.fixture(scope="module", params=["sample", "dirty", "empty"])
def tables(request, data_dir, dirty_dir, tmp_path_factory):
    """Return a dataset folder and the Spark settings to query it with."""
    if request.param == "sample":
        return data_dir / "sf0.01", {}
    if request.param == "dirty":
        return dirty_dir, CLUSTER_SETTINGS
    return (
        write_exports(
            tmp_path_factory.mktemp("empty"), dict.fromkeys(DECLARED_COLUMNS, [])
        ),
        {},
    )


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield futures for the selected queries, run concurrently in separate sessions to save time."""
    folder, settings = tables

    def run_query(name: str):
        session = spark.newSession()
        for setting, value in settings.items():
            session.conf.set(setting, value)
        return QUERIES[name](session, str(folder)).toArrow()

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    pool = ThreadPoolExecutor(5)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(tables, results, name):
    result = results[name].result()
    if sql := expected_result_sql(name):
        expected = run_sql(tables[0], sql)
        assert result.column_names == expected.column_names
        assert_same_rows(result, expected)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if expected_result_sql(name)]
)
def test_reference_sql_returns_rows_on_dirty_data(dirty_dir, name):
    assert run_sql(dirty_dir, expected_result_sql(name)).num_rows
