"""Test every named query against its reference SQL.

On tables this small, single-threaded query planning dominates the runtime. The selected comparisons
therefore run concurrently in separate Spark sessions, and each test waits for its own result.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fillbook.jobs.history import update_ledger
from fillbook.plans import sql
from fillbook.plans.catalog import named_queries
from fillbook.plans.inputs import LEDGER_PATH_CONF
from fillbook.runtime import session_settings
from fillbook.sources.tables import read_fills
from tests.support.awkward import write_edge_case_tables
from tests.support.compare import assert_matches_sql
from tests.support.plans import LARGE_INPUT_SETTINGS, get_physical_plan

QUERIES = named_queries()
QUERIES_READING_EXECUTIONS = [
    name for name in sql.names() if "read_executions" in QUERIES[name].__code__.co_names
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "Exchange SinglePartition",
)


def compare_queries_concurrently(request, spark, input_dir, settings):
    """Yield a dict of query name to (row count, plan) future for the selected tests that use this fixture."""

    def compare_query(name):
        session = spark.newSession()
        with session_settings(session, settings):
            result_df = QUERIES[name](session, input_dir)
            return assert_matches_sql(result_df, name, input_dir), get_physical_plan(
                result_df
            )

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(compare_query, name)
        for name in (test.callspec.params["name"] for test in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="module")
def ledger(spark, awkward, tmp_path_factory):
    return update_ledger(
        spark, read_fills(spark, awkward), str(tmp_path_factory.mktemp("ledger"))
    ).path


@pytest.fixture(scope="module")
def on_samples(request, spark, data_dir):
    yield from compare_queries_concurrently(
        request, spark, str(data_dir / "sf0.01"), {}
    )


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward):
    yield from compare_queries_concurrently(
        request, spark, awkward, LARGE_INPUT_SETTINGS
    )


@pytest.fixture(scope="module")
def on_ledger(request, spark, awkward, ledger):
    yield from compare_queries_concurrently(
        request, spark, awkward, {LEDGER_PATH_CONF: ledger}
    )


@pytest.mark.parametrize("name", QUERIES_READING_EXECUTIONS)
def test_ledger_backed_reports_match_reference_sql(on_ledger, name):
    on_ledger[name].result()


def test_ledger_backed_report_requires_ledger_but_not_fill_tables(
    spark, ledger, tmp_path
):
    with session_settings(spark, {LEDGER_PATH_CONF: ledger}):
        assert not QUERIES["price_bars"](spark, str(tmp_path)).isEmpty()
    with session_settings(spark, {LEDGER_PATH_CONF: str(tmp_path)}), pytest.raises(
        FileNotFoundError
    ):
        QUERIES["price_bars"](spark, str(tmp_path))


def test_every_reference_sql_has_a_named_query():
    assert set(sql.names()) <= set(QUERIES)
