"""Tests for all snapshot queries on sample, edge-case and empty tables, using reference SQL if defined."""

import os
from collections import namedtuple
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from barhouse.cli import QUERY_PACKAGES, get_snapshot_queries
from tests.comparing import assert_matches_sql
from tests.planning import executed_plans

QUERIES = get_snapshot_queries()
STATEMENTS = {
    name: statement
    for package in QUERY_PACKAGES
    if find_spec(f"barhouse.{package}.sql")
    for name in QUERIES
    if (
        statement := getattr(
            import_module(f"barhouse.{package}.sql"), name.upper(), None
        )
    )
}
# These queries report on every declared table or built-in symbol, even if it has no rows.
FIXED_ROW_COUNT_COLUMNS = {
    "declare_tables": "n_rows",
    "weekly_load_restart": "n_rows",
    "builtin_symbol_status": "n_bars",
}
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")

Outcome = namedtuple("Outcome", "rows unscalable_steps")


def run(spark, name, folder):
    """Return a query's result and any unscalable operators in the intermediate plans it executed."""
    session = spark.newSession()
    with executed_plans(session) as plans:
        result = QUERIES[name](session, folder)
    return Outcome(
        result, [op for op in UNSCALABLE_OPERATORS if any(op in plan for plan in plans)]
    )


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries in a thread pool, since they are latency-bound on small tables."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(run, spark, name, request.getfixturevalue(tables))
        for name, tables in dict.fromkeys(cases)
        if tables != "sample_dir" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_query_matches_reference_sql(request, results, name, tables):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(results[name, tables].result().rows, folder, STATEMENTS[name])


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
@pytest.mark.parametrize("tables", ["awkward_dir"])
def test_query_without_reference_sql_handles_edge_cases(results, name, tables):
    assert results[name, tables].result().rows.collect()


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["awkward_dir"])
def test_plan_has_no_cross_join_or_row_at_a_time_udf(results, name, tables, capsys):
    outcome = results[name, tables].result()
    outcome.rows.explain()
    final_plan = capsys.readouterr().out
    assert not outcome.unscalable_steps and not any(
        op in final_plan for op in UNSCALABLE_OPERATORS
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_empty_tables_return_no_rows_or_zero_counts(results, name, tables):
    result = results[name, tables].result().rows
    if name in FIXED_ROW_COUNT_COLUMNS:
        assert result.select(FIXED_ROW_COUNT_COLUMNS[name]).distinct().collect() == [
            (0,)
        ]
    else:
        assert result.collect() == []
