"""Helpers for comparing Spark results with expected rows from DuckDB or a test."""

import math
from collections.abc import Iterable
from itertools import compress, zip_longest
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def open_snapshot(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    for table_path in Path(snapshot_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def query_snapshot(snapshot_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against a snapshot and return all rows."""
    with open_snapshot(snapshot_dir) as connection:
        return connection.execute(query).fetchall()


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, in a sort order that is robust to floating-point error."""
    rows = result.collect() if isinstance(result, DataFrame) else result
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match in any order, counting duplicates and allowing float tolerance."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip_longest(actual, expected, fillvalue=()):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            matches
        ), f"{actual_row} is not {expected_row} ({len(actual)} rows, {len(expected)} expected)"


def assert_matches_sql(result: DataFrame, snapshot_dir: str, query: str):
    """Assert that `result` has the same column names, types and rows as the DuckDB query."""
    with open_snapshot(snapshot_dir) as connection:
        relation = connection.sql(query)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert result.dtypes == list(zip(relation.columns, types))
        assert_same_rows(result, relation.fetchall())


def _sort_key(row: tuple) -> tuple:
    is_inexact = [isinstance(value, float) and math.isfinite(value) for value in row]
    exact = ["" if inexact else repr(value) for value, inexact in zip(row, is_inexact)]
    return exact, list(compress(row, is_inexact))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right
