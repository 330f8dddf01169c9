"""Helpers for comparing Spark results with DuckDB results or Python values, ignoring row order."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fillbook.plans import sql
from fillbook.sources.schemas import TABLE_SCHEMAS
from fillbook.sources.tables import table_path


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in ``tables_dir``."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLE_SCHEMAS:
        path = Path(table_path(tables_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def run_duckdb_query(tables_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement and return its column names and rows."""
    with connect_duckdb(tables_dir) as connection:
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, with timestamps in UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a tolerance and other values exactly."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{len(actual)} rows against {len(expected)}\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query_name: str, tables_dir: str) -> int:
    """Assert that a DataFrame matches the result of the query's reference SQL, and return the row count."""
    columns, expected = run_duckdb_query(tables_dir, sql.build_query_sql(query_name))
    assert df.columns == columns
    assert_same_rows(collect_sorted_rows(df), expected)
    return len(expected)


def _sort_key(row: Sequence) -> tuple:
    """Build a sort key that compares floats last, so rounding differences do not misalign rows."""
    exact = [
        (value is not None, _to_comparable(value))
        for value in row
        if not isinstance(value, float | None)
    ]
    return (
        [value is None for value in row],
        exact,
        [value for value in row if isinstance(value, float)],
    )


def _to_comparable(value: object) -> object:
    return repr(value) if isinstance(value, list | dict) else value


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
