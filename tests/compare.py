"""Helpers for comparing Spark results with DuckDB results or each other, ignoring row order."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmood.definitions import get_query_sql, with_shared_views


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(statement).to_arrow_table()


def sql_rows(statement: str, data_dir: str) -> list[tuple]:
    """Run a SQL statement, which may reference the shared views, and return its sorted rows."""
    return to_sorted_rows(run_sql(with_shared_views(statement), data_dir))


def to_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 9) if isinstance(v, float) else v) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, comparing floats with a relative tolerance and the rest exactly."""

    def is_equal(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9)
        return a == b

    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(is_equal, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (f.name, f.type.id, getattr(f.type, "value_type", f.type))
            for f in table.schema
        ]

    assert get_column_types(actual) == get_column_types(expected)
    assert_rows_equal(to_sorted_rows(actual), to_sorted_rows(expected))


def assert_matches_sql(result: DataFrame, query, data_dir: str) -> None:
    """Assert that `result` matches the schema and rows of `query`'s reference SQL on `data_dir`."""
    assert_tables_equal(result.toArrow(), run_sql(get_query_sql(query), data_dir))
