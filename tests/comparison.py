"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from daybook.sources.schemas import SCHEMAS

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')")
    return connection


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB result, ignoring row order."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [str(dtype).lower() for dtype in expected.types]
        assert result_df.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, types)
        ]
        assert_same_rows(result_df.collect(), expected.fetchall())


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for found, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(found) == len(wanted), f"{found} has other columns than {wanted}"
        assert all(map(_values_match, found, wanted)), f"{found} differs from {wanted}"


def _sort_key(row: tuple) -> tuple:
    return tuple(
        repr(round(value, 6) if isinstance(value, float) else value) for value in row
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
