"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyard.sources.schemas import PUBLISHED_SCHEMAS

SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each published table in the folder."""
    connection = duckdb.connect()
    for table_name in PUBLISHED_SCHEMAS:
        path = Path(folder, f"{table_name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
    return connection


def assert_matches_sql(actual_df: DataFrame, statement: str, folder: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    with connect(folder) as connection:
        expected = connection.sql(statement)
        sql_types = [str(sql_type).lower() for sql_type in expected.types]
        expected_dtypes = [
            (name, SPARK_TYPES.get(t, t))
            for name, t in zip(expected.columns, sql_types)
        ]
        assert (
            actual_df.dtypes == expected_dtypes
        ), f"{actual_df.dtypes} != {expected_dtypes}"
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal within floating-point tolerance, ignoring row order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-8)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_key = tuple(
        "double" if isinstance(value, float) else repr(value) for value in row
    )
    return non_float_key, tuple(value for value in row if isinstance(value, float))
