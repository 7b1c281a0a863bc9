"""Assertions that compare job output with reference results from DuckDB or plain Python."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.builders import TABLES

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "DOUBLE[]": "array<double>",
    "INTEGER": "int",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table.name}.parquet")
        connection.execute(f"CREATE VIEW {table.name} AS FROM '{path}'").fetchall()
    return connection


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so rounding errors cannot reorder rows that differ in those values."""
    exact_values = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_equal(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows are equal ignoring order, comparing floats within a relative or absolute tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        is_equal = len(left) == len(right) and all(
            _values_equal(*pair, tolerance) for pair in zip(left, right)
        )
        assert is_equal, f"got {left!r:.300}, expected {right!r:.300}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the DuckDB result of ``query``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in expected.types]
        schema = list(zip(expected.columns, types))
        assert actual.dtypes == schema, f"got {actual.dtypes}, expected {schema}"
        assert_same_rows(actual, expected.fetchall())
