"""Compare a job's result with a DuckDB reference query."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from cuadre.sources.schemas import SCHEMAS

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the source tables registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(source, f"{table}.parquet")
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_rows(rows: list) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        exact_values = [value for value in row if not isinstance(value, float)]
        return [
            str(value + 0 if hasattr(value, "quantize") else value)
            for value in exact_values
        ] + [repr(row)]

    return sorted(
        map(tuple, rows),
        key=lambda row: ([value is None for value in row], sort_key(row)),
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that both lists contain the same rows, including duplicates, in any order."""
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result: DataFrame, sql: str, source: str) -> int:
    """Assert that column names, types and rows match `sql` run on the source tables, and return the row count."""
    with connect(source) as connection:
        expected = connection.sql(sql)
        types = [str(column_type).lower() for column_type in expected.types]
        expected_dtypes = [
            (name, _SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, types)
        ]
        assert (
            result.dtypes == expected_dtypes
        ), f"{set(result.dtypes) ^ set(expected_dtypes)}"
        rows = result.collect()
        assert_same_rows(rows, expected.fetchall())
    return len(rows)
