"""Helpers for comparing Spark results with reference SQL run in DuckDB on the same Parquet data."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillbook.registry import Query
from tillbook.session import map_concurrently

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        source = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{source}'")
    return connection


def assert_query_matches(
    spark: SparkSession, query: Query, sql: str, data_dirs: list[str]
) -> None:
    """Run a query on each data directory concurrently and assert it matches the reference SQL."""

    def check_dataset(data_dir: str) -> None:
        try:
            assert_matches_sql(query(spark, data_dir), sql, data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    map_concurrently(spark, check_dataset, data_dirs)


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring order."""
    expected = connect(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert dict(actual_df.dtypes) == dict(
        zip(expected.columns, expected_types, strict=True)
    )
    assert_same_rows(actual_df.select(expected.columns), expected.fetchall())


def assert_same_rows(actual_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = row == expected_row or all(
            _is_close(a, b) for a, b in zip(row, expected_row, strict=True)
        )
        assert matches, f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value + 0.0:.8g}" if isinstance(value, float) else value for value in row]
    )
