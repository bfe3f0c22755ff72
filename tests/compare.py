"""Helpers for comparing results as multisets of rows and running the reference SQL queries."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from geotrail.definitions import definition

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "VARCHAR[]": "array<string>"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per table in ``data_dir``."""
    conn = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
        conn.sql(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return conn


def query_reference_rows(query_name: str, data_dir: str) -> list[tuple]:
    """Run a reference SQL query and return its rows as tuples."""
    with connect(data_dir) as conn:
        return conn.sql(definition(query_name)).fetchall()


def query_reference_records(query_name: str, data_dir: str) -> list[dict]:
    """Run a reference SQL query and return its rows as dicts keyed by column name."""
    with connect(data_dir) as conn:
        relation = conn.sql(definition(query_name))
        return [
            dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
        ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, in ascending order with nulls first."""
    rows = df.select(*columns).orderBy(*columns).collect()
    return [row[0] if len(columns) == 1 else tuple(row) for row in rows]


def get_parquet_mtimes(path: str | Path) -> dict[str, int]:
    """Map the relative path of each Parquet file under ``path`` to its modification time."""
    return {
        str(file.relative_to(path)): file.stat().st_mtime_ns
        for file in Path(path).rglob("*.parquet")
    }


def assert_matches_reference(
    actual_df: DataFrame, query_name: str, data_dir: str
) -> int:
    """Assert that column names, column types and rows match the reference query, and return the row count."""
    with connect(data_dir) as conn:
        relation = conn.sql(definition(query_name))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert actual_df.dtypes == list(
            zip(relation.columns, expected_types, strict=True)
        )
        expected = relation.fetchall()
    assert_same_rows(actual_df, expected)
    return len(expected)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding errors."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        non_float_key = repr(
            ["number" if isinstance(value, float) else value for value in row]
        )
        return non_float_key, [
            (1, 0) if math.isnan(value) else (0, round(value, 6)) for value in floats
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
