"""Test helpers for comparing a job's result with a DuckDB query over the same tables."""

from collections.abc import Iterable
from math import isclose
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from hireloom.schema import DECLARED_SCHEMAS


def run_sql(folder: str, query: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in a folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in DECLARED_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first and floating-point values excluded from the sort key."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [(v is not None, v) for v in row if not isinstance(v, float)],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only the given columns."""
    return sort_rows(df.select(*columns or "*").collect())


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_matches_sql(result: DataFrame, folder: str, query: str) -> None:
    """Assert that the result has the same columns and rows as the query, ignoring row order."""
    columns, expected = run_sql(folder, query)
    actual = collect_sorted_rows(result)
    assert result.columns == columns
    assert len(actual) == len(expected), sort_rows(set(actual) ^ set(expected))[:5]
    mismatches = [
        pair
        for pair in zip(actual, sort_rows(expected), strict=True)
        if not all(map(_values_equal, *pair))
    ]
    assert not mismatches, mismatches[:3]
