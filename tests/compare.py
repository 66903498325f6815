"""Helpers for running reference SQL in DuckDB and comparing rows regardless of order."""

from collections.abc import Iterable, Sequence

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from parcelpace.definitions import load_definition, inline_dependencies
from parcelpace.sources import schemas

Rows = DataFrame | Iterable[Sequence]


def connect(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table."""
    connection = duckdb.connect()
    for table in schemas.COLUMNS:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
        )
    return connection


def run_reference_query(source_dir: str, name: str) -> list[tuple]:
    """Run the named query's reference SQL and return its rows."""
    return connect(source_dir).execute(load_definition(name)).fetchall()


def select(source_dir: str, sql: str, *dependencies: str) -> list[tuple]:
    """Run ad hoc SQL with the named SQL definitions available as tables and return its rows."""
    header = "".join(f"-- uses: {name}\n" for name in dependencies)
    return connect(source_dir).execute(inline_dependencies(header + sql)).fetchall()


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def sorted_rows(rows: Rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 5) if isinstance(v, float) else v) for v in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert (
                list(actual_row) == approx_row
            ), f"{actual_row} in place of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"
