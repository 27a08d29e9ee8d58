"""Helpers for comparing the schemas and rows of Spark and DuckDB results."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelfpulse.plans.statements import with_definitions
from shelfpulse.sources.schemas import SCHEMAS


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def query_rows(query: str, data_dir: str | Path) -> list[tuple]:
    """Run a query that may reference the shared SQL definitions and return its sorted rows."""
    return sorted_rows(run_sql(with_definitions(query), data_dir))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples, with timestamps converted to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        [_to_utc(value) for value in column.to_pylist()] for column in table.columns
    ]
    return sorted(zip(*columns), key=_sort_key)


def assert_results_equal(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that both results have the same column names, types and rows."""
    schema = expected.schema
    if isinstance(schema, pa.Schema):
        schema = from_arrow_schema(schema)
    assert actual.schema.simpleString() == schema.simpleString(), (
        actual.dtypes,
        schema,
    )
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def _to_utc(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    non_floats = [value for value in row if not isinstance(value, float)]
    return [
        (0, cell) if isinstance(cell, int) else (1, str(cell), cell is None)
        for cell in non_floats
    ]


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-15)
    return ours == theirs
