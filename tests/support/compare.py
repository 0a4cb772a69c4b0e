"""Compare results as multisets of rows, ignoring order and allowing a floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

TOLERANCE = 1e-9


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timezone-aware timestamps instead of naive local times."""
    return df.toArrow().to_pylist()


def run_sql(sql: str, archive: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(archive).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, archive: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, archive)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = TOLERANCE,
):
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    rows = collect_records(rows) if isinstance(rows, DataFrame) else rows
    values = [tuple(row.values() if isinstance(row, dict) else row) for row in rows]
    # Sort by non-float columns first, then by floats at increasing precision, so rounding errors can't misalign rows.
    return sorted(
        values, key=lambda row: [_sort_key(row, digits) for digits in (0, 7, 12)]
    )


def _sort_key(value: object, digits: int) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (
            (1, 0)
            if not digits
            else (2,) if math.isnan(value) else (1, round(value, digits))
        )
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(element, digits) for element in value])
    return (1, value)


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    if isinstance(actual, (list, tuple)) and isinstance(expected, Sequence):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    return actual == expected
