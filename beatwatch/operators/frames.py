"""DataFrame utilities shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_EPOCH = datetime.fromtimestamp(0, UTC)


class TimeSpan(NamedTuple):
    """A time interval with inclusive bounds."""

    start: datetime
    end: datetime

    def overlaps(self, start_col: str, end_col: str) -> Column:
        """Build an overlap predicate on two timestamp columns. It uses literals so scans can skip row groups."""
        return (col(end_col) >= self.start) & (col(start_col) <= self.end)


def prevent_filter_pushdown(rows: DataFrame, *columns: str) -> DataFrame:
    """Prevent downstream filters from recomputing the given expensive columns.

    Spark pushes a filter below a projection by inlining the projection's expressions, which would parse or
    score a row again for every reference. It never pushes a filter below the generator that produces the column.
    Filters on other columns are still pushed down to the scan.
    """
    other_cols = [name for name in rows.columns if name not in columns]
    return rows.select(*other_cols, inline(array(struct(*columns))))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name, based on ``name``, that does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as report groups. Reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return create_literal_df(spark, [], schema)


def fill_missing_groups(
    report: DataFrame, groups: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Ensure the report has a row for each of ``groups``. Added rows have 0 in ``count_cols`` and null elsewhere."""
    join_keys = [name for name in groups.columns if name in report.columns]
    return groups.join(report, join_keys, "left").fillna(0, list(count_cols))


def get_time_span(rows: DataFrame, start_col: str, end_col: str) -> TimeSpan | None:
    """Return the UTC span from the earliest ``start_col`` to the latest ``end_col``, or None for empty input."""
    start_micros, end_micros = rows.agg(
        unix_micros(F.min(start_col)), unix_micros(F.max(end_col))
    ).first()
    if start_micros is None:
        return None
    return TimeSpan(
        _EPOCH + timedelta(microseconds=start_micros),
        _EPOCH + timedelta(microseconds=end_micros),
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
