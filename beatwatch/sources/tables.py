"""Parquet output tables. All writes are idempotent, so retrying after a failure does not create duplicates."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from beatwatch.filesystem import StoragePath
from beatwatch.functions.times import period_index
from beatwatch.operators.frames import create_empty_df
from beatwatch.session import changed_settings
from beatwatch.sources.writers import is_complete, overwrite_writer

_KEY_METADATA = {"is_key": True}
_SENTINEL_VERSION = -1

# A version qualifies for compaction once the total size of later versions reaches this fraction of its size.
_COMPACTION_RATIO = 0.5

# Stateful streaming disables adaptive query execution, so Spark ignores rebalance hints and every task writes a file
# per period. Enable it without coalescing, so partitions are only split and write tasks stay small.
_REBALANCING_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table with ``rows`` and return its new contents."""
    overwrite_writer(rows, path, partition_by).parquet(path)
    return read_table(rows.sparkSession, path, rows.schema)


def write_once(
    spark: SparkSession, compute: Callable[[], DataFrame], path: str
) -> DataFrame:
    """Compute and write a table unless a previous run completed it, and return its contents."""
    if not is_complete(spark, path):
        overwrite_writer(compute(), path).parquet(path)
    return spark.read.parquet(path)


def write_batch(
    rows: DataFrame, path: str, batch_no: int, partition_by: Sequence[str] = ()
) -> None:
    """Write a micro-batch to its own partitions, which are overwritten if the batch is retried."""
    writer = rows.withColumn("batch_no", lit(batch_no)).write.partitionBy(
        *partition_by, "batch_no"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table with columns in ``schema`` order, or return an empty DataFrame if it doesn't exist."""
    if not StoragePath(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all micro-batches written by ``write_batch``, including the ``batch_no`` column."""
    return read_table(spark, path, StructType(list(schema)).add("batch_no", "long"))


def read_batch(
    spark: SparkSession, path: str, schema: StructType, batch_no: int
) -> DataFrame:
    """Read one micro-batch written by ``write_batch`` without ``partition_by``. Other partitions aren't listed."""
    return read_table(spark, f"{path}/batch_no={batch_no}", schema)


class TimePartitionedTable:
    """A streaming output table partitioned by ``sent_at`` period to allow partition pruning."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, period_seconds: int
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.period_seconds = period_seconds

    def add(self, rows: DataFrame, batch_no: int) -> None:
        """Write a micro-batch, overwriting any previous attempt. Skewed periods are split across tasks."""
        bucketed_df = rows.withColumn(
            "period_no", period_index(col("sent_at"), self.period_seconds)
        )
        with changed_settings(rows.sparkSession, _REBALANCING_SETTINGS):
            write_batch(
                bucketed_df.hint("rebalance", "period_no"),
                self.path,
                batch_no,
                ["period_no"],
            )

    def read(self, period_indices: Iterable[int]) -> DataFrame:
        """Read the given periods, including the ``period_no`` column, without listing other partitions."""
        requested_paths = (f"{self.path}/period_no={index}" for index in period_indices)
        existing_paths = [
            path for path in requested_paths if StoragePath(self.spark, path).exists()
        ]
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        df = (
            reader.parquet(*existing_paths)
            if existing_paths
            else create_empty_df(self.spark, self.schema)
        )
        return df.withColumn(
            "period_no", period_index(col("sent_at"), self.period_seconds)
        )


class _Version(NamedTuple):
    """A version directory holding the merged changes from version ``first`` through version ``number``."""

    number: int
    first: int

    @property
    def folder(self) -> str:
        suffixes = {_SENTINEL_VERSION: "snapshot", self.number: "changes"}
        return f"{self.number:010d}-" + suffixes.get(
            self.first, f"changes-from-{self.first}"
        )


class KeyedTable:
    """A versioned, single-writer, merge-on-read table with one current row per key.

    Parquet files are immutable, so each version is a new directory, usually holding only the changed rows. Once
    readers have ``compact_from`` directories to merge, the next write compacts the recent ones. A large directory is
    not rewritten until later versions total half its size, so write amplification grows only logarithmically with
    table size. A version becomes visible only once fully written, and the latest write can be retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        compact_from: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.compact_from = compact_from
        self._written: set[_Version] = set()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> KeyedTable:
        """Open the existing table at ``path``, reading its schema and key columns from the files."""
        versions = _list_active_versions(spark, path)
        if not versions:
            raise FileNotFoundError(f"{path} holds no complete version of a table")
        schema = (
            spark.read.parquet(f"{path}/{versions[0].folder}")
            .drop("row_version", "row_deleted")
            .schema
        )
        return cls(
            spark,
            path,
            schema,
            [field.name for field in schema if field.metadata == _KEY_METADATA],
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table state prior to version ``before``. Key filters are pushed down."""
        versions = _list_active_versions(self.spark, self.path, before)
        if not versions:
            return create_empty_df(self.spark, self.schema)
        versioned_df = self._stored(versions)
        current_df = (
            versioned_df
            if len(versions) == 1
            else self._newest(versioned_df).filter("NOT row_deleted")
        )
        return current_df.select(*self.schema.names)

    def next_version(self) -> int:
        versions = _list_active_versions(self.spark, self.path)
        return versions[-1].number + 1 if versions else 0

    def superseded_folders(self) -> list[str]:
        """List obsolete version directories, which the table owner can delete once in-flight reads finish."""
        active = _list_active_versions(self.spark, self.path)
        older_versions = (
            v
            for v in _list_versions(self.spark, self.path)
            if active and v.number < active[-1].number
        )
        return [self._folder(v) for v in older_versions if v not in active]

    def merge(
        self, version: int, upserts_df: DataFrame, deletes_df: DataFrame | None = None
    ) -> None:
        """Delete the rows matching the keys in ``deletes_df``, then upsert ``upserts_df``."""
        prior_versions = _list_active_versions(self.spark, self.path, version)
        if not prior_versions:
            self.replace(version, upserts_df)
            return
        changes_df = _with_version_columns(
            upserts_df.select(*self.schema.names), version, deleted=False
        )
        if deletes_df is not None:
            tombstones_df = _with_version_columns(
                deletes_df.select(*self.key), version, deleted=True
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        versions_to_compact = (
            self._outgrown(prior_versions)
            if len(prior_versions) >= self.compact_from
            else []
        )
        if not versions_to_compact:
            self._write(changes_df, _Version(version, first=version))
            return
        compacted_df = self._newest(
            self._stored(versions_to_compact).unionByName(changes_df)
        )
        if versions_to_compact == prior_versions:
            self.replace(version, compacted_df.filter("NOT row_deleted"))
        else:
            # Retain tombstones because the deleted rows may still exist in an older version.
            self._write(compacted_df, _Version(version, versions_to_compact[0].first))
            self._discard_own_versions(before=version, keep=prior_versions)

    def replace(self, version: int, rows: DataFrame) -> None:
        """Write ``rows`` as a full snapshot. They may be derived from earlier versions of this table."""
        prior_versions = _list_active_versions(self.spark, self.path, version)
        snapshot_df = _with_version_columns(
            rows.select(*self.schema.names), version, deleted=False
        )
        self._write(snapshot_df, _Version(version, _SENTINEL_VERSION))
        self._discard_own_versions(before=version, keep=prior_versions)

    def _outgrown(self, versions: list[_Version]) -> list[_Version]:
        """Return the oldest version that qualifies for compaction and all later versions."""
        sizes = [
            StoragePath(self.spark, self._folder(version)).n_bytes()
            for version in versions
        ]
        eligible_indices = (
            i
            for i, size in enumerate(sizes)
            if sum(sizes[i + 1 :]) >= _COMPACTION_RATIO * size
        )
        return versions[next(eligible_indices, len(versions)) :]

    def _stored(self, versions: Sequence[_Version]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("row_version", "long")
            .add("row_deleted", "boolean")
        )
        return self.spark.read.schema(schema).parquet(*map(self._folder, versions))

    def _newest(self, versioned_df: DataFrame) -> DataFrame:
        key_window = Window.partitionBy(*self.key).orderBy(
            desc("row_version"), "row_deleted"
        )
        return (
            versioned_df.withColumn("row_age", row_number().over(key_window))
            .filter("row_age = 1")
            .drop("row_age")
        )

    def _write(self, rows: DataFrame, version: _Version) -> None:
        if self.next_version() > version.number + 1:
            raise RuntimeError(
                f"{self.path} is already past version {version.number}; was its writer's progress lost?"
            )
        for name in self.key:
            rows = rows.withMetadata(name, _KEY_METADATA)
        overwrite_writer(rows, self._folder(version)).parquet(self._folder(version))
        self._written.add(version)

    def _discard_own_versions(self, before: int, keep: Sequence[_Version]) -> None:
        """Delete older versions written by this instance, except those in ``keep``, which may have active readers."""
        for version in [
            version
            for version in self._written.difference(keep)
            if version.number < before
        ]:
            StoragePath(self.spark, self._folder(version)).delete()
            self._written.remove(version)

    def _folder(self, version: _Version) -> str:
        return f"{self.path}/{version.folder}"


def _list_versions(spark: SparkSession, path: str) -> list[_Version]:
    """List all versions sorted by number. On ties, the one covering the widest version range sorts last."""
    pattern = re.compile(r"(\d+)-(?:(snapshot)|changes(?:-from-(\d+))?)")
    matches = filter(None, map(pattern.fullmatch, StoragePath(spark, path).names()))
    versions = (
        _Version(int(number), _SENTINEL_VERSION if snapshot else int(first or number))
        for number, snapshot, first in map(re.Match.groups, matches)
    )
    return sorted(versions, key=lambda version: (version.number, -version.first))


def _list_active_versions(
    spark: SparkSession, path: str, before: int | None = None
) -> list[_Version]:
    """List the latest committed snapshot and later committed versions not superseded by compaction, oldest first."""
    active: list[_Version] = []
    for version in reversed(_list_versions(spark, path)):
        if (before is None or version.number < before) and is_complete(
            spark, f"{path}/{version.folder}"
        ):
            active.insert(0, version)
            before = version.first
    return active


def _with_version_columns(rows: DataFrame, version: int, *, deleted: bool) -> DataFrame:
    return rows.withColumns(
        {"row_version": lit(version).cast("bigint"), "row_deleted": lit(deleted)}
    )
