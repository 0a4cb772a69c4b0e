"""Split a corpus into shards of nearly equal byte size using histogram sort. Everything runs as Spark SQL.

Documents are ordered by a hash of their text and then of their id, which randomises the order and keeps duplicates
adjacent. Each pass counts the exact bytes below a set of probe keys, on a table of only keys and sizes, and narrows
the interval containing each splitter. Once all splitters meet the tolerance, the documents are shuffled once.

Additional splitters divide the shards into partitions, one per task. The same passes give the row count below each
splitter, so a shard's slots are numbered without moving the whole shard into a single partition.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
)

from beatwatch.functions.arrays import count_at_most
from beatwatch.functions.draws import random_bits
from beatwatch.llm.rows import json_literal, n_shuffle_partitions
from beatwatch.operators.frames import unique_column_name
from beatwatch.workspace import materialize_to_parquet

_TEXT_BITS, _ID_BITS = 40, 22
_PROBES_PER_INTERVAL = 32

# Partitions only balance the load, so they may deviate by this fraction of their size.
_PARTITION_TOLERANCE = 0.1


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for sharding.

    Each boundary is within ``tolerance`` times the mean shard size of its target, if document sizes allow it.
    """

    n_shards: int = 8
    tolerance: float = 0.001
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_shards < 1 or self.tolerance < 0:
            raise ValueError(
                "n_shards must be positive, and tolerance must not be negative"
            )


class _Boundary(NamedTuple):
    """A sort key, with the cumulative byte and row counts of all smaller keys."""

    key: int
    n_bytes: int
    n_rows: int


class _BoundarySearch(NamedTuple):
    """Search state for a boundary with ``target`` bytes below it, plus or minus ``slack``."""

    target: float
    slack: float
    low: _Boundary
    high: _Boundary

    @property
    def best(self) -> _Boundary:
        return min(
            self.low,
            self.high,
            key=lambda boundary: abs(boundary.n_bytes - self.target),
        )

    def probes(self, max_doc_size: int) -> Sequence[int]:
        """Return the probe keys for the next pass, or an empty sequence once the search is finished."""
        width = self.high.key - self.low.key
        is_single_text = self.low.key >> _ID_BITS == (self.high.key - 1) >> _ID_BITS
        is_unsplittable = width <= 1 or (
            is_single_text and self.high.n_bytes - self.low.n_bytes <= max_doc_size
        )
        if is_unsplittable or abs(self.best.n_bytes - self.target) <= self.slack:
            return ()
        # A power-of-two step aligns probes to text hash boundaries while the interval spans more than one text.
        step = 2 ** max(
            (width // _PROBES_PER_INTERVAL).bit_length(),
            0 if is_single_text else _ID_BITS,
        )
        return (
            self.low.key,
            *range((self.low.key // step + 1) * step, self.high.key, step),
            self.high.key,
        )


class _HistogramBin(NamedTuple):
    least_key: int
    greatest_key: int
    n_bytes: int
    n_rows: int


def assign_shards(
    docs: DataFrame,
    sharding: ShardingConfig = ShardingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` to every row. Slots are consecutive from 0 within each shard.

    A document's size is the UTF-8 byte length of its text (0 if null) plus 1. Identical texts share a shard, unless
    their total size exceeds the largest document and the tolerance can't be met without separating them. Rows with the
    same id and text, null ids included, always share a shard and get adjacent slots. Documents are never split, so
    very long ones, or fewer rows than shards, may leave a shard empty. The result doesn't depend on the partitioning.
    Existing columns with the added names are replaced, and all others are kept. Empty input gives empty output.
    """
    text_hash = shiftrightunsigned(
        random_bits("shard text", sharding.seed, text_col), 64 - _TEXT_BITS
    )
    id_hash = shiftrightunsigned(
        random_bits("shard id", sharding.seed, id_col), 64 - _ID_BITS
    )
    key = shiftleft(text_hash, _ID_BITS) + id_hash
    size = coalesce(octet_length(text_col), lit(0)).cast("bigint") + 1

    n_partitions = n_shuffle_partitions(docs)
    shard_starts, partition_starts = _find_boundaries(
        materialize_to_parquet(docs.select(key.alias("key"), size.alias("size"))),
        sharding,
        n_partitions,
    )
    bounds = sorted({*shard_starts, *partition_starts})
    shard_by_partition = [bisect_right(shard_starts, bound) - 1 for bound in bounds]
    slot_offsets = [
        bound.n_rows - shard_starts[shard].n_rows
        for bound, shard in zip(bounds, shard_by_partition)
    ]

    key_col = unique_column_name(docs, "sort_key")
    partition_col = unique_column_name(docs, "part_no")
    partition_id = _count_at_most([bound.key for bound in bounds], col(key_col)) - 1
    row_in_partition = (
        row_number().over(Window.partitionBy(partition_col).orderBy(key_col, id_col))
        - 1
    )
    return (
        docs.withColumns({key_col: key, "size": size})
        .withColumn(partition_col, partition_id)
        .repartitionById(len(bounds), partition_col)
        .withColumn(
            "slot", _long_array(slot_offsets)[col(partition_col)] + row_in_partition
        )
        .withColumn(
            "shard", _long_array(shard_by_partition)[col(partition_col)].cast("int")
        )
        .drop(key_col, partition_col)
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by shard (``shard=N``)."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def _find_boundaries(
    sizes: DataFrame, sharding: ShardingConfig, n_partitions: int
) -> tuple[list[_Boundary], list[_Boundary]]:
    """Return the start boundaries of the shards and of ``n_partitions`` roughly equal partitions of the corpus."""
    n_bytes, n_rows, max_size = (
        total or 0
        for total in sizes.agg(F.sum("size"), F.count("*"), F.max("size")).first()
    )
    full_range = _Boundary(0, 0, 0), _Boundary(
        2 ** (_TEXT_BITS + _ID_BITS), n_bytes, n_rows
    )
    searches = [
        _BoundarySearch(n_bytes * i / count, n_bytes * tolerance / count, *full_range)
        for count, tolerance in (
            (sharding.n_shards, sharding.tolerance),
            (n_partitions, _PARTITION_TOLERANCE),
        )
        for i in range(count)
    ]
    while probes := sorted(
        {probe for search in searches for probe in search.probes(max_size)}
    ):
        bins = _compute_histogram(sizes, probes)
        searches = [
            _narrow_search(search, search.probes(max_size), bins) for search in searches
        ]
    boundaries = [search.best for search in searches]
    return sorted(boundaries[: sharding.n_shards]), boundaries[sharding.n_shards :]


def _compute_histogram(sizes: DataFrame, probes: Sequence[int]) -> list[_HistogramBin]:
    """Return the non-empty histogram bins in key order, using the probes as bin edges."""
    aggregates = F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    histogram = (
        sizes.withColumn("bin_no", _count_at_most(probes, col("key")))
        .groupBy("bin_no")
        .agg(*aggregates)
    )
    return sorted(_HistogramBin(*row) for row in histogram.drop("bin_no").collect())


def _narrow_search(
    search: _BoundarySearch, probes: Sequence[int], bins: Sequence[_HistogramBin]
) -> _BoundarySearch:
    """Narrow a search to the key range between the two of its probes that bracket its target."""
    low = search.low
    start = bisect_right(bins, (low.key,))
    for probe in probes[1:]:
        range_bins = bins[start : (start := bisect_right(bins, (probe,)))]
        high = _Boundary(
            probe,
            low.n_bytes + sum(b.n_bytes for b in range_bins),
            low.n_rows + sum(b.n_rows for b in range_bins),
        )
        if high.n_bytes >= search.target:
            low = low._replace(key=range_bins[0].least_key)
            high = high._replace(key=range_bins[-1].greatest_key + 1)
            return search._replace(low=low, high=high)
        low = high
    return search


def _count_at_most(sorted_values: Sequence[int], key: Column) -> Column:
    return count_at_most(_long_array(sorted_values), len(sorted_values), key)


def _long_array(values: Sequence[int]) -> Column:
    return json_literal(values, "array<bigint>")
