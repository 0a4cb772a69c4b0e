"""Reduce each document to the shingles that it shares with others, which is all that a similarity join needs.

An inverted index of the corpus is built once. Shingles unique to one document are only counted. Shingles that occur in
exactly the same documents have the same posting list, so they are merged into one *token* weighted by their count: two
near-duplicates of any length then share about one token. Postings are shuffled as packed arrays, in buckets of
bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from beatwatch.functions.draws import uniform
from beatwatch.llm.batches import (
    slice_by_bytes,
    mix64,
    pack_binary,
    concat_ranges,
    release_memory,
    find_run_boundaries,
    unpack_binary,
)
from beatwatch.llm.rows import n_shuffle_partitions, limit_arrow_batch_size
from beatwatch.llm.shingles import shingle_sets

# A token's cell is the hashed id of a document containing it, so a near-duplicate cluster's tokens share a few cells.
TOKEN_DTYPE = np.dtype([("token", "<u8"), ("cell", "<u4"), ("weight", "<u4")])

# An entry with list_length 0 is a header rather than a token: its weight is the size of the document's shingle set.
_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("list_length", "<u4"), *TOKEN_DTYPE.descr])

_POSTINGS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "shingles": pa.binary(),
        "doc_ids": pa.binary(),
        "sizes": pa.binary(),
    }
)
_ENTRIES_SCHEMA = pa.schema({"bucket": pa.int32(), "entries": pa.binary()})
_PROFILES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "tokens": pa.binary(),
        "cells": pa.list_(pa.int64()),
        "kind": pa.binary(),
        "links_own_kind": pa.bool_(),
    }
)

_TEXT_BYTES_PER_BATCH = 4 * 2**20
_MAX_HOT_SHINGLES = 2**20
_HOT_SHINGLE_SAMPLE_HITS = 16


@dataclass(frozen=True)
class ShinglingConfig:
    """Similarity settings, and tuning limits that affect performance but never the result.

    A shingle in more than about ``common_from`` documents is a hot key, and its posting list is spread across buckets.
    A task indexes about ``bucket_postings`` postings at a time, and searches two slices of about ``slice_docs``
    documents at a time.
    """

    width: int = 5
    threshold: float = 0.8
    common_from: int = 4096
    bucket_postings: int = 2**20
    slice_docs: int = 128

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def similarity(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


class _HotShingles(NamedTuple):
    """The shingles with very long posting lists, in ascending order, and their cells."""

    shingles: np.ndarray
    cells: np.ndarray

    def positions_in(self, shingles: np.ndarray) -> np.ndarray:
        """Return the indices of the hot ``shingles``. A prefilter on leading bits avoids most binary searches."""
        shift = np.uint64(64 - 20)
        may_be_hot = np.zeros(2**20, dtype=bool)
        may_be_hot[self.shingles >> shift] = True
        candidates = np.flatnonzero(may_be_hot[(shingles >> shift).view(np.int64)])
        nearest = np.searchsorted(self.shingles, shingles[candidates], "right") - 1
        return candidates[self.shingles[nearest] == shingles[candidates]]


def profile_documents(texts: DataFrame, shingling: ShinglingConfig) -> DataFrame:
    """Build a shingle profile for each row of ``texts``, which has a unique ``id`` and a text ``value``.

    Every profile has ``doc_id`` and the shingle set size, ``n_shingles``. A document that shares enough shingles to
    have a match also gets ``tokens``, packed ``TOKEN_DTYPE`` records ordered rarest first; ``cells``, the cells of its
    prefix tokens (any match must contain one of these tokens); and a fingerprint, ``kind``. Documents with the same
    ``kind`` differ only in shingles unique to them, so they have the same matches. ``links_own_kind`` indicates
    whether they also match each other.
    """
    limit_arrow_batch_size(texts.sparkSession)
    n_partitions = n_shuffle_partitions(texts)
    # Conservative estimate: a word and its trailing space seldom take fewer than 5 bytes.
    n_postings = (texts.agg(F.sum(octet_length("value"))).first()[0] or 0) / 5
    n_buckets = n_partitions * max(
        1, math.ceil(n_postings / shingling.bucket_postings / n_partitions)
    )
    common = _find_hot_shingles(texts, shingling)

    def apply_per_bucket(
        df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: pa.Schema
    ) -> DataFrame:
        buckets = df.repartitionById(n_partitions, "bucket").groupBy("bucket")
        return buckets.applyInArrow(
            lambda bucket: _run_and_release_memory(func, bucket),
            from_arrow_schema(schema),
        )

    postings = texts.mapInArrow(
        partial(_postings, shingling.width, common, n_buckets),
        from_arrow_schema(_POSTINGS_SCHEMA),
    )
    entries = apply_per_bucket(
        postings, partial(_build_shared_entries, common, n_buckets), _ENTRIES_SCHEMA
    )
    return apply_per_bucket(
        entries, partial(_build_profiles, shingling.similarity), _PROFILES_SCHEMA
    )


def select_prefix_tokens(tokens: np.ndarray, min_overlap: int) -> np.ndarray:
    """Return the rarest tokens for prefix filtering: any set overlapping by ``min_overlap`` contains at least one."""
    suffix_weights = np.cumsum(tokens["weight"][::-1], dtype=np.int64)
    return tokens[: np.count_nonzero(suffix_weights >= min_overlap)]


def _run_and_release_memory(
    func: Callable[[pa.Table], pa.Table], bucket: pa.Table
) -> pa.Table:
    result = func(bucket)
    release_memory()
    return result


def _find_hot_shingles(texts: DataFrame, shingling: ShinglingConfig) -> _HotShingles:
    """Detect hot shingles from a sample. False positives and false negatives only affect performance."""

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, rows, shingles in _shingle_batches(batches, shingling.width):
            yield pa.record_batch(
                {"shingle": shingles.view(np.int64), "doc_id": doc_ids[rows]}
            )

    hot_shingles = (
        texts.where(
            uniform("common shingles", 0, "id")
            < _HOT_SHINGLE_SAMPLE_HITS / shingling.common_from
        )
        .mapInArrow(emit_occurrences, "shingle bigint, doc_id bigint")
        .groupBy("shingle")
        .agg(count("*").alias("n_docs"), F.min("doc_id").alias("doc_id"))
        .where(col("n_docs") >= min(_HOT_SHINGLE_SAMPLE_HITS, shingling.common_from))
        .orderBy(desc("n_docs"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )
    shingles = hot_shingles["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return _HotShingles(
        shingles[order],
        mix64(hot_shingles["doc_id"].to_numpy()[order]).astype(np.uint32),
    )


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["value"], _TEXT_BYTES_PER_BATCH):
            yield batch["id"][row_slice].to_numpy(), *shingle_sets(
                batch["value"][row_slice], width
            )


def _postings(
    width: int, common: _HotShingles, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition postings by shingle. Hot shingle postings and set sizes are partitioned by document instead.

    The partition key never depends on other rows, so a retried task sends the same content to every bucket.
    """
    for doc_ids, rows, shingles in _shingle_batches(batches, width):
        doc_hashes = mix64(doc_ids)
        partition_keys = shingles.copy()
        hot_indices = common.positions_in(shingles)
        partition_keys[hot_indices] = doc_hashes[rows[hot_indices]]
        sizes = np.zeros(len(doc_ids), _ENTRY_DTYPE)
        sizes["doc_id"], sizes["weight"] = doc_ids, np.bincount(
            rows, minlength=len(doc_ids)
        )
        yield _partition_by_hash(
            partition_keys,
            n_buckets,
            _POSTINGS_SCHEMA,
            shingles=shingles,
            doc_ids=doc_ids[rows],
        )
        yield _partition_by_hash(doc_hashes, n_buckets, _POSTINGS_SCHEMA, sizes=sizes)


def _build_shared_entries(
    common: _HotShingles, n_buckets: int, bucket: pa.Table
) -> pa.Table:
    """Build a bucket's posting lists, and emit an entry per document and shared token, partitioned by document."""
    shingles = unpack_binary(bucket["shingles"], np.uint64)
    order = np.argsort(shingles)
    shingles = shingles[order]
    boundaries = find_run_boundaries(shingles)
    shingles = shingles[boundaries[:-1]]
    lengths = np.diff(boundaries)
    is_shared = lengths > 1
    is_shared[common.positions_in(shingles)] = True
    shingles = shingles[is_shared]
    lengths = lengths[is_shared]
    doc_ids = unpack_binary(bucket["doc_ids"], np.int64)[
        order[concat_ranges(boundaries[:-1][is_shared], lengths)]
    ]
    starts = np.cumsum(lengths) - lengths

    list_entries = np.zeros(len(shingles), _ENTRY_DTYPE)
    doc_hashes = mix64(doc_ids)
    list_entries["token"] = np.add.reduceat(doc_hashes, starts)
    list_entries["cell"] = np.minimum.reduceat(doc_hashes, starts)
    list_entries["list_length"] = lengths
    # A bucket holds only part of a hot shingle's posting list, so the shingle stays a separate token and sorts last.
    hot_indices = common.positions_in(shingles)
    list_entries["token"][hot_indices] = shingles[hot_indices]
    list_entries["cell"][hot_indices] = common.cells[
        np.searchsorted(common.shingles, shingles[hot_indices])
    ]
    list_entries["list_length"][hot_indices] = np.iinfo(np.uint32).max

    _, unique_indices, weights = np.unique(
        list_entries["token"], return_index=True, return_counts=True
    )
    list_entries["weight"][unique_indices] = weights
    entries = np.repeat(list_entries[unique_indices], lengths[unique_indices])
    entries["doc_id"] = doc_ids[
        concat_ranges(starts[unique_indices], lengths[unique_indices])
    ]
    entries = np.concatenate([entries, unpack_binary(bucket["sizes"], _ENTRY_DTYPE)])
    return pa.table(
        _partition_by_hash(
            mix64(entries["doc_id"]), n_buckets, _ENTRIES_SCHEMA, entries=entries
        )
    )


def _build_profiles(similarity: Fraction, bucket: pa.Table) -> pa.Table:
    """Aggregate each document's entries from all posting buckets into its profile."""
    entries = unpack_binary(bucket["entries"], _ENTRY_DTYPE)
    entries = entries[
        np.lexsort((entries["token"], entries["list_length"], entries["doc_id"]))
    ]
    starts = find_run_boundaries(
        entries["doc_id"], entries["list_length"], entries["token"]
    )[:-1]
    weights = np.add.reduceat(entries["weight"], starts)
    entries = entries[starts]
    entries["weight"] = weights
    all_tokens = entries[list(TOKEN_DTYPE.names)].astype(TOKEN_DTYPE)

    boundaries = find_run_boundaries(entries["doc_id"])
    headers = entries[boundaries[:-1]]
    shared_counts = np.add.reduceat(weights, boundaries[:-1]) - headers["weight"]
    profiles = []
    for doc_id, size, n_shared, (start, stop) in zip(
        headers["doc_id"].tolist(),
        headers["weight"].tolist(),
        shared_counts.tolist(),
        pairwise(boundaries.tolist()),
    ):
        profile = {"doc_id": doc_id, "n_shingles": size}
        min_overlap = -(-size * similarity.numerator // similarity.denominator)
        if n_shared >= min_overlap > 0:
            tokens = all_tokens[start + 1 : stop]
            profile["tokens"] = tokens.tobytes()
            profile["cells"] = sorted(
                set(select_prefix_tokens(tokens, min_overlap)["cell"].tolist())
            )
            profile["kind"] = xxhash.xxh3_128_digest(
                size.to_bytes(8) + profile["tokens"]
            )
            profile["links_own_kind"] = n_shared >= similarity * (2 * size - n_shared)
        profiles.append(profile)
    return pa.Table.from_pylist(profiles, _PROFILES_SCHEMA)


def _partition_by_hash(
    hashes: np.ndarray, n_buckets: int, schema: pa.Schema, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition ``columns`` into one row of packed values per non-empty bucket. Other fields are null.

    A large corpus has more buckets than a batch has postings, so this function must not loop over the buckets.
    """
    buckets = (
        (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    ).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    boundaries = find_run_boundaries(buckets[order])
    fields = {name: pa.nulls(len(boundaries) - 1, pa.binary()) for name in schema.names}
    fields["bucket"] = pa.array(buckets[order[boundaries[:-1]]], pa.int32())
    fields.update(
        (name, pack_binary(values[order], boundaries))
        for name, values in columns.items()
    )
    return pa.record_batch(fields, schema=schema)
