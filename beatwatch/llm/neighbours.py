"""Nearest neighbour search by inner product, using randomly rotated one-bit codes (RaBitQ; Gao and Long, SIGMOD 2024).

Each vector's residual from the centroid is randomly rotated and quantised to its sign bits. Together with three
scalars, these bits give an unbiased estimate of any inner product and an error bound. A vector is rescored exactly
only if its upper bound reaches the k-th best exact score known so far.

The index and the queries are both partitioned into bounded-size blocks. Each pair of an index block and a query block
(a tile) is searched independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from beatwatch.llm.batches import concat_ranges, find_run_boundaries
from beatwatch.llm.rows import n_shuffle_partitions, deduplicate_by_id
from beatwatch.workspace import materialize_to_parquet

_CODES_SCHEMA = (
    "id bigint, vector {}, code binary, radius double, alignment double, shift double"
)
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_VALUES_PER_BATCH = 2**21


class Quantiser(NamedTuple):
    """The centroid and a random matrix with orthonormal rows that projects residuals to one coordinate per bit."""

    centroid: np.ndarray
    rotation: np.ndarray

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised, rotated residuals of ``vectors`` and their distances from the centroid."""
        residuals = vectors - self.centroid
        radii = np.linalg.norm(residuals, axis=1)
        return (residuals / np.where(radii > 0, radii, 1)[:, None]).astype(
            np.float32
        ) @ self.rotation, radii

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to rows of a float64 matrix, truncated or zero-padded to the centroid's dimension."""
        lengths = vectors.value_lengths().to_numpy()
        values = vectors.flatten().to_numpy()
        matrix = np.zeros((len(lengths), lengths.max(initial=len(self.centroid))))
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
        return matrix[:, : len(self.centroid)]


@dataclass(frozen=True)
class VectorIndex:
    """A RaBitQ index. ``codes`` has one row per vector: ``id``, ``vector``, the packed ``code`` and three scalars.

    ``radius`` is the distance from the centroid, ``alignment`` the cosine similarity between the residual and its
    code, and ``shift`` the inner product of the residual with the centroid.
    """

    quantiser: Quantiser
    codes: DataFrame

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        *,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        exclude_own: bool = True,
        confidence: float = 2.5,
        block_bytes: int = 16 * 2**20,
    ) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score`` for each query's approximate top ``k``.

        ``confidence`` is the width of the error bound in standard deviations; higher values improve recall but rescore
        more vectors. ``exclude_own`` excludes self-matches by id. Ties go to the smaller id, and if there are fewer
        than ``k`` candidates all are returned. Queries are validated and deduplicated as in ``build_index``.
        """
        valid_queries = _select_valid_vectors(queries, id_col, vector_col)
        n_queries = valid_queries.count()
        n_vectors = self.codes.count()
        block_rows = max(1, block_bytes // (8 * len(self.quantiser.centroid)))
        n_index_blocks = max(1, math.ceil(n_vectors / block_rows))
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        n_query_blocks = math.ceil(
            max(n_queries / block_rows, n_cores / n_index_blocks)
        )

        def hash_to_block(n_blocks: int) -> Column:
            return pmod(xxhash64("id"), lit(n_blocks))

        def explode_blocks(n_blocks: int) -> Column:
            return explode(sequence(lit(0).cast("bigint"), lit(n_blocks - 1)))

        def group_by_tile(df: DataFrame, index_block: Column, query_block: Column):
            tiled = df.withColumn("index_block", index_block).withColumn(
                "query_block", query_block
            )
            tile_cols = ("index_block", "query_block")
            return tiled.repartition(n_shuffle_partitions(df), *tile_cols).groupBy(
                *tile_cols
            )

        search_tile = partial(_search_tile, self.quantiser, k, exclude_own, confidence)
        hits = (
            group_by_tile(
                self.codes,
                hash_to_block(n_index_blocks),
                explode_blocks(n_query_blocks),
            )
            .cogroup(
                group_by_tile(
                    valid_queries,
                    explode_blocks(n_index_blocks),
                    hash_to_block(n_query_blocks),
                )
            )
            .applyInArrow(
                lambda codes, tile_queries: search_tile(codes, tile_queries),
                from_arrow_schema(_HITS_SCHEMA),
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
            col("rank") <= k
        )


def build_index(
    vectors: DataFrame,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    min_bits: int = 256,
    seed: int = 0,
) -> VectorIndex:
    """Build an index of mean-centred vectors, encoded with one bit per dimension and at least ``min_bits`` bits.

    Vectors that are null, empty or all zero, have a null or non-finite component, or have a null id are dropped. Rows
    are deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. Other columns are ignored,
    and empty input gives an empty index.
    """
    valid_vectors = _select_valid_vectors(vectors, id_col, vector_col)
    means = (
        valid_vectors.select(posexplode("vector"))
        .groupBy("pos")
        .agg(avg("col"))
        .collect()
    )
    centroid = np.array([mean for _, mean in sorted(means)] or [0.0])
    n_bits = 64 * math.ceil(max(min_bits, len(centroid)) / 64)
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_bits, len(centroid)))
    )
    quantiser = Quantiser(centroid, rotation.T.astype(np.float32))
    schema = _CODES_SCHEMA.format(
        valid_vectors.schema["vector"].dataType.simpleString()
    )
    return VectorIndex(
        quantiser,
        materialize_to_parquet(
            valid_vectors.mapInArrow(partial(_encode, quantiser), schema)
        ),
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_finite = forall(
        vector_col, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    valid_vectors = df.where(is_finite & exists(vector_col, lambda value: value != 0))
    return deduplicate_by_id(valid_vectors, id_col, vector_col).withColumnRenamed(
        "value", "vector"
    )


def _encode(
    quantiser: Quantiser, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = quantiser.matrix(batch["vector"])
        directions, radii = quantiser.directions(vectors)
        alignments = np.abs(directions).sum(axis=1, dtype=np.float64) / math.sqrt(
            directions.shape[1]
        )
        yield pa.record_batch(
            {
                "id": batch["id"],
                "vector": batch["vector"],
                "code": pa.array(
                    [code.tobytes() for code in np.packbits(directions > 0, axis=1)],
                    pa.binary(),
                ),
                "radius": radii,
                "alignment": np.where(radii > 0, np.minimum(alignments, 1), 1),
                "shift": (vectors - quantiser.centroid) @ quantiser.centroid,
            }
        )


class CodeBlock:
    """An index block, unpacked for vectorised inner product estimation."""

    def __init__(self, quantiser: Quantiser, codes: pa.Table):
        self._quantiser = quantiser
        n_bits = quantiser.rotation.shape[1]
        radii, alignments, self._shifts = (
            codes[name].to_numpy() for name in ("radius", "alignment", "shift")
        )
        bits = np.unpackbits(
            np.frombuffer(b"".join(codes["code"].to_pylist()), np.uint8)
        ).reshape(-1, n_bits)
        self._signs = np.array([-1, 1], np.float32)[bits].T
        self._scales = radii / alignments / math.sqrt(n_bits)
        self._deviations = (
            radii * np.sqrt(1 / alignments**2 - 1) / math.sqrt(n_bits - 1)
        )

    def estimate(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product of each query-vector pair and a bound on its standard deviation."""
        directions, radii = self._quantiser.directions(queries)
        estimates = (directions @ self._signs) * self._scales
        estimates *= radii[:, None]
        estimates += self._shifts
        estimates += (queries @ self._quantiser.centroid)[:, None]
        return estimates, np.outer(radii, self._deviations)


def _search_tile(
    quantiser: Quantiser,
    k: int,
    exclude_own: bool,
    confidence: float,
    codes: pa.Table,
    queries: pa.Table,
) -> pa.Table:
    """Return the top ``k`` hits in one index block for each query in one query block."""
    if not len(codes) or not len(queries):
        return _HITS_SCHEMA.empty_table()
    codes = codes.sort_by("id")
    ids = codes["id"].to_numpy()
    vectors = quantiser.matrix(codes["vector"].combine_chunks())
    block = CodeBlock(quantiser, codes)
    n_seeds = min(k + 1, len(ids))
    hits = []
    for batch in queries.to_batches(max(1, _VALUES_PER_BATCH // len(ids))):
        query_ids = batch["id"].to_numpy()
        query_vectors = quantiser.matrix(batch["vector"])
        estimates, deviations = block.estimate(query_vectors)
        # Seed the pruning threshold with k + 1 candidates, since one may be a self-match.
        seeds = np.argpartition(estimates, -n_seeds, axis=1)[:, -n_seeds:]
        seed_scores = _exact_scores(
            query_vectors,
            np.arange(len(query_vectors)).repeat(n_seeds),
            vectors,
            seeds.ravel(),
        )
        is_candidate = (
            estimates + confidence * deviations
            >= seed_scores.reshape(-1, n_seeds).min(axis=1)[:, None]
        )
        np.put_along_axis(is_candidate, seeds, True, axis=1)
        if exclude_own:
            is_candidate &= query_ids[:, None] != ids

        rows, columns = np.nonzero(is_candidate)
        scores = _exact_scores(query_vectors, rows, vectors, columns)
        boundaries = find_run_boundaries(rows)
        top_k = np.lexsort((-scores, rows))[
            concat_ranges(boundaries[:-1], np.minimum(np.diff(boundaries), k))
        ]
        hits.append(
            pa.record_batch(
                [query_ids[rows[top_k]], ids[columns[top_k]], scores[top_k]],
                schema=_HITS_SCHEMA,
            )
        )
    return pa.Table.from_batches(hits, _HITS_SCHEMA)


def _exact_scores(
    queries: np.ndarray, rows: np.ndarray, vectors: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute exact inner products, summing each pair separately and in the same order so equal vectors tie exactly."""
    scores = np.empty(len(rows))
    batch_size = max(1, _VALUES_PER_BATCH // 16 // vectors.shape[1])
    for start in range(0, len(rows), batch_size):
        batch_slice = slice(start, start + batch_size)
        scores[batch_slice] = (
            queries[rows[batch_slice]] * vectors[columns[batch_slice]]
        ).sum(axis=1)
    return scores
