"""Find similar document pairs (links) within a *tile*: at most two slices of the documents assigned to one cell."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from beatwatch.llm.batches import release_memory
from beatwatch.llm.divide_skip import InvertedIndex
from beatwatch.llm.shared_shingles import TOKEN_DTYPE, select_prefix_tokens

TILE_KEYS = ("cell", "low_slice", "high_slice")
TILE_LINKS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "root": pa.int64(), "n_links": pa.int64()}
)

_ROWS_PER_BATCH = 10_000


class TileMember(NamedTuple):
    """A document in one of its tiles, representing ``n_copies`` documents."""

    cell: int
    low_slice: int
    high_slice: int
    n_shingles: int
    doc_id: int
    own_slice: int
    n_copies: int
    tokens: bytes


def search_tiles(
    similarity: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find links among ``TileMember`` rows sorted by tile, size and id, and yield ``TILE_LINKS_SCHEMA`` batches."""
    members = (
        TileMember(*row)
        for batch in batches
        for row in zip(*batch.to_pydict().values())
    )
    rows = []
    for _, tile in groupby(members, attrgetter(*TILE_KEYS)):
        if len(tile := list(tile)) > 1:
            rows += _summarise_links(tile, similarity)
        if len(rows) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(rows, TILE_LINKS_SCHEMA)
            rows = []
    yield pa.RecordBatch.from_pylist(rows, TILE_LINKS_SCHEMA)
    release_memory()


def _summarise_links(tile: Sequence[TileMember], similarity: Fraction) -> list[dict]:
    """Return each linked member's matching document count and the minimum id of its connected component in the tile."""
    roots = np.array([member.doc_id for member in tile])
    n_copies = np.array([member.n_copies for member in tile])
    n_links = np.zeros(len(tile), np.int64)
    for query, matches in _find_links(tile, similarity):
        n_links[query] += n_copies[matches].sum()
        n_links[matches] += n_copies[query]
        linked_roots = np.append(roots[matches], roots[query])
        if linked_roots.min() < linked_roots.max():
            roots[np.isin(roots, linked_roots)] = linked_roots.min()
    return [
        {"doc_id": tile[i].doc_id, "root": roots[i], "n_links": n_links[i]}
        for i in np.flatnonzero(n_links)
    ]


def _find_links(
    tile: Sequence[TileMember], similarity: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each member's index with its matches among the later (so no smaller) members of the opposite slice."""
    cell, low, high = attrgetter(*TILE_KEYS)(tile[0])
    token_sets = [np.frombuffer(member.tokens, TOKEN_DTYPE) for member in tile]
    sizes = np.array([member.n_shingles for member in tile])
    slices = np.array([member.own_slice for member in tile])
    n_shared = np.array([tokens["weight"].sum() for tokens in token_sets], np.int64)
    overlap_ratio = similarity / (1 + similarity)

    def meets_threshold(overlap: np.ndarray, combined_size: np.ndarray) -> np.ndarray:
        return (
            overlap * overlap_ratio.denominator
            >= combined_size * overlap_ratio.numerator
        )

    for query_slice, index_slice in {(low, high), (high, low)}:
        queries = np.flatnonzero(
            (slices == query_slice) & meets_threshold(n_shared, 2 * sizes)
        )
        if not len(queries):
            continue
        indexed = np.flatnonzero(
            (slices == index_slice)
            & meets_threshold(n_shared, sizes + sizes[queries[0]])
        )
        indexed = indexed[indexed > queries[0]]
        if not len(indexed):
            continue
        index = InvertedIndex([token_sets[i]["token"] for i in indexed])
        starts = np.searchsorted(indexed, queries, "right")
        max_sizes = sizes[queries] * similarity.denominator // similarity.numerator
        stops = np.searchsorted(sizes[indexed], max_sizes, "right")
        for query, candidates in zip(queries.tolist(), map(range, starts, stops)):
            if not candidates:
                continue
            tokens = token_sets[query]
            min_overlap = math.ceil(
                overlap_ratio * int(sizes[query] + sizes[indexed[candidates.start]])
            )
            prefix = select_prefix_tokens(tokens, min_overlap)
            if cell not in prefix["cell"]:
                continue
            matches, overlaps = index.search(
                tokens["token"],
                tokens["weight"].astype(np.int64),
                min_overlap,
                candidates,
            )
            matches = matches[
                meets_threshold(overlaps, sizes[query] + sizes[indexed[matches]])
            ]
            matches = matches[
                prefix["cell"][index.holds(prefix["token"], matches).argmax(axis=0)]
                == cell
            ]
            if len(matches):
                yield query, indexed[matches]
