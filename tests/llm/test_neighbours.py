"""Tests that nearest-neighbour search over binary-quantised vectors has high recall and returns exact scores."""

import math
from collections import defaultdict

import numpy as np
import pytest

from beatwatch.llm import jobs
from beatwatch.llm.neighbours import CodeBlock, build_index
from tests.llm.support import read_stored_rows, with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<float>"


def validate_and_compute_recall(
    hits: list, vectors: dict[int, list], query_ids: list[int], k: int = 20
) -> float:
    """Validate the scores and ranking of the hits, and return recall@k."""
    hits_by_query = defaultdict(list)
    n_true_positives = 0
    for hit in sorted(hits):
        hits_by_query[hit.query_id].append(hit)
    assert sorted(hits_by_query) == sorted(query_ids)
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id, query_hits in hits_by_query.items():
        scores = dict(zip(vectors, (matrix * np.array(vectors[query_id])).sum(axis=1)))
        del scores[query_id]
        assert [hit.rank for hit in query_hits] == list(range(1, k + 1))
        assert [hit.score for hit in query_hits] == pytest.approx(
            [scores[hit.vec_id] for hit in query_hits], rel=1e-12
        )
        assert query_hits == sorted(
            query_hits, key=lambda hit: (-hit.score, hit.vec_id)
        )
        n_true_positives += len(
            {hit.vec_id for hit in query_hits}
            & set(sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k])
        )
    return n_true_positives / len(hits)


def make_skewed_vectors() -> dict[int, list]:
    """Generate clusters offset from the origin, with widely varying norms. A third of the rows are identical."""
    random = np.random.default_rng(0)
    centres = random.normal(size=(10, 48)) + 1
    vectors = centres[random.integers(10, size=3000)] + random.normal(size=(3000, 48))
    vectors *= random.lognormal(size=(3000, 1))
    vectors[::3] = 20 * centres[0]
    return dict(enumerate(vectors.astype(np.float32).tolist()))


@pytest.mark.parametrize("block_bytes", [16 * 2**20, 2**17])
def test_recall_on_skewed_vectors_across_block_sizes(table, block_bytes):
    vectors = make_skewed_vectors()
    embeddings = with_clashing_columns(
        table(vectors.items(), SCHEMA), "score", "rank", "vector"
    )
    hits = (
        build_index(embeddings)
        .search(embeddings.filter("vec_id % 20 = 0"), block_bytes=block_bytes)
        .collect()
    )
    assert validate_and_compute_recall(hits, vectors, list(range(0, 3000, 20))) >= 0.99


def test_estimates_are_unbiased_and_within_error_bounds(table):
    random = np.random.default_rng(1)
    index = build_index(
        table(enumerate(random.normal(size=(2000, 64)).tolist()), SCHEMA)
    )
    codes = index.codes.toArrow()
    queries = random.normal(size=(50, 64))
    assert {len(code) for code in codes["code"].to_pylist()} == {32}
    estimates, deviations = CodeBlock(index.quantiser, codes).estimate(queries)
    exact = queries @ np.array(codes["vector"].to_pylist()).T
    assert (estimates * exact).sum() / (exact * exact).sum() == pytest.approx(
        1, abs=0.02
    )
    assert (np.abs(estimates - exact) <= 2.5 * deviations).mean() > 0.98
    assert (estimates + 2.5 * deviations >= np.sort(exact)[:, [-20]]).mean() < 0.12


def test_skips_invalid_vectors_and_breaks_ties_by_lowest_id(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_vector_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (4, [-1.0]),
        (None, [5.0, 5.0]),
    ]
    embeddings = table([*valid_vector_rows, *enumerate(invalid_vectors, 10)], SCHEMA)
    index = build_index(embeddings)
    hits = sorted(index.search(embeddings).collect())
    assert [hit.query_id for hit in hits] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 4]
    assert hits[:3] == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert index.search(
        embeddings.filter("vec_id = 3"), k=1, exclude_own=False
    ).collect() == [(3, 1, 3, 5.0)]


@pytest.mark.parametrize("n_rows", [0, 1, 30])
def test_handles_empty_single_vector_and_all_duplicate_inputs(table, n_rows):
    embeddings = table([(vec_id, [3e38, 1.0]) for vec_id in range(n_rows)], SCHEMA)
    hits = build_index(embeddings).search(embeddings.filter("vec_id = 0")).collect()
    assert [hit.vec_id for hit in sorted(hits)] == list(range(1, min(n_rows, 21)))


def test_job_has_high_recall_on_sample_embeddings(spark, sample_archive):
    vectors = dict(
        read_stored_rows(sample_archive, "embeddings", "vec_id", "embedding")
    )
    hits = jobs.nearest_embeddings(spark, sample_archive).collect()
    assert (
        validate_and_compute_recall(
            hits, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0]
        )
        >= 0.99
    )
