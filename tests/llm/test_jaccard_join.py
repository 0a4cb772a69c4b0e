"""Tests that the Jaccard join matches a brute-force all-pairs comparison."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatwatch.llm import jaccard_join as join_module
from beatwatch.llm import jobs
from beatwatch.llm.components import connected_components
from beatwatch.llm.divide_skip import InvertedIndex, merge_skip
from beatwatch.llm.jaccard_join import drop_near_duplicates, jaccard_join
from beatwatch.llm.shared_shingles import ShinglingConfig
from beatwatch.llm.shingles import shingle_sets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_clashing_columns,
    random_text,
    read_stored_rows,
    with_clashing_columns,
    random_words,
)

SMALL_LIMITS = {"common_from": 8, "bucket_postings": 500, "slice_docs": 8}


def get_shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))}
        if words
        else set()
    )


def brute_force_clusters(
    rows: list[tuple], width: int = 5, threshold: str = "0.8"
) -> list[tuple]:
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in shingles}
    n_links = Counter()
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            n_links.update((left, right))
            low, high = sorted((component[left], component[right]))
            component.update(
                {doc_id: low for doc_id, root in component.items() if root == high}
            )
    return sorted(
        (doc_id, len(shingles[doc_id]), component[doc_id], n_links[doc_id])
        for doc_id in shingles
    )


def make_near_duplicate_docs(seed: int) -> list[tuple]:
    """Generate near-duplicates above and below the threshold, a transitive chain, shared boilerplate and edge cases."""
    random = Random(seed)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "two words",
        "TWO\twords ",
        "two words more",
        "a a a a a a a",
        "a a a a a",
        "É",
        "é",
    ]
    for n_words, n_copies in [(200, 60), (60, 25), (30, 10), (900, 4), (12, 6)]:
        original = random_words(random, n_words)
        for _ in range(n_copies):
            copy = original[random.randrange(3) :]
            for _ in range(random.randrange(4)):
                copy[random.randrange(len(copy))] = random.choice("xyz")
            texts.append(" ".join(copy))
    chain = random_words(random, 400)
    footer = random_text(random, 60)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 7)]
    texts += [
        f"{random_text(random, random.randrange(30))} {footer}" for _ in range(60)
    ]
    texts += [" ".join(random_words(random, 60, vocabulary=2)) for _ in range(40)]
    texts += [random_text(random, 50)] * 100
    return list(zip(random.sample(range(-500, 500), len(texts)), texts))


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x1c\u00a0", max_size=30)),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_overlap_counts(texts, width):
    rows, hashes = shingle_sets(
        pa.array(["sliced off", *texts], pa.string())[1:], width
    )
    hashed = [set(hashes[rows == i]) for i in range(len(texts))]
    unhashed = [get_shingles(text, width) for text in texts]
    assert len(hashes) == sum(map(len, unhashed))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@given(
    st.lists(st.tuples(st.sets(st.integers(0, 20), min_size=1), st.integers(1, 4))),
    st.integers(1, 12),
)
def test_merge_skip_returns_all_values_meeting_threshold(weighted, threshold):
    totals = [
        sum(weight for values, weight in weighted if value in values)
        for value in range(21)
    ]
    actual = merge_skip(
        [sorted(values) for values, _ in weighted],
        [weight for _, weight in weighted],
        threshold,
    )
    assert list(zip(*actual)) == [
        (value, total) for value, total in enumerate(totals) if total >= threshold
    ]


@pytest.mark.parametrize("threshold", [1, 150, 330, 420, 1000])
def test_divide_skip_counts_exact_overlaps(threshold):
    random = np.random.default_rng(0)
    sets = [
        random.choice(300, random.integers(1, 300), replace=False) for _ in range(80)
    ]
    query = random.choice(320, 250, replace=False)
    weights = random.integers(1, 4, 250)
    overlaps = [(i, weights[np.isin(query, sets[i])].sum()) for i in range(5, 70)]
    actual = InvertedIndex(sets).search(query, weights, threshold, range(5, 70))
    assert list(zip(*actual)) == [entry for entry in overlaps if entry[1] >= threshold]


def test_connected_components_handles_long_chains_and_large_stars(table):
    chain = Random(0).sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (7, 7),
        (2, 1),
        (1, 2),
    ]
    actual = dict(
        connected_components(table(edges, "a bigint, b bigint"), "a", "b").collect()
    )
    assert actual == {
        2: 1,
        **dict.fromkeys(range(401, 600), 400),
        **dict.fromkeys(range(1001, 1300), 1000),
    }


@pytest.mark.parametrize(
    "shingling, count_links",
    [
        (ShinglingConfig(), False),
        (ShinglingConfig(**SMALL_LIMITS), False),
        (ShinglingConfig(2, 0.5, **SMALL_LIMITS), True),
        (ShinglingConfig(3, 1.0), True),
    ],
)
def test_join_matches_brute_force(table, shingling, count_links):
    rows = make_near_duplicate_docs(shingling.width)
    expected = brute_force_clusters(rows, shingling.width, str(shingling.threshold))
    joined = jaccard_join(table(rows), shingling, count_links=count_links)
    assert sorted(joined.collect()) == [row[: 3 + count_links] for row in expected]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_join_matches_brute_force_without_broadcast(table):
    rows = make_near_duplicate_docs(5)
    joined = jaccard_join(table(rows), ShinglingConfig(**SMALL_LIMITS))
    assert sorted(joined.collect()) == [row[:3] for row in brute_force_clusters(rows)]


def test_large_near_duplicate_cluster_is_connected_at_linear_cost(table, monkeypatch):
    original_search = join_module._search
    row_counts = []

    def search_spy(sliced, shingling):
        row_counts.append(sliced.count())
        return original_search(sliced, shingling)

    monkeypatch.setattr(join_module, "_search", search_spy)
    random = Random(0)
    original, texts = random_words(random, 300), []
    for _ in range(2000):
        edit_positions = random.sample(range(300), 2)
        texts.append(
            " ".join(
                f"e{random.random()}" if i in edit_positions else word
                for i, word in enumerate(original)
            )
        )
    joined = jaccard_join(table(enumerate(texts)), ShinglingConfig(slice_docs=16))
    assert joined.groupBy("component_id").count().collect() == [(0, 2000)]
    assert sum(row_counts) < 10 * 2000


def test_similarity_threshold_is_inclusive(table):
    words = [f"w{i}" for i in range(104)]
    docs = table(
        [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    )
    assert sorted(jaccard_join(docs, count_links=True).collect()) == [
        (1, 100, 1, 1),
        (2, 80, 1, 1),
        (3, 79, 3, 0),
    ]


def test_deduplication_handles_duplicate_ids_null_ids_and_clashing_columns(table):
    text = random_text(Random(0), 100)
    rows = [
        (4, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (9, text),
        (9, text),
        (5, "a"),
        (5, "b"),
        (5, None),
    ]
    rows += [(None, text), (None, text), (6, None), (7, None)]
    docs = with_clashing_columns(table(rows), "component_id", "kept")
    assert sorted(row[:3:2] for row in jaccard_join(docs).collect()) == [
        (2, 2),
        (4, 2),
        (5, 5),
        (6, 6),
        (7, 7),
        (9, 2),
    ]
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and preserves_clashing_columns(
        deduplicated.collect()
    )
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        [rows[1], (5, "b"), *rows[-4:]]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_or_empty_texts_produce_no_links(table, rows):
    assert sorted(
        jaccard_join(table(rows), count_links=True).collect()
    ) == brute_force_clusters(rows)
    assert drop_near_duplicates(table(rows)).count() == len(rows)


def test_job_matches_brute_force_on_sample_corpus(spark, sample_archive):
    expected = brute_force_clusters(
        read_stored_rows(sample_archive, "documents", "doc_id", "text")
    )
    assert sorted(jobs.near_duplicate_components(spark, sample_archive).collect()) == [
        row[:3] for row in expected
    ]
