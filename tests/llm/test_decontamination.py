"""Test that the prefix filter finds exactly the same passages as a brute-force sliding-window search."""

import hashlib
import math
import re
from collections import Counter
from random import Random

import pytest

from beatwatch.llm import jobs
from beatwatch.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_clashing_columns,
    random_text,
    uses_python_workers,
    read_stored_rows,
    with_clashing_columns,
    random_words,
)

BENCHMARK = "item_id bigint, text string"


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def ngrams(sequence: tuple, length: int) -> list[tuple]:
    return [
        sequence[start : start + length] for start in range(len(sequence) - length + 1)
    ]


def build_ngram_index(items: list[tuple], overlap: OverlapConfig) -> dict[tuple, set]:
    ngram_index = {}
    for item_id, text in items:
        if tokens := tokenize(text):
            for window in ngrams(tokens, min(overlap.window, len(tokens))):
                ngram_index.setdefault(window, set()).add(item_id)
    return ngram_index


def brute_force_matches(
    text: str | None, ngram_index: dict[tuple, set], overlap: OverlapConfig
) -> tuple[int, set[int], list[str]]:
    def is_match(candidate: tuple, window: tuple) -> bool:
        shingle_size = min(overlap.shingle, len(window))
        matches = [
            a == b
            for a, b in zip(
                ngrams(candidate, shingle_size), ngrams(window, shingle_size)
            )
        ]
        return len(candidate) == len(window) and sum(matches) >= math.ceil(
            overlap.containment * len(matches)
        )

    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for length in {len(window) for window in ngram_index}:
        for start, candidate in enumerate(ngrams(tokens, length)):
            for window in (
                ngram_index
                if overlap.containment < 1
                else ngram_index.keys() & [candidate]
            ):
                if is_match(candidate, window):
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[window]
    return len(tokens), hit_positions, sorted(map(str, item_ids - {None}))


def contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = Random(0)
    long_items = [
        random_words(rng, rng.randint(10, 25), vocabulary=30) for _ in range(8)
    ]
    items = [
        *enumerate(map(" ".join, long_items), 5),
        (5, " ".join(long_items[0])),
        (40, " ".join(long_items[1][:10])),
    ]
    items += [
        (41, "Lone"),
        (42, "two, Words"),
        (43, "École of five short words"),
        (44, "ha " * 12),
    ]
    items += [(45, None), (46, "?!"), (47, "ΟΔΟΣ Київ"), (None, "no id here")]
    texts = [
        *EDGE_CASE_TEXTS,
        "LONE",
        "alone",
        "two-words two",
        "words two",
        "école of five short words",
    ]
    texts += ["ha " * 9, "ha " * 40, "ΟΔΟΣ.Київ", "οδος київ", "two\u00a0words"]
    texts += ["(École_of FIVE\nshort words)", "no id here", "of five short words"]
    for _ in range(60):
        passage = rng.choice(long_items)[rng.randrange(4) :][: rng.randint(8, 20)]
        if rng.random() < 0.4:
            passage[rng.randrange(len(passage))] = "changed"
        prefix, suffix = (
            random_words(rng, rng.randrange(8), vocabulary=30) for _ in range(2)
        )
        texts.append(" ".join([*prefix, *passage, *suffix]))
    texts.append(" ".join(texts[-20:]))
    return [
        *enumerate(texts),
        (None, "lone"),
        (None, "clean"),
        (6, "a repeated id"),
        (6, "LONE"),
    ], items


@pytest.mark.parametrize(
    "overlap",
    [
        OverlapConfig(block_bytes=10_000),
        OverlapConfig(window=8, shingle=2, containment=0.7),
    ],
)
def test_mark_contamination_matches_brute_force(table, overlap):
    rows, items = contaminated_corpus()
    docs = with_clashing_columns(table(rows), "n_hit", "item_id", "window")
    marked_rows = mark_contamination(
        docs, with_clashing_columns(table(items, BENCHMARK)), overlap
    ).collect()
    assert Counter(row[:2] for row in marked_rows) == Counter(
        rows
    ) and preserves_clashing_columns(marked_rows)
    for row in marked_rows:
        n_words, hit_positions, item_ids = brute_force_matches(
            row.text, build_ngram_index(items, overlap), overlap
        )
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
            n_words,
            len(hit_positions),
            item_ids,
            bool(hit_positions),
        )
        assert [
            position for span in row.hit_spans for position in range(*span)
        ] == sorted(hit_positions)


def test_drops_contaminated_rows_including_match_at_end_of_long_text(table):
    rows, items = contaminated_corpus()
    rows.append((999, f"{random_text(Random(1), 100_000)} two words"))
    docs = with_clashing_columns(table(rows), "leaks", "contaminated")
    result = drop_contaminated(docs, table(items, BENCHMARK))
    expected = [
        row
        for row in rows
        if not brute_force_matches(
            row[1], build_ngram_index(items, OverlapConfig()), OverlapConfig()
        )[1]
    ]
    assert result.columns == docs.columns and Counter(
        row[:2] for row in result.collect()
    ) == Counter(expected)
    assert rows[-1] not in expected


def test_handles_empty_tables(table):
    assert (
        mark_contamination(table([]), table([(1, "an item")], BENCHMARK)).collect()
        == []
    )
    [row] = mark_contamination(table([(1, "a text")]), table([], BENCHMARK)).collect()
    assert row[2:] == (2, 0, [], [], False)


def test_benchmark_overlap_detects_contamination_in_sample_corpus(
    spark, sample_archive
):
    ngram_index = build_ngram_index(
        read_stored_rows(sample_archive, "benchmark", "item_id", "text"),
        OverlapConfig(),
    )
    expected = []
    for doc_id, text in read_stored_rows(sample_archive, "documents", "doc_id", "text"):
        n_words, hit_positions, item_ids = brute_force_matches(
            text, ngram_index, OverlapConfig()
        )
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    result = jobs.benchmark_overlap(spark, sample_archive)
    assert sorted(result.collect()) == sorted(expected) and any(
        row[-1] for row in expected
    )
    assert not uses_python_workers(result)
