"""Tests that shards have balanced byte sizes and contiguous slots regardless of data skew or partitioning."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest

from beatwatch.llm import jobs
from beatwatch.llm.sharding import ShardingConfig, assign_shards, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    preserves_clashing_columns,
    physical_plan,
    random_text,
    uses_python_workers,
    read_stored_rows,
    with_clashing_columns,
)


def validate_and_get_shard_sizes(rows: list, n_shards: int = 8) -> list[int]:
    shards = [[row for row in rows if row.shard == shard] for shard in range(n_shards)]
    assert sum(map(len, shards)) == len(rows)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    return [sum(row.size for row in shard) for shard in shards]


def make_skewed_corpus() -> list[tuple]:
    """Generate a corpus where a third of the rows share one text and the remaining texts each appear twice."""
    random = Random(0)
    return list(
        enumerate(
            [random_text(random, random.randrange(30)) for _ in range(2000)] * 2
            + [random_text(random, 70)] * 2000
        )
    )


@pytest.mark.parametrize("n_shards", [1, 8, 13])
def test_shards_are_balanced_when_hot_key_exceeds_shard_size(table, n_shards):
    rows = assign_shards(
        table(make_skewed_corpus()), ShardingConfig(n_shards)
    ).collect()
    sizes = validate_and_get_shard_sizes(rows, n_shards)
    target_size = sum(sizes) / n_shards
    assert max(abs(size - target_size) for size in sizes) <= max(
        2 * 0.001 * target_size, max(row.size for row in rows)
    )

    shards_by_text = defaultdict(set)
    for row in rows:
        shards_by_text[row.text].add(row.shard)
    assert sum(len(shards) > 1 for shards in shards_by_text.values()) == (n_shards > 1)


def test_shard_assignment_is_independent_of_partitioning(table, configure):
    expected = sorted(
        assign_shards(table(make_skewed_corpus(), n_partitions=1)).collect()
    )
    configure("spark.sql.shuffle.partitions", 97)
    assert (
        sorted(assign_shards(table(make_skewed_corpus(), n_partitions=7)).collect())
        == expected
    )


def test_edge_case_rows_are_assigned_slots_and_round_trip_through_parquet(
    spark, table, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, "no id"),
        *[(50, "a repeated row")] * 40,
    ]
    sharded = assign_shards(
        with_clashing_columns(table(rows), "size", "shard", "slot"),
        ShardingConfig(tolerance=0),
    )
    write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row[:2] for row in written) == Counter(
        rows
    ) and preserves_clashing_columns(written)
    assert sum(validate_and_get_shard_sizes(written)) == sum(
        len((text or "").encode()) + 1 for _, text in rows
    )
    assert len({row.shard for row in written if row.doc_id == 50}) == 1


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_fewer_rows_than_shards(table, n_rows):
    rows = assign_shards(
        table([(doc_id, f"text {doc_id}") for doc_id in range(n_rows)])
    ).collect()
    assert (
        sorted(validate_and_get_shard_sizes(rows)) == [0] * (8 - n_rows) + [7] * n_rows
    )


def test_job_shards_sample_corpus_with_single_shuffle(spark, sample_archive):
    manifest = jobs.shard_manifest(spark, sample_archive)
    assert physical_plan(manifest).count("Exchange") == 1 and not uses_python_workers(
        manifest
    )
    rows = manifest.collect()
    texts = {
        doc_id: text.encode()
        for doc_id, text in read_stored_rows(
            sample_archive, "documents", "doc_id", "text"
        )
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    sizes = validate_and_get_shard_sizes(rows)
    assert max(sizes) <= sum(sizes) / 8 + max(row.size for row in rows)
