"""Tests that each pipeline stage handles its injected bad records and leaves clean documents unchanged."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from beatwatch.llm import jobs
from beatwatch.workspace import materialize_to_parquet
from tests.llm.support import (
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CLEAN_DOCS = {doc_id: random_text(Random(doc_id), 120) for doc_id in range(20)}
BENCHMARK_QUESTION = random_text(Random(99), 15)

# The password is a dummy test value.
EDGE_CASE_DOCS = {
    20: None,
    21: "12 34 ?!",
    22: CLEAN_DOCS[3],
    23: f"{CLEAN_DOCS[4]} and a little more",
    24: f"{random_text(Random(24), 80)} {BENCHMARK_QUESTION.upper()}",
    25: f"{random_text(Random(25), 80)} password=tr0ub4dor",
    26: random_text(Random(26), 5000),
}


@pytest.fixture
def corpus(table, tmp_path):
    def write_corpus(texts: dict[int, str | None]) -> str:
        rows = [
            (doc_id, text, "en" if doc_id % 7 else None, None, text and len(text))
            for doc_id, text in texts.items()
        ]
        with_clashing_columns(table(rows + rows[:2], SCHEMA)).write.parquet(
            str(tmp_path / "documents.parquet")
        )
        table([(1, BENCHMARK_QUESTION)], "item_id bigint, text string").write.parquet(
            str(tmp_path / "benchmark.parquet")
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_drops_expected_documents(spark, corpus):
    corpus_dir = corpus(CLEAN_DOCS | EDGE_CASE_DOCS)
    docs, dropped = jobs.read_table(spark, corpus_dir, "documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, materialize_to_parquet(stage(spark, docs, corpus_dir))
        assert docs.dtypes == before.dtypes
        dropped[name] = {row.doc_id for row in before.collect()} - {
            row.doc_id for row in docs.collect()
        }
    assert list(dropped.values()) == [{20, 21}, {22, 23}, {24}, set()], dropped
    assert all(
        row.n_chars == len(row.text) for row in docs.collect()
    ) and preserves_clashing_columns(docs.collect())


def test_sequences_decode_to_cleaned_corpus(spark, corpus):
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(
        corpus_pipeline.run(spark, corpus(CLEAN_DOCS | EDGE_CASE_DOCS)).collect()
    ):
        tokens_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    expected = CLEAN_DOCS | {
        25: EDGE_CASE_DOCS[25].replace("tr0ub4dor", "[SECRET]"),
        26: EDGE_CASE_DOCS[26],
    }
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == expected


def test_empty_corpus_produces_no_sequences(spark, corpus):
    assert corpus_pipeline.run(spark, corpus({})).collect() == []
