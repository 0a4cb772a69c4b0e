"""Tests for language identification, trained on labelled texts in synthetic languages and evaluated on held-out ones."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from beatwatch.llm import jobs
from beatwatch.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from beatwatch.llm.language_id import (
    NGrams,
    fit_language_model,
    identify_language,
    keep_identified,
)
from tests.llm.support import (
    preserves_clashing_columns,
    read_stored_rows,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "ru", "ne"],
    "bb": ["ak", "ol", "im", "at", "ur", "en"],
    "cc": ["жа", "ло", "ми", "ту", "中", "文"],
}


def generate_text(language: str, random: Random, n_words: int = 12) -> str:
    return " ".join(
        "".join(random.choices(SYLLABLES[language], k=random.randint(1, 3)))
        for _ in range(n_words)
    )


def make_corpus(seed: int, **rows_per_language: int) -> list[tuple]:
    random = Random(seed)
    languages = [
        language for language, count in rows_per_language.items() for _ in range(count)
    ]
    return [
        (doc_id, generate_text(language, random), language)
        for doc_id, language in enumerate(languages)
    ]


def make_noisy_dataset() -> tuple[SparseRows, np.ndarray]:
    """Build a three-class dataset where each row has one class indicator feature and four noise features."""
    random = np.random.default_rng(0)
    labels = random.integers(3, size=600)
    columns = np.column_stack([labels, random.integers(3, 200, (600, 4))]).ravel()
    return SparseRows(np.arange(601) * 5, columns, np.ones(3000, np.float32)), labels


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["Ab, ab!", None, "12 ?", "ab ab", "é"]
    [(row_indices, counts)] = NGrams().count(pa.array(texts))
    first, second, third = (counts.take(np.array([i])) for i in range(3))
    assert row_indices.tolist() == [0, 3, 4]
    assert first.columns.tolist() == second.columns.tolist()
    assert sorted(first.values) == sorted(second.values) == [1, 2, 2, 2, 2, 2, 2, 2, 3]
    assert sorted(third.values) == [1, 1, 1, 1, 2]


def test_l1_zeroes_weights_and_l2_shrinks_them():
    rows, labels = make_noisy_dataset()
    baseline, sparse, shrunk = (
        Ftrl(l1=l1, l2=l2).fit(rows, labels, 3, 200)
        for l1, l2 in [(0, 0), (4, 0), (0, 50)]
    )
    assert np.count_nonzero(baseline) == baseline.size
    assert np.flatnonzero(sparse.any(axis=0)).tolist() == [0, 1, 2]
    assert np.abs(shrunk).sum() < np.abs(baseline).sum() / 2
    assert all(
        (rows.times(weights).argmax(axis=1) == labels).all()
        for weights in (baseline, sparse, shrunk)
    )


def test_temperature_scaling_corrects_overconfidence():
    random = np.random.default_rng(0)
    logits = random.normal(size=(20_000, 3)) * 2
    labels = (random.random((20_000, 1)) > softmax(logits).cumsum(axis=1)).sum(axis=1)
    assert fit_temperature(5 * logits, labels) == pytest.approx(5, rel=0.05)
    assert fit_temperature(np.empty((0, 3)), np.empty(0, int)) == 1


def test_learns_rare_language_despite_class_imbalance_and_duplicates(table):
    rows = make_corpus(0, aa=900, bb=300, cc=2) + make_corpus(1, aa=1) * 600
    model = fit_language_model(table(rows, SCHEMA), max_sample_rows=200)
    held_out = identify_language(
        table(make_corpus(2, aa=50, bb=50, cc=50), SCHEMA), model
    ).collect()
    assert sum(row.lang_pred == row.lang for row in held_out) >= 148
    retrained = fit_language_model(
        table(reversed(rows), SCHEMA, n_partitions=7), max_sample_rows=200
    )
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.temperature == model.temperature
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_texts(table):
    random = Random(3)
    non_alphabetic_texts = [None, "", " \n", "12 + 3 = 15 😀 ½"]
    edge_cases = [(None, text, "zz") for text in non_alphabetic_texts]
    edge_cases += [
        (
            1,
            f"{generate_text('aa', random, 15_000)} {generate_text('cc', random, 45_000)}",
            None,
        )
    ] * 2
    model = fit_language_model(
        with_clashing_columns(table(make_corpus(0, aa=40, cc=40) + edge_cases, SCHEMA))
    )
    assert list(model.languages) == ["aa", "cc"]

    docs = with_clashing_columns(table(edge_cases, SCHEMA), "score", "lang_pred")
    rows = identify_language(docs, model).collect()
    assert (
        sorted((row.lang_pred, row.score > 0.5) for row in rows)
        == [("cc", True)] * 2 + [("und", False)] * 4
    )
    assert preserves_clashing_columns(rows)
    assert keep_identified(docs, model).collect() == docs.filter("doc_id = 1").collect()
    assert keep_identified(docs, model, languages=["aa"]).collect() == []


def test_training_on_zero_or_one_labelled_rows(table):
    docs = table([(1, "text", None), (2, "?", None)], SCHEMA)
    empty_model = fit_language_model(docs)
    assert {row[3:] for row in identify_language(docs, empty_model).collect()} == {
        ("und", 0.0)
    }
    assert [row.doc_id for row in keep_identified(docs, empty_model).collect()] == [1]
    assert (
        identify_language(
            table([], SCHEMA), fit_language_model(table([], SCHEMA))
        ).collect()
        == []
    )
    single_class_model = fit_language_model(table(make_corpus(0, aa=1), SCHEMA))
    assert [
        row[3:] for row in sorted(identify_language(docs, single_class_model).collect())
    ] == [("aa", 1.0), ("und", 0.0)]


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_archive, tmp_path
):
    labels = dict(read_stored_rows(sample_archive, "documents", "doc_id", "lang"))
    rows = sorted(jobs.document_languages(spark, sample_archive).collect())
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])
    assert len(rows) == len(labels) and accuracy >= 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)

    corrupted_label = when(jobs.is_held_out(), "wrong").otherwise(col("lang"))
    docs = jobs.read_table(spark, sample_archive, "documents").withColumn(
        "lang", corrupted_label
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(jobs.document_languages(spark, str(tmp_path)).collect()) == rows
