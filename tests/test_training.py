"""Tests for model training and selection, validated against the true optimum and on held-out beats."""

from pathlib import Path

import numpy as np
import pytest
from beatwatch.operators import lines, scoring, splits
from beatwatch.plans import ingestion_sql, system, system_sql
from beatwatch.sources.archive import Archive
from beatwatch.sources.model_store import load_model
from tests.support import plain
from tests.support.archives import SAMPLES_PER_BEAT, read_rows, write_archive
from tests.support.compare import assert_same_rows, collect_records, run_sql


def labelled_messages(archive, *, keep_duplicates=True):
    rows = read_rows(archive, "topic_messages")
    sends = [
        (row["topic"], row["subject_id"], row["sent_at"], row["payload"])
        for row in rows
    ]
    decoded = (
        plain.decode(send[-1], SAMPLES_PER_BEAT)
        for send in (sends if keep_duplicates else set(sends))
    )
    return [
        (message.samples, message.label)
        for message in decoded
        if message.label is not None
    ]


def assert_loss_is_minimal(rows, beats):
    rows = sorted(rows, key=lambda row: row["sample_no"])
    samples, labels = plain.to_arrays(beats)
    minima = samples.min(axis=0)
    maxima = samples.max(axis=0)
    assert [row["sample_no"] for row in rows] == list(range(SAMPLES_PER_BEAT + 1))
    assert [(row["feature_min"], row["feature_max"]) for row in rows] == [
        (None, None),
        *zip(minima, maxima),
    ]

    scaled = plain.min_max_scale(samples, minima, maxima)
    weights = np.array([row["coefficient"] for row in rows])
    assert not weights[1:][minima == maxima].any()
    optimal_loss = plain.penalised_loss(
        scaled, labels, plain.fit_logistic_weights(scaled, labels, 0.01), 0.01
    )
    assert (
        0 <= plain.penalised_loss(scaled, labels, weights, 0.01) - optimal_loss < 1e-6
    )


def assert_best_row_minimises(rows, sort_key):
    assert [row for row in rows if row["is_best"]] == [min(rows, key=sort_key)]


@pytest.fixture(scope="module")
def one_class_archive(awkward_archive, tmp_path_factory):
    tables = {
        "beats": [
            tuple(row.values())
            for row in read_rows(awkward_archive, "beats")
            if row["label"] != 0
        ],
        "topic_messages": [
            tuple(row.values()) for row in read_rows(awkward_archive, "topic_messages")
        ],
    }
    return write_archive(tmp_path_factory.mktemp("one-class"), awkward_archive, tables)


@pytest.mark.parametrize(
    "job",
    [
        system.train_evaluate_save_logistic,
        system.train_evaluate_save_forest,
        system.train_evaluate_save_mlp,
    ],
    ids=lambda job: job.__name__,
)
def test_training_reconciles_line_counts_and_meets_holdout_auc_threshold(
    spark, sample_archive, tmp_path, job
):
    report = {
        row["split"]: row
        for row in collect_records(job(spark, sample_archive, output=str(tmp_path)))
    }
    file_stats = run_sql(ingestion_sql.LOADED_FILES, sample_archive).to_pydict()
    n_usable, n_positive, n_rejected = (
        sum(file_stats[name]) for name in ("n_loaded", "n_positive", "n_rejected")
    )

    for row in report.values():
        assert (row["total_usable"], row["total_positive"], row["total_rejected"]) == (
            n_usable,
            n_positive,
            n_rejected,
        )
    assert sum(row["n_rows"] for row in report.values()) == n_usable
    assert sum(row["tp"] + row["fn"] for row in report.values()) == n_positive
    assert report["train"]["n_rows"] == pytest.approx(0.75 * n_usable, rel=0.07)
    assert report["test"]["roc_auc"] > 0.9
    assert spark.read.parquet(str(tmp_path / "rejected_lines")).count() == n_rejected
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 20

    validated_df = lines.validate_by_position(
        Archive(spark, sample_archive).table("training_lines")
    )
    beats_df = splits.split_rows(
        validated_df.filter("reason IS NULL"), ["file_name", "line_no"]
    )
    saved_model = load_model(spark, str(tmp_path / "model"))
    rescored = collect_records(scoring.predict(beats_df, saved_model))
    held_out = [
        (row["score"], row["label"]) for row in rescored if row["split"] == "test"
    ]
    assert plain.roc_auc(*zip(*held_out)) == pytest.approx(report["test"]["roc_auc"])
    train_samples = np.array(
        [row["samples"] for row in rescored if row["split"] == "train"]
    )
    assert saved_model.scaling.maximum.tolist() == train_samples.max(axis=0).tolist()


def test_training_without_usable_lines_reports_zeros_and_saves_no_model(
    spark, empty_archive, tmp_path
):
    report_df = system.train_evaluate_save_logistic(
        spark, empty_archive, output=str(tmp_path)
    )
    assert_same_rows(
        report_df,
        [(split, *[0] * 5, *[None] * 6, 0, 0, 0) for split in ("train", "test")],
    )
    assert not (tmp_path / "model").exists()


def test_end_to_end_pipeline_scores_every_valid_replay_line_and_meets_auc_threshold(
    spark, sample_archive
):
    scored = collect_records(system.train_publish_serve(spark, sample_archive))
    expected = (
        run_sql(system_sql.REPLAY_PREDICTIONS, sample_archive)
        .select(["topic", "label"])
        .to_pylist()
    )
    assert_same_rows([(row["topic"], row["label"]) for row in scored], expected)
    assert all(row["prediction"] == (row["score"] > 0.5) for row in scored)
    assert (
        plain.roc_auc(
            *zip(
                *(
                    (row["score"], row["label"])
                    for row in scored
                    if row["label"] is not None
                )
            )
        )
        > 0.85
    )
