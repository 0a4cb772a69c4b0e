"""Test evaluation metrics on small datasets and compare approximations with reference values."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, lit, nullif

from beatwatch.operators import bootstrap, evaluation, quantiles, thresholds
from beatwatch.operators.frames import create_literal_df
from beatwatch.plans import evaluation as evaluation_plans
from beatwatch.plans import evaluation_sql, profiling, scoring_sql
from tests.support import plain
from tests.support.archives import SAMPLES_PER_BEAT, read_valid_beats, read_rows
from tests.support.compare import assert_same_rows, collect_records, run_sql

# Includes a tie between the classes at 0.8 and a score equal to the decision threshold.
SCORES = [0.9, 0.8, 0.8, 0.6, 0.5, 0.4, 0.3, 0.1]
LABELS = [1, 1, 0, 1, 1, 0, 1, 0]


def make_scored_df(spark, scores, labels, group="a"):
    rows = [(group, float(score), int(label)) for score, label in zip(scores, labels)]
    return create_literal_df(spark, rows, "group string, score double, label bigint")


def assert_quantile_bands_close(rows, samples, labels):
    assert len(rows) == len(set(labels)) * samples.shape[1]
    for row in rows:
        values = samples[labels == row["label"], row["sample_no"] - 1]
        assert row["n_beats"] == len(values)
        for name, quantile in quantiles.BAND_QUANTILES.items():
            assert plain.is_near_quantile(
                row[name], values, quantile, quantiles.RANK_ERROR
            )


def test_metrics_match_known_values(spark):
    actual_df = evaluation.evaluate(make_scored_df(spark, SCORES, LABELS)).select(
        *evaluation.REPORT_COLUMNS
    )
    assert_same_rows(actual_df, [(8, 3, 1, 2, 2, 0.625, 0.6, 2 / 3, 0.75, 2 / 3, 0.7)])


def test_metric_with_zero_denominator_is_null(spark):
    actual_df = evaluation.evaluate(make_scored_df(spark, [0.2, 0.4], [1, 1])).select(
        *evaluation.REPORT_COLUMNS
    )
    assert_same_rows(actual_df, [(2, 0, 0, 0, 2, 0.0, 0.0, None, None, 0.0, None)])


def test_exact_auc_is_correct_across_range_partitions_with_tied_scores(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(3)
    scores = np.where(rng.random(3000) < 1 / 3, 0.7, rng.random(3000))
    labels = rng.random(3000) < scores
    scored_df = make_scored_df(spark, scores, labels)
    auc = evaluation.evaluate(scored_df).first().roc_auc
    assert auc == pytest.approx(plain.roc_auc(scores, labels), abs=1e-12)
    assert auc == pytest.approx(
        BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(
            scored_df
        )
    )


def test_approximate_auc_is_within_reported_error_bound(spark, any_archive):
    exact_by_model = {
        row["model_name"]: row
        for row in run_sql(evaluation_sql.ROC_AUC_PER_MODEL, any_archive).to_pylist()
    }
    rows = collect_records(evaluation_plans.roc_auc_approx(spark, any_archive))
    assert sorted(row["model_name"] for row in rows) == sorted(exact_by_model)
    for row in rows:
        expected = exact_by_model[row["model_name"]]
        assert (row["n_positive"], row["n_negative"]) == (
            expected["n_positive"],
            expected["n_negative"],
        )
        if expected["roc_auc"] is None:
            assert (row["roc_auc"], row["max_error"]) == (None, None)
        else:
            assert (
                abs(row["roc_auc"] - expected["roc_auc"]) - 1e-12
                <= row["max_error"]
                <= 0.002
            )


def test_approximate_auc_falls_back_to_exact_when_histogram_is_too_coarse(spark):
    clustered_df = make_scored_df(
        spark, [0.6 + score * 1e-9 for score in SCORES], LABELS, "crowded"
    )
    extreme_df = make_scored_df(spark, [0.0, 5e-324, 1.0, 1.0], [0, 1, 1, 0], "extreme")
    actual_df = evaluation.approximate_auc(clustered_df.union(extreme_df), ["group"])
    assert_same_rows(
        actual_df, [("crowded", 5, 3, 0.7, 0.0), ("extreme", 2, 2, 0.625, 0.0)]
    )


def test_sweep_classifies_score_equal_to_threshold_as_negative(spark):
    boundary_scores = [percent / 100 for percent in range(101)]
    scores = [
        *boundary_scores,
        *np.nextafter(boundary_scores, 1),
        *np.nextafter(boundary_scores, 0),
    ]
    scored_df = make_scored_df(spark, scores, [1] * len(scores))
    actual_df = thresholds.sweep_thresholds(
        scored_df, scored_df.select("group").distinct()
    ).select("threshold_pct", "tp")
    assert_same_rows(
        actual_df,
        [
            (pct, sum(int(score > pct / 100) for score in scores))
            for pct in range(1, 100)
        ],
    )


def test_sensitivity_threshold_classifies_all_ties_as_positive(spark):
    actual_df = thresholds.thresholds_for_sensitivity(
        make_scored_df(spark, SCORES, LABELS), targets_pct=[40, 41, 100]
    )
    assert_same_rows(
        actual_df,
        [
            (40, 0.8, 2, 1, 0.4, 2 / 3),
            (41, 0.6, 3, 1, 0.6, 2 / 3),
            (100, 0.3, 5, 2, 1.0, 1 / 3),
        ],
    )


def test_bootstrap_intervals_match_subject_level_resampling(spark, sample_archive):
    subject_by_beat = {
        row["beat_id"]: row["subject_id"] for row in read_rows(sample_archive, "beats")
    }
    counts_by_group = defaultdict(lambda: np.zeros((2, 2)))
    for row in run_sql(scoring_sql.LOGISTIC_SCORES, sample_archive).to_pylist():
        if row["label"] in (0, 1):
            subject_id = subject_by_beat[row["beat_id"]]
            group_key = (subject_id, row["beat_id"] if subject_id is None else None)
            counts_by_group[group_key][
                row["label"], int(row["prediction"] == row["label"])
            ] += 1
    counts = np.array(list(counts_by_group.values()))
    resample_weights = np.random.default_rng(0).multinomial(
        len(counts), np.full(len(counts), 1 / len(counts)), 20_000
    )
    pooled_counts = np.tensordot(
        np.vstack([np.ones(len(counts)), resample_weights]), counts, 1
    )

    rows = collect_records(
        evaluation_plans.metric_bootstrap_intervals(spark, sample_archive)
    )
    labels_by_metric = {"accuracy": [0, 1], "sensitivity": [1], "specificity": [0]}
    assert [row["metric"] for row in rows] == list(labels_by_metric)
    for row in rows:
        n_incorrect, n_correct = (
            pooled_counts[:, labels_by_metric[row["metric"]]].sum(axis=1).T
        )
        estimate, *resampled = n_correct / (n_correct + n_incorrect)
        assert row["estimate"] == pytest.approx(estimate)
        assert (
            np.percentile(resampled, 1) < row["ci_low"] < np.percentile(resampled, 4.5)
        )
        assert (
            np.percentile(resampled, 95.5)
            < row["ci_high"]
            < np.percentile(resampled, 99)
        )


def test_bootstrap_intervals_are_independent_of_partitioning_and_null_for_missing_class(
    spark, configure
):
    scored_df = spark.range(300).select(
        col("id").alias("beat_id"),
        nullif(col("id") % 41, lit(0)).alias("subject_id"),
        lit(1).alias("label"),
        (col("id") % 7 / 7).alias("score"),
    )
    baseline = collect_records(bootstrap.bootstrap_confidence_intervals(scored_df))
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert (
        collect_records(
            bootstrap.bootstrap_confidence_intervals(scored_df.repartition(3))
        )
        == baseline
    )
    assert baseline[2] == {
        "metric": "specificity",
        "estimate": None,
        "ci_low": None,
        "ci_high": None,
    }
    assert (
        bootstrap.bootstrap_confidence_intervals(scored_df.filter("label = 0"))
        .filter("estimate IS NULL")
        .count()
        == 3
    )


@pytest.mark.parametrize("archive_name", ["sample_archive", "awkward_archive"])
def test_quantile_bands_are_within_rank_error(spark, request, archive_name):
    archive = request.getfixturevalue(archive_name)
    samples, labels = plain.to_arrays(read_valid_beats(archive))
    assert samples.shape[1] == SAMPLES_PER_BEAT
    assert_quantile_bands_close(
        collect_records(profiling.class_quantile_bands(spark, archive)), samples, labels
    )


def test_quantile_bands_are_within_rank_error_across_heterogeneous_partitions(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(5)
    samples = np.column_stack(
        [np.arange(30_000.0), rng.pareto(1, 30_000), rng.random(30_000) < 0.06]
    )
    labels = (rng.random(30_000) < 0.9).astype(int)
    beats_df = create_literal_df(
        spark,
        zip(labels.tolist(), samples.tolist()),
        "label bigint, samples array<double>",
    )
    bands_df = quantiles.compute_quantile_bands(
        beats_df.repartitionByRange(20, col("samples")[0]), length=3
    )
    assert_quantile_bands_close(collect_records(bands_df), samples, labels)
