"""Evaluate the saved models on labelled beats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from beatwatch.functions.outcomes import OUTCOMES
from beatwatch.operators import bootstrap, diagnostics, evaluation, scoring, thresholds
from beatwatch.operators.evaluation import CLASS_COUNT_COLUMNS
from beatwatch.operators.frames import create_literal_df, fill_missing_groups
from beatwatch.sources.archive import Archive

_MODEL_KEY = ("model_name",)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all metrics for each model on the stored beats and on the labelled messages."""
    archive = Archive(spark, data_dir)
    beats = archive.usable_beats().select(
        lit("beats").alias("source"), "label", "samples"
    )
    messages = archive.labelled_messages().select(
        lit("messages").alias("source"), "label", "samples"
    )
    group_by = [*_MODEL_KEY, "source"]
    scored = scoring.score_per_model(beats.unionByName(messages), archive.models())
    return evaluation.evaluate(scored, group_by).select(
        *group_by, *evaluation.REPORT_COLUMNS
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix."""
    return evaluation.compute_confusion_matrix(*_score_with_all_models(spark, data_dir))


def roc_auc_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC."""
    scored, model_names = _score_with_all_models(spark, data_dir)
    auc_by_model = evaluation.evaluate(scored, _MODEL_KEY).select(
        *_MODEL_KEY, *CLASS_COUNT_COLUMNS, "roc_auc"
    )
    return fill_missing_groups(auc_by_model, model_names, CLASS_COUNT_COLUMNS)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC AUC from a histogram, with a guaranteed error bound."""
    scored, model_names = _score_with_all_models(spark, data_dir)
    return fill_missing_groups(
        evaluation.approximate_auc(scored, _MODEL_KEY), model_names, CLASS_COUNT_COLUMNS
    )


def roc_precision_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's ROC and precision-recall curve points."""
    archive = Archive(spark, data_dir)
    scored = scoring.score_per_model(archive.usable_beats(), [archive.logistic()])
    return thresholds.compute_curve_points(scored, _MODEL_KEY).drop(*_MODEL_KEY)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics at every decision threshold from 1% to 99%."""
    return thresholds.sweep_thresholds(*_score_with_all_models(spark, data_dir))


def warning_threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's highest thresholds that achieve 90%, 95% and 99% sensitivity."""
    scored, _ = _score_with_all_models(spark, data_dir)
    return thresholds.thresholds_for_sensitivity(scored, _MODEL_KEY)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's probability calibration over ten equal-width score bins."""
    scored, _ = _score_with_all_models(spark, data_dir)
    return evaluation.compute_calibration(scored, _MODEL_KEY)


def evaluation_by_subgroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the served model's metrics by sex and age decade."""
    archive = Archive(spark, data_dir)
    report = diagnostics.evaluate_by_sex_and_age(
        _score_with_served_model(archive), archive.table("subjects")
    )
    return report.select(
        "sex",
        "age_decade",
        "n_subjects",
        *OUTCOMES,
        "sensitivity",
        "specificity",
        "roc_auc",
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models pairwise on the same beats."""
    archive = Archive(spark, data_dir)
    return diagnostics.compute_pairwise_agreement(
        archive.usable_beats(), archive.models()
    )


def most_confident_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the served model's most confident false negatives and false positives, up to 100 of each."""
    return diagnostics.find_confident_errors(
        _score_with_served_model(Archive(spark, data_dir))
    )


def metric_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the served model's accuracy, sensitivity and specificity."""
    return bootstrap.bootstrap_confidence_intervals(
        _score_with_served_model(Archive(spark, data_dir))
    )


def forest_sample_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live forest's Gini importance for each sample position, using the stored beats."""
    archive = Archive(spark, data_dir)
    return diagnostics.compute_gini_importance(archive.usable_beats(), archive.forest())


def _score_with_served_model(archive: Archive) -> DataFrame:
    return scoring.predict(archive.usable_beats(), archive.logistic())


def _score_with_all_models(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Score the usable beats with every saved model and return the scored rows and the model names."""
    archive = Archive(spark, data_dir)
    models = archive.models()
    model_names = create_literal_df(
        spark, [(model.name,) for model in models], "model_name string"
    )
    return scoring.score_per_model(archive.usable_beats(), models), model_names
