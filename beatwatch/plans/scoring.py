"""Batch scoring jobs that apply saved models to stored beats, raw recordings and the message log."""

from __future__ import annotations

from datetime import datetime
from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from beatwatch import workflows
from beatwatch.functions.arrays import column_array
from beatwatch.functions.numbers import all_finite
from beatwatch.functions.outcomes import is_positive
from beatwatch.layout import HEALTHY, INFARCTION, WARNING_THRESHOLD, sample_columns
from beatwatch.models import Model
from beatwatch.operators import beats, explanation, recordings, scoring
from beatwatch.operators.frames import create_literal_df, union_all, fill_missing_groups
from beatwatch.operators.messages import get_valid_beats
from beatwatch.operators.training import concurrently
from beatwatch.sources.archive import MODEL_CHANGED_AT, PRIOR_LOGISTIC, Archive
from beatwatch.sources.model_store import export_model, load_models, save_model
from beatwatch.sources.topics import MESSAGE_KEY
from beatwatch.workspace import resolve_output_folder


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete beat with the live logistic regression."""
    archive = Archive(spark, data_dir)
    return _score_beats(archive, archive.logistic())


def score_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete beat with the live random forest."""
    archive = Archive(spark, data_dir)
    return _score_beats(archive, archive.forest())


def score_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every complete beat with the live multilayer perceptron."""
    archive = Archive(spark, data_dir)
    return _score_beats(archive, archive.mlp())


def model_save_and_reload(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save each model to its own directory, reload it and summarise its scores on the complete beats."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "models")
    models_by_path = {
        f"{output_dir}/{model.kind}-{model_no}": model
        for model_no, model in enumerate(archive.models(), start=1)
    }
    for path, model in models_by_path.items():
        save_model(spark, model, path)
    reloaded_models = load_models(spark, *models_by_path)

    summary_df = (
        scoring.score_per_model(beats.filter_complete(archive.beats()), reloaded_models)
        .groupBy("model_name")
        .agg(
            count("*").alias("n_scored"),
            count_if(is_positive(col("score"))).alias("n_positive"),
            avg("score").alias("mean_score"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
        )
    )
    models_df = create_literal_df(
        spark,
        [(model.name, model.kind) for model in reloaded_models],
        "model_name string, kind string",
    )
    return fill_missing_groups(summary_df, models_df, ["n_scored", "n_positive"])


def export_models_to_plain_spark(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export each model in native MLlib format, reload it as a ``PipelineModel`` and score the complete beats."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "exported-models")
    wide_df = (
        archive.table("beats")
        .filter(all_finite(column_array(sample_columns())))
        .drop("label")
    )

    def export_and_score(model: Model) -> DataFrame:
        path = f"{output_dir}/{model.kind}-{quote(model.name, safe='')}"
        export_model(spark, model, path)
        score = vector_to_array("probability")[INFARCTION].alias("score")
        predictions_df = PipelineModel.load(path).transform(wide_df)
        return predictions_df.select(
            lit(model.name).alias("model_name"), "beat_id", "prediction", score
        )

    return union_all(concurrently(spark, export_and_score, archive.models()))


def explain_high_risk_beats(
    spark: SparkSession, data_dir: str, *, threshold: float = WARNING_THRESHOLD
) -> DataFrame:
    """Return the top five sample contributions to each high-risk message's score, relative to the mean healthy beat."""
    archive = Archive(spark, data_dir)
    model = archive.logistic()
    healthy_mean = explanation.compute_mean_beat(
        archive.usable_beats().filter(col("label") == HEALTHY)
    )
    high_risk_df = scoring.predict(get_valid_beats(archive.messages()), model).filter(
        col("score") > threshold
    )
    if healthy_mean is None:
        high_risk_df = high_risk_df.limit(0)
        healthy_mean = model.scaling.minimum
    return explanation.compute_top_contributions(
        high_risk_df.select(*MESSAGE_KEY, "samples"), model, healthy_mean
    )


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions and both class probabilities for the first 20 usable beats."""
    archive = Archive(spark, data_dir)
    return scoring.preview(archive.usable_beats(), archive.logistic(), ["beat_id"])


def score_raw_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess and score the lead II beats, then aggregate the scores per recording."""
    archive = Archive(spark, data_dir)
    prepared_df = recordings.build_screening_beats(
        archive.table("lead_signals"), archive.table("beat_windows")
    )
    return scoring.summarise_records(scoring.predict(prepared_df, archive.logistic()))


def subject_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate beat scores into a risk summary per subject and join it with their recorded diagnosis."""
    archive = Archive(spark, data_dir)
    risk_df = scoring.summarise_subjects(
        scoring.predict(beats.filter_complete(archive.beats()), archive.logistic())
    )
    return (
        archive.table("subjects")
        .select("subject_id", "diagnosis")
        .join(risk_df, "subject_id", "right")
    )


def rescore_log_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    changed_at: datetime = MODEL_CHANGED_AT,
) -> DataFrame:
    """Store the prior model's predictions up to ``changed_at``, then upsert the live model's for the full log."""
    archive = Archive(spark, data_dir)
    path = resolve_output_folder(spark, output, "predictions")
    log_df = archive.messages()
    workflows.rescore(
        log_df.filter(col("arrived_at") < changed_at),
        archive.logistic(PRIOR_LOGISTIC),
        path,
    )
    return workflows.rescore(log_df, archive.logistic(), path).drop("model_name")


def _score_beats(archive: Archive, model: Model) -> DataFrame:
    return scoring.predict(beats.filter_complete(archive.beats()), model).select(
        "beat_id", "label", "prediction", "score"
    )
