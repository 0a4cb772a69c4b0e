"""Streaming jobs that serve saved models on the message log, including restarts, backlogs and model rollovers."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatwatch.models import Model
from beatwatch.operators.likelihood import fit_isotonic_calibration
from beatwatch.operators.scoring import predict
from beatwatch.sources.archive import (
    LIVE_LOGISTIC,
    MODEL_CHANGED_AT,
    PRIOR_LOGISTIC,
    Archive,
)
from beatwatch.sources.model_store import load_model, save_mllib, save_model
from beatwatch.sources.topics import MESSAGE_KEY, TopicFolder
from beatwatch.streaming import replay, serving
from beatwatch.streaming.jobs import BATCH_INTERVAL_SECONDS
from beatwatch.workspace import resolve_empty_output_folder, resolve_output_folder

_PREDICTION_COLUMNS = ("label", "prediction", "score")


def serve_logistic_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the log through the live logistic regression."""
    archive = Archive(spark, data_dir)
    return _serve_log(archive, archive.logistic(), output)


def serve_forest_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the log through the live random forest."""
    archive = Archive(spark, data_dir)
    return _serve_log(archive, archive.forest(), output)


def serve_mlp_stream(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the log through the live multilayer perceptron."""
    archive = Archive(spark, data_dir)
    return _serve_log(archive, archive.mlp(), output)


def serve_after_restart(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Score the first half of the log, stop, append the rest and resume. Each message is processed exactly once."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_empty_output_folder(spark, output, "serving")
    log_df = archive.log.read()
    model = archive.logistic()
    topics = TopicFolder(spark, f"{output_dir}/topics")
    is_before_restart = replay.is_in_first_half(log_df)
    for run_no, run_filter in enumerate(
        (is_before_restart, ~is_before_restart), start=1
    ):
        topics.append(log_df.filter(run_filter))
        results_df = serving.serve(
            topics.subscribe(), model, output_dir, run_no=run_no
        ).catch_up()
    return results_df.select(*MESSAGE_KEY, "status", *_PREDICTION_COLUMNS, "run_no")


def serve_model_rollover(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    changed_at: datetime = MODEL_CHANGED_AT,
) -> DataFrame:
    """Serve the prior model until ``changed_at``, stop, overwrite the saved model with the live one and resume."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_empty_output_folder(spark, output, "serving")
    log_df = archive.log.read()
    topics = TopicFolder(spark, f"{output_dir}/topics")
    model_path = f"{output_dir}/model"
    is_before_rollover = col("arrived_at") < changed_at
    for model_name, run_filter in (
        (PRIOR_LOGISTIC, is_before_rollover),
        (LIVE_LOGISTIC, ~is_before_rollover),
    ):
        save_model(spark, archive.logistic(model_name), model_path)
        topics.append(log_df.filter(run_filter))
        results_df = serving.serve(
            topics.subscribe(), load_model(spark, model_path), output_dir
        ).catch_up()
    return serving.select_predictions(results_df).select(
        *MESSAGE_KEY, "model_name", *_PREDICTION_COLUMNS
    )


def serve_rate_limited(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    messages_per_batch: int | None = None,
    interval_seconds: float = BATCH_INTERVAL_SECONDS,
) -> DataFrame:
    """Process the log as a backlog in rate-limited micro-batches, each capped at a quarter of the log by default."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_empty_output_folder(spark, output, "serving")
    log_df = archive.log.read()
    max_batch_size = (
        max(1, math.ceil(log_df.count() / 4))
        if messages_per_batch is None
        else messages_per_batch
    )
    backlog = replay.Replay(log_df, f"{output_dir}/topics")
    job = serving.serve_with_batch_no(backlog.stream(), archive.logistic(), output_dir)
    results_df = backlog.run(
        job, replay.slice_by_offset(log_df, max_batch_size), interval_seconds
    )
    return results_df.select(*MESSAGE_KEY, "prediction", "score", "batch_no")


def serve_from_start_time(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    start: datetime = MODEL_CHANGED_AT,
) -> DataFrame:
    """Start a new consumer at the given timestamp and count skipped and processed messages per partition."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "serving")
    start_offsets = serving.resolve_start_offsets(archive.log.read(), start, output_dir)
    stream_df = serving.filter_from_offsets(archive.message_stream(), start_offsets)
    results_df = serving.serve(stream_df, archive.logistic(), output_dir).catch_up()
    return serving.summarise_consumption(archive.log.read(), start_offsets, results_df)


def calibrated_likelihood(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit an isotonic calibrator on the stored beats, save it and serve calibrated probabilities on the log."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "likelihoods")
    model = archive.logistic()
    calibrator_path = f"{output_dir}/mapping"
    if calibrator := fit_isotonic_calibration(predict(archive.usable_beats(), model)):
        save_mllib(spark, calibrator, calibrator_path)
        calibrator = IsotonicRegressionModel.load(calibrator_path)
    return serving.serve_likelihoods(
        archive.message_stream(), model, calibrator, output_dir
    ).catch_up()


def _serve_log(archive: Archive, model: Model, output: str | None) -> DataFrame:
    job = serving.serve(
        archive.message_stream(),
        model,
        resolve_output_folder(archive.spark, output, "serving"),
    )
    return serving.select_predictions(job.catch_up()).select(
        *MESSAGE_KEY, *_PREDICTION_COLUMNS
    )
