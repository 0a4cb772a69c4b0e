"""Monitoring jobs that run stateful streaming queries over the full message log and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatwatch.functions.times import HOUR
from beatwatch.layout import WARNING_THRESHOLD
from beatwatch.models.online import UpdateSchedule
from beatwatch.sources.archive import Archive
from beatwatch.streaming import lag, learning, monitors, patients
from beatwatch.streaming.replay import Replay, slice_by_arrival
from beatwatch.workspace import resolve_empty_output_folder, resolve_output_folder

REPLAY_BATCH_SECONDS = 12 * HOUR


def stream_early_warnings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    threshold: float = WARNING_THRESHOLD,
) -> DataFrame:
    """Emit one warning per high-risk heartbeat, enriched with the patient's sex and age."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "warnings")
    stream_df = archive.message_stream()
    subjects_df = archive.table("subjects")
    return (
        patients.emit_early_warnings(
            stream_df, archive.logistic(), subjects_df, output_dir, threshold
        )
        .catch_up()
        .drop("send_id")
    )


def stream_sustained_warnings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Detect episodes in which a patient has five or more consecutive beats classified as infarction."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "episodes")
    return patients.sustained_warnings(
        archive.message_stream(), archive.logistic(), output_dir
    ).catch_up()


def stream_latest_risk_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert one row per patient with their latest and maximum scores."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "latest-risk")
    return patients.latest_risk(
        archive.message_stream(), archive.logistic(), output_dir
    ).catch_up()


def stream_monitoring_sessions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Group each patient's messages into sessions of continuous monitoring."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "sessions")
    return patients.monitoring_sessions(
        archive.message_stream(), archive.logistic(), output_dir
    ).catch_up()


def stream_running_metrics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute the served model's running confusion matrix and metrics, per topic and overall."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "metrics")
    return monitors.running_metrics(
        archive.message_stream(), archive.logistic(), output_dir
    ).catch_up()


def stream_sliding_positive_rate(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute message volume, rejects and positive rate per topic over one-hour windows sliding every 15 minutes."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "positive-rate")
    return monitors.sliding_positive_rate(
        archive.message_stream(), archive.logistic(), output_dir
    ).catch_up()


def stream_range_drift(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count samples outside the served model's training range, per day and sample position."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "drift")
    return monitors.range_drift(
        archive.message_stream(), archive.logistic(), output_dir
    ).catch_up()


def stream_active_subjects(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct patients monitored per hour."""
    output_dir = resolve_output_folder(spark, output, "activity")
    return monitors.active_subjects(
        Archive(spark, data_dir).log.subscribe(), output_dir
    ).catch_up()


def stream_delivery_delay(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Measure message delivery latency per topic and hour."""
    output_dir = resolve_output_folder(spark, output, "delays")
    return monitors.delivery_delay(
        Archive(spark, data_dir).log.subscribe(), output_dir
    ).catch_up()


def stream_online_learning(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_seconds: int = REPLAY_BATCH_SECONDS,
    pace: UpdateSchedule = UpdateSchedule(),
) -> DataFrame:
    """Replay the log in arrival order through an online model that scores each mini-batch before training on it."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_empty_output_folder(spark, output, "learning")
    log_df = archive.log.read()
    replay = Replay(log_df, f"{output_dir}/topics")
    job = learning.learn_online(replay.stream(), archive.logistic(), output_dir, pace)
    return replay.run(job, slice_by_arrival(log_df, batch_seconds))


def stream_scoring_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    batch_seconds: int = REPLAY_BATCH_SECONDS,
) -> DataFrame:
    """Score the log in one micro-batch per arrival-time interval, and report wait times and backlog per topic."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_empty_output_folder(spark, output, "lag")
    log_df = archive.log.read()
    replay = Replay(log_df, f"{output_dir}/topics")
    job = lag.serve_with_lag(
        replay.stream(), lambda: log_df, archive.logistic(), output_dir, replay.clock
    )
    return replay.run(job, slice_by_arrival(log_df, batch_seconds))
