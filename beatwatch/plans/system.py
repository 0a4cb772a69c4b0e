"""End-to-end pipelines: train a model on CSV files, publish replay files, and score the resulting stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatwatch import workflows
from beatwatch.layout import ANONYMOUS_TOPIC, PATIENT_TOPIC
from beatwatch.operators import lines, messages
from beatwatch.operators.training import Classifier, Forest, Logistic, Perceptron
from beatwatch.sources.archive import Archive
from beatwatch.sources.tables import replace_table
from beatwatch.sources.topics import TopicFolder
from beatwatch.workspace import resolve_empty_output_folder, resolve_output_folder

_PREDICTION_COLUMNS = ("topic", "label", "prediction", "score")


def train_evaluate_save_logistic(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train a logistic regression on the training files, save it, and return evaluation metrics per split."""
    return _train(
        Archive(spark, data_dir),
        Logistic(),
        resolve_output_folder(spark, output, "logistic"),
    ).report()


def train_evaluate_save_forest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train a random forest on the training files, save it, and return evaluation metrics per split."""
    return _train(
        Archive(spark, data_dir),
        Forest(),
        resolve_output_folder(spark, output, "forest"),
    ).report()


def train_evaluate_save_mlp(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train a multilayer perceptron on the training files, save it, and return evaluation metrics per split."""
    return _train(
        Archive(spark, data_dir),
        Perceptron(),
        resolve_output_folder(spark, output, "mlp"),
    ).report()


def publish_replay_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish each replay line to its cohort's topic, and return the fields of all messages in the topics."""
    topics = TopicFolder(spark, resolve_output_folder(spark, output, "topics"))
    topics.publish(lines.to_messages(Archive(spark, data_dir).lines("replay_lines")))
    return messages.list_fields(
        topics.read().select("topic", col("payload").cast("string"))
    )


def replay_and_serve(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the replay files and score the messages with the live logistic regression."""
    archive = Archive(spark, data_dir)
    folder = resolve_output_folder(spark, output, "replay")
    topics = TopicFolder(spark, f"{folder}/topics")
    scored_df = workflows.publish_and_serve(
        archive.lines("replay_lines"), topics, archive.logistic(), folder
    )
    return scored_df.select(*_PREDICTION_COLUMNS)


def train_publish_serve(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train and save a logistic regression, publish the replay files, and score the messages with the saved model."""
    archive = Archive(spark, data_dir)
    folder = resolve_output_folder(spark, output, "system")
    run = workflows.train(
        archive.lines("training_lines"),
        Logistic(),
        f"{folder}/model",
        f"{folder}/rejected_lines",
    )
    topics = TopicFolder(spark, f"{folder}/topics")
    scored_df = workflows.publish_and_serve(
        archive.lines("replay_lines"), topics, run.require_model(), folder
    )
    return scored_df.select(*_PREDICTION_COLUMNS)


def monitor_raw_recordings(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    patient_topic: str = PATIENT_TOPIC,
    anonymous_topic: str = ANONYMOUS_TOPIC,
) -> DataFrame:
    """Publish beats from the raw recordings with their subject ID and timestamp, and score the resulting stream."""
    archive = Archive(spark, data_dir)
    folder = resolve_empty_output_folder(spark, output, "monitoring")
    routes = workflows.route_by_known_subject(
        archive.table("lead_signals"), patient_topic, anonymous_topic
    )
    topics = TopicFolder(spark, f"{folder}/topics")
    scored_df = workflows.monitor_recordings(
        routes, archive.table("beat_windows"), topics, archive.logistic(), folder
    )
    return scored_df.select("topic", "subject_id", "sent_at", "prediction", "score")


def _train(
    archive: Archive, classifier: Classifier, folder: str
) -> workflows.TrainingRun:
    """Train a classifier and write ``model``, ``rejected_lines`` and a ``preview`` of scored lines to ``folder``."""
    run = workflows.train(
        archive.lines("training_lines"),
        classifier,
        f"{folder}/model",
        f"{folder}/rejected_lines",
    )
    if run.model:
        replace_table(run.preview(), f"{folder}/preview")
    return run
