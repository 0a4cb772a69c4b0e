"""Multi-step workflows that write files, shared by the CLI and the archive's plans."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from beatwatch.functions.outcomes import OUTCOMES
from beatwatch.functions.times import MICROS_PER_SECOND
from beatwatch.layout import (
    BEAT_LENGTH,
    COHORTS,
    DECISION_THRESHOLD,
    INFARCTION,
    LABEL,
    RECORDING_HZ,
    SEED,
    TOPICS,
)
from beatwatch.models import Model
from beatwatch.operators import (
    beats,
    evaluation,
    lines,
    recordings,
    rescoring,
    scoring,
    splits,
)
from beatwatch.operators.frames import create_literal_df, fill_missing_groups
from beatwatch.operators.messages import encode_unlabelled
from beatwatch.operators.training import Classifier, TrainingSet
from beatwatch.sources.csv_files import write_beat_files
from beatwatch.sources.model_store import load_model, save_model
from beatwatch.sources.tables import KeyedTable, replace_table
from beatwatch.sources.topics import MESSAGE_KEY, Topics, route_to_topics
from beatwatch.streaming.serving import select_predictions, score_messages, serve
from beatwatch.workspace import materialize_to_parquet

logger = logging.getLogger(__name__)

LINE_KEY = ("file_name", "line_no")


@dataclass(frozen=True)
class TrainingRun:
    """Result of a training run: the validated lines with their ``split``, and the model reloaded from storage.

    ``model`` is None if there were no usable training lines; any previously saved model is then left in place.
    """

    checked: DataFrame
    model: Model | None

    def require_model(self) -> Model:
        if self.model is None:
            raise ValueError("none of the training lines can be trained on")
        return self.model

    def preview(self, n_rows: int = scoring.PREVIEW_ROWS) -> DataFrame:
        """Return the label, prediction and class probabilities for the first ``n_rows`` training lines."""
        return scoring.preview(
            _select_training_beats(self.checked), self.require_model(), LINE_KEY, n_rows
        )

    def report(self) -> DataFrame:
        """Return one row of metrics per split, with usable, positive and rejected line counts across all files."""
        totals = self.checked.agg(
            count(LABEL).alias("total_usable"),
            count_if(col(LABEL) == INFARCTION).alias("total_positive"),
            count("reason").alias("total_rejected"),
        ).first()
        score = self.model.score() if self.model else lit(DECISION_THRESHOLD)
        metrics = evaluation.evaluate(
            beats.filter_labelled(self.checked).withColumn("score", score), ["split"]
        )
        expected_splits = create_literal_df(
            self.checked.sparkSession, [(splits.TRAIN,), (splits.TEST,)], "split string"
        )
        return fill_missing_groups(
            metrics, expected_splits, ["n_rows", *OUTCOMES]
        ).select(
            "split",
            *evaluation.REPORT_COLUMNS,
            *(
                lit(total).cast("bigint").alias(name)
                for name, total in totals.asDict().items()
            ),
        )


@dataclass(frozen=True)
class ChallengerResult:
    """Beats with their ``split``, ``incumbent_score`` and ``challenger_score``, plus each model's ``test`` ROC AUC."""

    scored: DataFrame
    incumbent_auc: float | None
    challenger_auc: float | None

    @property
    def promoted(self) -> bool:
        return (
            None not in (self.incumbent_auc, self.challenger_auc)
            and self.challenger_auc > self.incumbent_auc
        )


def train(
    csv_lines: DataFrame,
    classifier: Classifier,
    model_path: str,
    rejects_path: str,
    length: int = BEAT_LENGTH,
    train_fraction: float = splits.TRAIN_FRACTION,
    seed: int = SEED,
) -> TrainingRun:
    """Validate training lines, write the rejects, fit on ``train_fraction`` of the valid lines and save the model."""
    spark = csv_lines.sparkSession
    validated = materialize_to_parquet(
        splits.split_rows(
            lines.validate_by_position(csv_lines, length),
            LINE_KEY,
            train_fraction,
            seed,
        )
    )
    replace_table(lines.rejected_lines(validated), rejects_path)
    training_set = TrainingSet.of(_select_training_beats(validated), is_staged=True)
    if training_set is None:
        logger.warning(
            "no line can be trained on, so no model is saved; see the rejects in %s",
            rejects_path,
        )
        return TrainingRun(validated, None)
    save_model(spark, training_set.fit(classifier), model_path)
    logger.info(
        "saved a %s model, trained on %d beats, to %s",
        classifier.kind,
        training_set.n_beats,
        model_path,
    )
    return TrainingRun(validated, load_model(spark, model_path))


def train_and_promote_challenger(
    split_beats: DataFrame, classifier: Classifier, served_model_path: str
) -> ChallengerResult:
    """Fit a challenger on the ``train`` split of usable beats, and promote it if its ``test`` ROC AUC is higher.

    If the training split does not contain both classes, no challenger is fitted and its scores are null.
    """
    spark = split_beats.sparkSession
    incumbent = load_model(spark, served_model_path)
    training_set = TrainingSet.of(split_beats.filter(col("split") == splits.TRAIN))
    scored = split_beats.withColumn("incumbent_score", incumbent.score())
    if not (training_set and training_set.has_both_classes):
        return ChallengerResult(
            scored.withColumn("challenger_score", lit(None).cast("double")), None, None
        )

    challenger = training_set.fit(classifier)
    models = [
        replace(incumbent, name="incumbent"),
        replace(challenger, name="challenger"),
    ]
    test_scores = scoring.score_per_model(
        split_beats.filter(col("split") == splits.TEST), models
    )
    auc_by_model = dict(
        evaluation.evaluate(test_scores, ["model_name"])
        .select("model_name", "roc_auc")
        .collect()
    )
    scored = scored.withColumn("challenger_score", challenger.score())
    result = ChallengerResult(
        scored, auc_by_model.get("incumbent"), auc_by_model.get("challenger")
    )
    if result.promoted:
        save_model(spark, challenger, served_model_path)
    return result


def publish_and_serve(
    csv_lines: DataFrame,
    topics: Topics,
    model: Model,
    folder: str,
    topic_names: Sequence[str] = TOPICS,
) -> DataFrame:
    """Publish replay lines to their cohorts' topics, score all pending messages and return the predictions."""
    topics.publish(lines.to_messages(csv_lines, dict(zip(COHORTS, topic_names))))
    return select_predictions(
        serve(topics.subscribe(topic_names), model, folder).catch_up()
    )


def route_by_known_subject(
    signals: DataFrame, patient_topic: str, anonymous_topic: str
) -> dict[str, DataFrame]:
    """Build the topic-to-signals mapping for ``monitor_recordings``, splitting on whether ``subject_id`` is null."""
    if patient_topic == anonymous_topic:
        return {patient_topic: signals}
    is_anonymous = col("subject_id").isNull()
    return {
        patient_topic: signals.filter(~is_anonymous),
        anonymous_topic: signals.filter(is_anonymous),
    }


def monitor_recordings(
    signals_by_topic: Mapping[str, DataFrame],
    windows: DataFrame,
    topics: Topics,
    model: Model,
    folder: str,
) -> DataFrame:
    """Extract beats from raw signals, publish them to each signal's topic, score them and return the predictions.

    Each message carries its signal's subject ID and uses the beat's start time as ``sent_at``.
    """
    length = model.scaling.length
    offset_micros = col("start_sample").cast("bigint") * (
        MICROS_PER_SECOND // RECORDING_HZ
    )
    beat_start_time = timestamp_micros(unix_micros("recorded_at") + offset_micros)
    screening_beats = recordings.build_screening_beats(
        route_to_topics(signals_by_topic), windows, length
    )
    outgoing_beats = screening_beats.select(
        "topic", "subject_id", beat_start_time.alias("sent_at"), "samples"
    )
    topics.publish(encode_unlabelled(outgoing_beats, length))
    return select_predictions(
        serve(topics.subscribe(list(signals_by_topic)), model, folder).catch_up()
    )


def prepare_beat_files(
    signals: DataFrame,
    windows: DataFrame,
    subjects: DataFrame,
    folder: str,
    length: int = BEAT_LENGTH,
) -> DataFrame:
    """Write the study's beats as CSV files in ``<folder>/portion=<p>/cohort=<c>``, and return them with their IDs."""
    study_beats = materialize_to_parquet(
        recordings.build_study_beats(signals, windows, subjects, length)
    )
    split_beats = splits.assign_stratified_holdout(
        study_beats, ["window_id", "signal_id"]
    )
    cohort = lit(list(COHORTS))[col(LABEL).cast("int")]
    wide_beats = beats.unpack_samples(split_beats.withColumn("cohort", cohort), length)
    write_beat_files(wide_beats, folder, ["portion", "cohort"], length)
    return split_beats


def rescore(message_log: DataFrame, model: Model, path: str) -> DataFrame:
    """Score logged messages, merge the results into the prediction table at ``path``, and return that table.

    The merged table is written as a new version, so an interrupted merge leaves the previous version intact.
    """
    predictions = select_predictions(score_messages(message_log, model))
    schema = StructType(
        [
            *message_log.select(*MESSAGE_KEY).schema,
            *StructType.fromDDL(rescoring.RESULT_SCHEMA),
        ]
    )
    table = KeyedTable(message_log.sparkSession, path, schema, MESSAGE_KEY)
    table.replace(
        table.next_version(),
        rescoring.merge_predictions(table.read(), predictions, MESSAGE_KEY),
    )
    if superseded := table.superseded_folders():
        logger.info(
            "once nobody reads them, these earlier versions can be removed: %s",
            ", ".join(superseded),
        )
    return table.read()


def _select_training_beats(validated: DataFrame) -> DataFrame:
    """Return the labelled beats in the training split. Only lines that passed validation have a label."""
    return beats.filter_labelled(validated).filter(col("split") == splits.TRAIN)
