"""Patient monitoring jobs: warnings, episodes, monitoring sessions and each patient's latest risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct
from pyspark.sql.types import StructType

from beatwatch.functions.outcomes import predicted_class
from beatwatch.functions.payloads import send_id
from beatwatch.functions.times import HOUR
from beatwatch.layout import WARNING_THRESHOLD
from beatwatch.models import Model
from beatwatch.operators import stretches
from beatwatch.operators.frames import cached, get_time_span
from beatwatch.operators.joins import join_lookup, filter_by_batch_keys
from beatwatch.operators.messages import get_valid_beats
from beatwatch.operators.scoring import predict
from beatwatch.operators.stretches import (
    MAX_GAP_SECONDS,
    MIN_EPISODE_BEATS,
    INTERVAL_KEY,
)
from beatwatch.sources.tables import (
    KeyedTable,
    TimePartitionedTable,
    read_table,
    write_batch,
)
from beatwatch.streaming.jobs import (
    StreamJob,
    create_foreach_batch_job,
    create_upsert_job,
)
from beatwatch.streaming.retries import deduplicate_sends
from beatwatch.streaming.serving import select_predictions, score_messages


def emit_early_warnings(
    messages: DataFrame,
    model: Model,
    subjects: DataFrame,
    folder: str,
    threshold: float = WARNING_THRESHOLD,
) -> StreamJob:
    """Append one warning per send scoring above ``threshold`` to ``<folder>/warnings``, enriched with sex and age."""
    high_risk_sends = deduplicate_sends(
        _score_sends(messages, model).filter(col("score") > threshold)
    )
    demographics = subjects.select("subject_id", "sex", "age")
    path = f"{folder}/warnings"
    schema = StructType(
        [*high_risk_sends.schema, *demographics.drop("subject_id").schema]
    )

    def write_warnings(sends: DataFrame, batch_id: int) -> None:
        with (
            cached(sends),
            cached(
                filter_by_batch_keys(demographics, sends, "subject_id")
            ) as batch_subjects,
        ):
            write_batch(
                join_lookup(
                    sends,
                    batch_subjects,
                    ["subject_id"],
                    spread_by="send_id",
                    how="left",
                ),
                path,
                batch_id,
            )

    return create_foreach_batch_job(
        high_risk_sends,
        folder,
        write_warnings,
        lambda: read_table(messages.sparkSession, path, schema),
    ).with_large_state()


def latest_risk(messages: DataFrame, model: Model, folder: str) -> StreamJob:
    """Maintain each subject's latest score, maximum score and score count in ``<folder>/latest_risk``."""
    latest = F.max(struct("sent_at", "score"))
    risks = (
        select_predictions(score_messages(_filter_known_subjects(messages), model))
        .groupBy("subject_id")
        .agg(
            latest["sent_at"].alias("last_sent_at"),
            latest["score"].alias("last_score"),
            predicted_class(latest["score"]).alias("last_prediction"),
            count("*").alias("n_scored"),
            F.max("score").alias("max_score"),
        )
    )
    return create_upsert_job(risks, folder, "latest_risk", ["subject_id"])


def monitoring_sessions(
    messages: DataFrame,
    model: Model,
    folder: str,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> StreamJob:
    """Incrementally sessionize each subject's messages into ``<folder>/sessions``.

    A new message can extend or merge sessions but never split them, so each batch is merged with the nearby
    stored sessions, and earlier messages are neither retained nor reread.
    """
    scored = score_messages(_filter_known_subjects(messages), model).select(
        "subject_id", "sent_at", "score"
    )
    sessions = _interval_table(messages, f"{folder}/sessions", stretches.SESSION_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        partial_sessions = stretches.build_partial_sessions(batch, max_gap_seconds)
        if batch_id == 0:
            sessions.replace(
                batch_id, stretches.merge_sessions(partial_sessions, max_gap_seconds)
            )
            return
        with cached(partial_sessions):
            overlapping = _read_overlapping_intervals(
                sessions,
                batch_id,
                stretches.expand_intervals(partial_sessions, max_gap_seconds),
            )
            sessions.merge(
                batch_id,
                stretches.merge_sessions(
                    partial_sessions.unionByName(overlapping), max_gap_seconds
                ),
                overlapping,
            )

    return create_foreach_batch_job(scored, folder, process_batch, sessions.read)


def sustained_warnings(
    messages: DataFrame,
    model: Model,
    folder: str,
    min_beats: int = MIN_EPISODE_BEATS,
    max_gap_seconds: int = MAX_GAP_SECONDS,
    period_seconds: int = HOUR,
) -> StreamJob:
    """Maintain each subject's episodes of consecutive positive beats in ``<folder>/episodes``.

    A late negative beat can split an episode, so every send's score is stored in ``<folder>/scores``, partitioned into
    periods of ``period_seconds``. A batch recomputes only the intervals it can affect: the stored episodes near each
    beat, plus a margin around the beat that covers the longest run still too short to be an episode. Only the
    partitions for those intervals are read.
    """
    sends = deduplicate_sends(
        _score_sends(_filter_known_subjects(messages), model)
    ).select("subject_id", "sent_at", "score")
    scores = TimePartitionedTable(
        messages.sparkSession, f"{folder}/scores", sends.schema, period_seconds
    )
    episodes = _interval_table(messages, f"{folder}/episodes", stretches.EPISODE_SCHEMA)

    def recompute_episodes(beats: DataFrame, batch_id: int) -> None:
        point_intervals = beats.withColumns(
            {"started_at": col("sent_at"), "ended_at": col("sent_at")}
        )
        with (
            cached(
                stretches.expand_intervals(point_intervals, min_beats * max_gap_seconds)
            ) as search_intervals,
            cached(
                _read_overlapping_intervals(episodes, batch_id, search_intervals)
            ) as overlapping,
        ):
            affected = stretches.expand_intervals(
                search_intervals.unionByName(overlapping.select(*INTERVAL_KEY)),
                0,
                max_gap_seconds,
            )
            with cached(stretches.explode_periods(affected, period_seconds)) as periods:
                stored_scores = scores.read(
                    period_no
                    for (period_no,) in periods.select("period_no").distinct().collect()
                )
                history = join_lookup(
                    stored_scores,
                    periods,
                    ["subject_id", "period_no"],
                    spread_by="sent_at",
                )
                affected_beats = history.filter(
                    "sent_at BETWEEN started_at AND ended_at"
                ).select(beats.columns)
                episodes.merge(
                    batch_id,
                    stretches.find_episodes(affected_beats, min_beats, max_gap_seconds),
                    overlapping,
                )

    def process_batch(beats: DataFrame, batch_id: int) -> None:
        with cached(beats):
            scores.add(beats, batch_id)
            if batch_id == 0:
                episodes.replace(
                    batch_id, stretches.find_episodes(beats, min_beats, max_gap_seconds)
                )
            else:
                recompute_episodes(beats, batch_id)

    return create_foreach_batch_job(
        sends, folder, process_batch, episodes.read
    ).with_large_state()


def _filter_known_subjects(messages: DataFrame) -> DataFrame:
    return messages.filter(col("subject_id").isNotNull())


def _score_sends(messages: DataFrame, model: Model) -> DataFrame:
    """Score valid messages and add their ``send_id``.

    The digest is computed first to avoid copying the payload through every validation and scoring step.
    """
    scored = predict(
        get_valid_beats(
            messages.withColumn("send_id", send_id()), model.scaling.length
        ),
        model,
    )
    return scored.select("send_id", "topic", "subject_id", "sent_at", "score")


def _interval_table(messages: DataFrame, path: str, schema: str) -> KeyedTable:
    """Create a ``KeyedTable`` of intervals.

    The key includes both start and end time, so time filters can skip files and row groups in every table version.
    """
    return KeyedTable(
        messages.sparkSession, path, StructType.fromDDL(schema), INTERVAL_KEY
    )


def _read_overlapping_intervals(
    table: KeyedTable, batch_id: int, search_intervals: DataFrame
) -> DataFrame:
    """Read the intervals, as of the previous batch, that overlap ``search_intervals`` for the same subject."""
    stored = table.read(before=batch_id)
    if span := get_time_span(search_intervals, "started_at", "ended_at"):
        stored = stored.filter(span.overlaps("started_at", "ended_at"))
    return stretches.filter_overlapping(stored, search_intervals)
