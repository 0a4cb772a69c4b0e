"""Score incoming messages with any saved model.

All topics share one streaming query, so a failure on any topic stops the job immediately. Decoding and scoring
run in a single stateless stage with no shuffle, and the model is fixed for the duration of a run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from beatwatch.functions.outcomes import is_positive
from beatwatch.layout import LABEL
from beatwatch.models import Model
from beatwatch.operators.frames import cached
from beatwatch.operators.joins import broadcast_if_small
from beatwatch.operators.likelihood import with_likelihood
from beatwatch.operators.messages import decode
from beatwatch.operators.scoring import PREVIEW_ROWS, predict
from beatwatch.sources.tables import read_batches, write_batch, write_once
from beatwatch.sources.topics import MESSAGE_KEY, PARTITION_KEY
from beatwatch.streaming.jobs import (
    StreamJob,
    create_append_job,
    create_foreach_batch_job,
)
from beatwatch.workspace import checkpoint

SCORED, REJECTED = "scored", "rejected"


def score_messages(
    messages: DataFrame, model: Model, *, strict: bool = False
) -> DataFrame:
    """Decode and score a batch or streaming DataFrame, returning every message with a ``status``.

    ``scored`` rows have ``label``, ``score`` and ``prediction``. ``rejected`` rows instead have the ``reason``
    and ``sample_no`` from ``decode``. Only rejected rows retain their ``payload``.
    """
    is_valid = col("reason").isNull()
    decoded = decode(messages, model.scaling.length, strict=strict).withColumns(
        {
            "status": when(is_valid, SCORED).otherwise(REJECTED),
            "payload": when(~is_valid, col("payload")),
        }
    )
    return (
        predict(decoded, model)
        .withColumn("model_name", lit(model.name))
        .drop("samples")
    )


def select_predictions(results: DataFrame) -> DataFrame:
    """Filter the output of ``score_messages`` to the scored rows."""
    return results.filter(col("status") == SCORED)


def serve(
    messages: DataFrame,
    model: Model,
    folder: str,
    *,
    run_no: int = 1,
    strict: bool = False,
) -> StreamJob:
    """Append predictions to ``<folder>/results/status=scored`` and rejects to the ``status=rejected`` partition.

    Both partitions are committed atomically, so each message is written to exactly one even if the job is stopped.
    Read from ``<folder>/results`` to exclude uncommitted files of an interrupted batch. Rows are tagged with ``run_no``.
    """
    results = score_messages(messages, model, strict=strict).withColumn(
        "run_no", lit(run_no)
    )
    return create_append_job(results, folder, "results", ["status"])


def serve_with_batch_no(messages: DataFrame, model: Model, folder: str) -> StreamJob:
    """Like ``serve``, but tag each output row with the ``batch_no`` of its micro-batch."""
    path = f"{folder}/results"
    results = score_messages(messages, model)
    return create_foreach_batch_job(
        results,
        folder,
        lambda batch_df, batch_no: write_batch(batch_df, path, batch_no, ["status"]),
        lambda: read_batches(messages.sparkSession, path, results.schema),
    )


def serve_to_console(
    messages: DataFrame,
    model: Model,
    folder: str,
    *,
    n_rows: int = PREVIEW_ROWS,
    strict: bool = False,
) -> StreamJob:
    """Write all results like ``serve_with_batch_no``, and print the first ``n_rows`` predictions of each batch."""
    path = f"{folder}/results"
    results = score_messages(messages, model, strict=strict)

    def write_and_show(batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            write_batch(batch_df, path, batch_no, ["status"])
            select_predictions(batch_df).select(
                *MESSAGE_KEY, LABEL, "prediction", "score"
            ).show(n_rows, truncate=False)

    return create_foreach_batch_job(
        results,
        folder,
        write_and_show,
        lambda: read_batches(messages.sparkSession, path, results.schema),
    )


def serve_likelihoods(
    messages: DataFrame,
    model: Model,
    calibrator: IsotonicRegressionModel | None,
    folder: str,
) -> StreamJob:
    """Append each valid message's score and its likelihood from ``calibrator`` to ``<folder>/likelihoods``."""
    scored = select_predictions(score_messages(messages, model)).select(
        *MESSAGE_KEY, "score"
    )
    return create_append_job(with_likelihood(scored, calibrator), folder, "likelihoods")


def resolve_start_offsets(
    message_log: DataFrame, start_time: datetime | None, folder: str
) -> DataFrame:
    """Resolve a new consumer's starting offsets from ``start_time``, or from the end of the log if it is None.

    Per partition, ``start_offset`` is the first offset that arrived at or after ``start_time``, or null if the
    consumer starts after ``last_offset``. The offsets are persisted in the consumer's folder and reused on restart.
    """

    def compute_offsets() -> DataFrame:
        offset_since_start = when(
            col("arrived_at") >= lit(start_time), col("msg_offset")
        )
        offsets = message_log.groupBy(*PARTITION_KEY).agg(
            F.min(offset_since_start).alias("start_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
        return (
            _mark_skipped(message_log, checkpoint(offsets))
            .groupBy(offsets.columns)
            .agg(
                F.min(when(~col("is_skipped"), col("arrived_at"))).alias(
                    "first_wanted_at"
                ),
                F.max("arrived_at").alias("last_arrived_at"),
            )
        )

    return write_once(message_log.sparkSession, compute_offsets, f"{folder}/start")


def filter_from_offsets(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Keep messages from each partition's starting offset on, including all logged after ``offsets`` was resolved.

    A lower bound on their arrival time is pushed down to the scan, so older payloads are not read.
    """
    min_arrival_micros = offsets.agg(
        unix_micros(least(F.min("first_wanted_at"), F.max("last_arrived_at")))
    ).first()[0]
    if min_arrival_micros is None:
        return messages
    recent_messages = messages.filter(
        col("arrived_at") >= timestamp_micros(lit(min_arrival_micros))
    )
    return (
        _mark_skipped(recent_messages, offsets)
        .filter("NOT is_skipped")
        .select(messages.columns)
    )


def summarise_consumption(
    message_log: DataFrame, offsets: DataFrame, results: DataFrame
) -> DataFrame:
    """Count skipped, scored, positive and rejected messages per partition for a consumer started at ``offsets``."""
    skipped_counts = (
        _mark_skipped(message_log, offsets)
        .groupBy(*PARTITION_KEY, "start_offset")
        .agg(count_if("is_skipped").alias("n_skipped"))
    )
    conditions = {
        "n_scored": col("status") == SCORED,
        "n_positive": is_positive(col("score")),
        "n_rejected": col("status") == REJECTED,
    }
    result_counts = results.groupBy(*PARTITION_KEY).agg(
        *(count_if(cond).alias(name) for name, cond in conditions.items())
    )
    return skipped_counts.join(result_counts, list(PARTITION_KEY), "left").fillna(
        0, list(conditions)
    )


def _mark_skipped(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    effective_start_offset = coalesce("start_offset", col("last_offset") + 1)
    return messages.join(
        broadcast_if_small(offsets), list(PARTITION_KEY), "left"
    ).withColumn(
        "is_skipped", (col("msg_offset") < effective_start_offset).eqNullSafe(True)
    )
