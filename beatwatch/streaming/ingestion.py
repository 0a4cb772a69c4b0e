"""Ingest CSV files, valid sends and rejected messages into durable tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from beatwatch.functions.times import utc_day
from beatwatch.layout import BEAT_LENGTH, LABEL
from beatwatch.operators.frames import cached
from beatwatch.operators.lines import validate_by_position
from beatwatch.operators.messages import (
    get_rejected_messages,
    get_valid_beats,
    with_send_id,
)
from beatwatch.sources.csv_files import (
    compute_block_offsets,
    assign_line_numbers,
    original_name,
    with_read_order,
)
from beatwatch.sources.tables import read_batches, write_batch
from beatwatch.streaming.jobs import (
    StreamJob,
    create_append_job,
    create_foreach_batch_job,
)
from beatwatch.streaming.retries import deduplicate_sends

LOADED, REJECTED = "loaded", "rejected"

_LOADED_LINES_SCHEMA = (
    "file_name string, line_no bigint, cohort string, samples array<double>, label bigint,"
    " reason string, cell_no int, n_cells int, line_text string, status string"
)


def load_csv_files(
    text_stream: DataFrame, folder: str, length: int = BEAT_LENGTH
) -> StreamJob:
    """Load each file from ``csv_files.stream_text`` once, validating its lines by column position.

    Valid beats are appended to ``<folder>/lines/status=loaded`` and invalid lines to the ``status=rejected`` partition.
    """
    path = f"{folder}/lines"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        lines = with_read_order(batch)
        with cached(compute_block_offsets(lines)) as offsets:
            validated = validate_by_position(
                assign_line_numbers(lines, offsets), length
            )
            status = when(col("reason").isNull(), LOADED).otherwise(REJECTED)
            annotated = validated.withColumns(
                {"file_name": original_name(col("file_name")), "status": status}
            )
            write_batch(annotated, path, batch_id, ["status"])

    schema = StructType.fromDDL(_LOADED_LINES_SCHEMA)
    return create_foreach_batch_job(
        text_stream,
        folder,
        process_batch,
        lambda: read_batches(text_stream.sparkSession, path, schema),
    )


def quarantine_rejects(
    messages: DataFrame, folder: str, length: int = BEAT_LENGTH
) -> StreamJob:
    """Append messages that can't be scored to ``<folder>/rejects``, with their rejection reason and payload."""
    return create_append_job(get_rejected_messages(messages, length), folder, "rejects")


def archive_sends(
    messages: DataFrame, folder: str, length: int = BEAT_LENGTH
) -> StreamJob:
    """Archive parsed, valid sends to ``<folder>/sends/sent_day=<UTC day>``, deduplicating arbitrarily late retries."""
    sends = with_send_id(get_valid_beats(messages, length)).select(
        "send_id", "topic", "subject_id", "sent_at", "samples", LABEL
    )
    unique_sends = deduplicate_sends(sends).withColumn(
        "sent_day", utc_day(col("sent_at"))
    )
    return create_append_job(
        unique_sends, folder, "sends", ["sent_day"]
    ).with_large_state()
