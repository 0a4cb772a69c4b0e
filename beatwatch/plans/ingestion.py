"""Ingestion jobs that read, write and validate beats in CSV files and messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from beatwatch.layout import COHORTS, HEALTHY
from beatwatch.operators import beats, lines, messages
from beatwatch.sources import csv_files
from beatwatch.sources.archive import Archive
from beatwatch.sources.tables import replace_table
from beatwatch.sources.topics import MESSAGE_KEY
from beatwatch.streaming import ingestion
from beatwatch.workspace import resolve_empty_output_folder, resolve_output_folder


def csv_typed_scan(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse both cohorts' training files by column position and write them to a single table."""
    parsed_df = lines.parse_by_position(
        Archive(spark, data_dir).lines("training_lines")
    )
    return replace_table(
        parsed_df.select("cohort", "samples", "label"),
        resolve_output_folder(spark, output, "typed-beats"),
    )


def csv_conform_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each replay file by its header names, regardless of column order."""
    parsed_df = lines.parse_by_name(Archive(spark, data_dir).lines("replay_lines"))
    return parsed_df.select("file_name", "line_no", "samples", "n_null", "label")


def csv_reject_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine invalid training lines with the error location and rejection reason."""
    validated_df = lines.validate_by_position(
        Archive(spark, data_dir).lines("training_lines")
    )
    return replace_table(
        lines.rejected_lines(validated_df),
        resolve_output_folder(spark, output, "rejected-lines"),
    )


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each training and replay file's header against the standard header and the file's data lines."""
    archive = Archive(spark, data_dir)
    training_df = archive.table("training_lines").withColumn("source", lit("training"))
    replay_df = archive.table("replay_lines").withColumn("source", lit("replay"))
    return lines.audit_headers(
        training_df.unionByName(replay_df), ["source", "file_name"]
    )


def csv_export_cohorts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the usable beats to CSV files partitioned by cohort, then read them back."""
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "cohort-files")
    csv_files.write_beat_files(
        beats.unpack_samples(archive.on_all_cores("beats", archive.usable_beats())),
        output_dir,
        ["cohort"],
    )
    return beats.pack_samples(
        csv_files.read_beat_files(spark, output_dir, ["cohort"])
    ).select("cohort", "samples", "label")


def csv_incremental_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Restore and incrementally load the training files one cohort at a time, and return a summary per file."""
    output_dir = resolve_empty_output_folder(spark, output, "incremental-load")
    archived_df = Archive(spark, data_dir).table("training_lines")
    is_normal = col("cohort") == COHORTS[HEALTHY]
    for cohort_filter in (is_normal, ~is_normal):
        csv_files.restore_files(
            archived_df.filter(cohort_filter), f"{output_dir}/landing"
        )
        loaded_df = ingestion.load_csv_files(
            csv_files.stream_text(spark, f"{output_dir}/landing"), output_dir
        ).catch_up()
    return lines.summarise_validation(loaded_df)


def message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every stored beat as a message, then decode the payloads to show the round trip."""
    archive = Archive(spark, data_dir)
    encoded_df = messages.encode(archive.on_all_cores("beats", archive.beats())).select(
        "beat_id", "topic", "payload"
    )
    return messages.decode_payloads(encoded_df)


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's valid messages as typed rows in wide format, for tools that need one column per sample."""
    valid_df = messages.get_valid_beats(Archive(spark, data_dir).messages())
    return beats.unpack_samples(valid_df.select(*MESSAGE_KEY, "label", "samples"))


def message_rejects(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the log and quarantine invalid messages with their rejection reason."""
    output_dir = resolve_output_folder(spark, output, "rejects")
    job = ingestion.quarantine_rejects(
        Archive(spark, data_dir).message_stream(), output_dir
    )
    return job.catch_up().select(*MESSAGE_KEY, "reason", "sample_no", "payload")


def message_archive_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Stream the log into a typed table, deduplicating producer retries."""
    job = ingestion.archive_sends(
        Archive(spark, data_dir).message_stream(),
        resolve_output_folder(spark, output, "sends"),
    )
    return job.catch_up().drop("send_id", "sent_day")
