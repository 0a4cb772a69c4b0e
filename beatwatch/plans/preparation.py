"""Preparation jobs that extract beats from raw recordings, split datasets and build features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatwatch import workflows
from beatwatch.layout import SEED
from beatwatch.operators import beats, features, lines, messages, recordings, splits
from beatwatch.sources.archive import Archive
from beatwatch.sources.tables import replace_table
from beatwatch.sources.topics import MESSAGE_KEY
from beatwatch.workspace import resolve_output_folder


def prepare_beat_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build the labelled training and replay CSV files from the raw recordings."""
    archive = Archive(spark, data_dir)
    prepared_df = workflows.prepare_beat_files(
        archive.table("lead_signals"),
        archive.table("beat_windows"),
        archive.table("subjects"),
        resolve_output_folder(spark, output, "beat-files"),
    )
    return prepared_df.select(
        "window_id", "signal_id", "subject_id", "label", "portion", "samples"
    )


def signal_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the null and NaN samples of every raw signal with zero."""
    return recordings.fill_missing(
        Archive(spark, data_dir).table("lead_signals").select("signal_id", "samples")
    )


def signal_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop every lead signal to the beat windows marked by the recorder."""
    archive = Archive(spark, data_dir)
    cropped_df = recordings.crop(
        archive.table("lead_signals"), archive.table("beat_windows")
    )
    return cropped_df.select(
        "window_id", "signal_id", "lead_name", "samples", "truncated"
    )


def signal_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every raw signal from 1000 Hz to 125 Hz."""
    return recordings.downsample(
        Archive(spark, data_dir).table("lead_signals").select("signal_id", "samples")
    )


def signal_pad_to_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the marked beats of every lead at 125 Hz and pad or truncate them to the fixed length."""
    archive = Archive(spark, data_dir)
    beats_df = recordings.extract_beats(
        archive.table("lead_signals"), archive.table("beat_windows")
    )
    return recordings.pad_to_length(
        beats_df.select("window_id", "signal_id", "samples")
    )


def cohort_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and label the lead II signals of infarction patients and healthy controls."""
    archive = Archive(spark, data_dir)
    study_df = recordings.select_study_signals(
        archive.table("lead_signals"), archive.table("subjects")
    )
    return recordings.deduplicate_signals(
        study_df.select("signal_id", "record_id", "subject_id", "label", "samples")
    )


def class_holdout(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Hold out exactly 20% of each class for replay, and write the beats partitioned by portion and label."""
    split_df = splits.assign_stratified_holdout(
        Archive(spark, data_dir).beats(), ["beat_id"]
    )
    written_df = replace_table(
        split_df, resolve_output_folder(spark, output, "holdout"), ["portion", "label"]
    )
    return written_df.select("beat_id", "label", "portion")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the beats 75/25 into train and test sets by beat ID."""
    return splits.split_rows(
        Archive(spark, data_dir).table("beats").select("beat_id", "label"), ["beat_id"]
    )


def split_keyless_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    train_share: float = splits.TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the usable training lines by row content alone (75/25 by default), preserving duplicates."""
    validated_df = lines.validate_by_position(
        Archive(spark, data_dir).lines("training_lines")
    )
    return splits.split_keyless(
        beats.filter_labelled(validated_df).select("cohort", "samples", "label"),
        train_share,
        seed,
    )


def subject_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the beats 75/25 into train and test sets by subject."""
    return splits.split_subjects(
        Archive(spark, data_dir).table("beats").select("beat_id", "subject_id", "label")
    )


def feature_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each beat's samples into a feature vector, or report the invalid samples that prevent it."""
    assembled_df = beats.assemble_features(Archive(spark, data_dir).table("beats"))
    return assembled_df.select(
        "beat_id", "features", "label", "n_invalid", "first_invalid"
    )


def minmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum at each sample position over the usable beats."""
    return features.compute_sample_ranges(Archive(spark, data_dir).usable_beats())


def minmax_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale valid messages with ranges fitted on the usable beats. Return no rows if no beats are usable."""
    archive = Archive(spark, data_dir)
    scaler = features.fit_scaling(archive.usable_beats())
    valid_df = messages.get_valid_beats(archive.messages()).select(
        *MESSAGE_KEY, col("samples").alias("features")
    )
    return (
        valid_df.withColumn("features", scaler.apply("features"))
        if scaler
        else valid_df.limit(0)
    )
