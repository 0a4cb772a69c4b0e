"""Profile beats, subjects and raw recordings before training."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    stddev_samp,
    trim,
    upper,
    when,
)

from beatwatch.functions import waveform
from beatwatch.functions.numbers import all_finite, nullify_non_finite
from beatwatch.functions.texts import UNKNOWN, normalize_text
from beatwatch.layout import LABEL
from beatwatch.operators.beats import explode_samples
from beatwatch.operators.frames import create_literal_df
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.recordings import is_study_lead

TOTAL = "all"


def count_by_cohort(beats: DataFrame) -> DataFrame:
    """Count beats, complete beats, flat beats and subjects by cohort and label, with cohort and grand totals."""
    samples = col("samples")
    count_columns = ("n_beats", "n_complete", "n_flat")
    is_flat = (
        (array_max(samples) == 0) & (array_min(samples) == 0) & all_finite(samples)
    )
    subject_counts = (
        beats.select(
            "cohort",
            coalesce(col(LABEL).cast("string"), lit(UNKNOWN)).alias("label_text"),
            "subject_id",
            all_finite(samples).alias("is_complete"),
            is_flat.alias("is_flat"),
        )
        .groupBy("cohort", "label_text", "subject_id")
        .agg(
            count("*").alias("n_beats"),
            count_if("is_complete").alias("n_complete"),
            count_if("is_flat").alias("n_flat"),
        )
    )
    # A rollup of empty input returns no rows. A dummy row guarantees a grand total; its own groups are filtered out.
    dummy_row = create_literal_df(
        beats.sparkSession,
        [(None, "", None, 0, 0, 0)],
        subject_counts.schema.toNullable(),
    )
    return (
        subject_counts.unionByName(dummy_row)
        .rollup("cohort", "label_text")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            count_distinct("subject_id").alias("n_subjects"),
            (grouping("cohort") == 1).alias("is_grand_total"),
        )
        .filter("is_grand_total OR n_beats > 0")
        .drop("is_grand_total")
        .fillna(TOTAL, ["cohort", "label_text"])
    )


def count_by_diagnosis(subjects: DataFrame, signals: DataFrame) -> DataFrame:
    """Count subjects, subjects with recordings, records and signals per diagnosis."""
    diagnoses = subjects.select(
        "subject_id", normalize_text(col("diagnosis")).alias("diagnosis")
    )
    study_record_id = when(is_study_lead(col("lead_name")), col("record_id")).alias(
        "study_record_id"
    )
    signal_keys = signals.select(
        "subject_id", "record_id", "signal_id", study_record_id
    )
    distinct_count_columns = {
        "n_recorded": "subject_id",
        "n_records": "record_id",
        "n_signals": "signal_id",
        "n_lead_ii_records": "study_record_id",
    }
    recording_counts = (
        join_lookup(signal_keys, diagnoses, ["subject_id"], spread_by="signal_id")
        .groupBy("diagnosis")
        .agg(
            *(
                count_distinct(column).alias(name)
                for name, column in distinct_count_columns.items()
            )
        )
    )
    subject_counts = diagnoses.groupBy("diagnosis").agg(count("*").alias("n_subjects"))
    return subject_counts.join(recording_counts, "diagnosis", "left").fillna(
        0, list(distinct_count_columns)
    )


def profile_lead_quality(signals: DataFrame) -> DataFrame:
    """Report empty signals, missing and infinite samples, the longest gap and the range in millivolts per lead.

    Each signal is reduced to summary statistics before deduplication, so the sample arrays are never shuffled.
    """
    samples = col("samples")
    finite_samples = col("finite")
    lead_name = upper(trim("lead_name"))
    has_infinite = array_contains(samples, math.inf) | array_contains(
        samples, -math.inf
    )
    n_infinite = array_size(F.filter(samples, lambda value: F.abs(value) == math.inf))
    signal_stats = (
        signals.withColumn("finite", nullify_non_finite(samples))
        .select(
            "signal_id",
            when(lead_name != "", lead_name)
            .otherwise(UNKNOWN.upper())
            .alias("lead_name"),
            coalesce(array_size(samples), lit(0)).alias("n_samples"),
            waveform.count_missing(samples).alias("n_missing"),
            when(has_infinite, n_infinite).otherwise(0).alias("n_infinite"),
            waveform.longest_gap(samples).alias("longest_gap"),
            array_min(finite_samples).alias("min_mv"),
            array_max(finite_samples).alias("max_mv"),
        )
        .distinct()
    )
    return signal_stats.groupBy("lead_name").agg(
        count("*").alias("n_signals"),
        count_if(col("n_samples") == 0).alias("n_empty"),
        *(F.sum(name).alias(name) for name in ("n_samples", "n_missing", "n_infinite")),
        F.max("longest_gap").alias("longest_gap"),
        F.min("min_mv").alias("min_mv"),
        F.max("max_mv").alias("max_mv"),
    )


def compute_mean_waveform(beats: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and padding count of complete beats per label and sample position."""
    beats_with_length = beats.withColumn(
        "unpadded_length", waveform.unpadded_length(col("samples"))
    )
    return (
        explode_samples(beats_with_length, LABEL, "unpadded_length")
        .groupBy(LABEL, "sample_no")
        .agg(
            count("*").alias("n_beats"),
            avg("value").alias("mean_value"),
            stddev_samp("value").alias("std_value"),
            count_if(col("sample_no") > col("unpadded_length")).alias("n_padding"),
        )
    )
