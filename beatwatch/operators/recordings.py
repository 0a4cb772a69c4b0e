"""Transform raw multi-lead recordings into fixed-length beats for model input.

*Signals* have ``signal_id``, ``record_id``, ``subject_id``, ``lead_name`` and ``samples``. *Windows* locate the
beats in all leads of a record with ``window_id``, ``record_id``, ``start_sample`` and ``n_samples``. In both,
repeated uploads produce exact duplicate rows, which count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from beatwatch.functions import waveform
from beatwatch.functions.numbers import is_finite
from beatwatch.functions.texts import normalize_text
from beatwatch.layout import BEAT_LENGTH, HEALTHY, INFARCTION, LABEL
from beatwatch.operators.frames import prevent_filter_pushdown
from beatwatch.operators.joins import broadcast_if_small, fits_broadcast, join_lookup
from beatwatch.workspace import checkpoint

# The lead and the two diagnoses used in the study, in the form returned by ``normalize_text``.
STUDY_LEAD = "ii"
INFARCTION_DIAGNOSIS = "myocardial infarction"
HEALTHY_DIAGNOSIS = "healthy control"

WINDOWS_PER_SHARD = 2_000


def is_study_lead(lead_name: Column) -> Column:
    return normalize_text(lead_name) == STUDY_LEAD


def deduplicate_signals(signals: DataFrame) -> DataFrame:
    """Keep one row per ``signal_id``. This triggers a shuffle, so filter rows and reduce their size first."""
    return signals.dropDuplicates(["signal_id"])


def fill_missing(signals: DataFrame, fill_value: float = 0.0) -> DataFrame:
    """Deduplicate signals and replace null and NaN samples with ``fill_value``, counting them in ``n_filled``."""
    samples = col("samples")
    fill_exprs = {
        "samples": waveform.fill_missing(samples, fill_value),
        "n_filled": waveform.count_missing(samples),
    }
    return deduplicate_signals(signals).withColumns(fill_exprs)


def downsample(
    signals: DataFrame, factor: int = waveform.DOWNSAMPLING_FACTOR
) -> DataFrame:
    """Keep every ``factor``-th sample, deduplicate signals and store the new length in ``n_samples``."""
    downsampled = signals.withColumn(
        "samples", waveform.downsample(col("samples"), factor)
    )
    return deduplicate_signals(downsampled).withColumn(
        "n_samples", array_size("samples")
    )


def select_study_signals(signals: DataFrame, subjects: DataFrame) -> DataFrame:
    """Select and label the study-lead signals of infarction patients and healthy controls. Duplicates are kept."""
    diagnosis = normalize_text(col("diagnosis"))
    label = when(diagnosis == INFARCTION_DIAGNOSIS, INFARCTION).when(
        diagnosis == HEALTHY_DIAGNOSIS, HEALTHY
    )
    labels = subjects.select("subject_id", label.cast("bigint").alias(LABEL)).dropna(
        subset=LABEL
    )
    return join_lookup(
        signals.filter(is_study_lead(col("lead_name"))),
        labels,
        ["subject_id"],
        spread_by="signal_id",
    )


def crop(
    signals: DataFrame,
    windows: DataFrame,
    selected_signals: DataFrame | None = None,
    windows_per_share: int = WINDOWS_PER_SHARD,
    factor: int = 1,
) -> DataFrame:
    """Slice each signal by its record's windows, returning one row per signal and window that starts within it.

    ``samples`` holds the segment, downsampled by ``factor``, and ``truncated`` flags windows that extend past the end
    of the signal. If given, ``selected_signals`` lists the signals to crop by ``signal_id`` and ``record_id``, and its
    other columns are passed through.

    Samples are shuffled once, during deduplication. Downsampled segments are much smaller than their signals, so they
    are sliced before that shuffle if the measured size of the windows allows a broadcast. Otherwise, and for skewed
    records with very many windows, the raw samples are shuffled and then joined to their windows.
    """
    samples = col("samples")
    start = col("start_sample")
    length = col("n_samples")
    valid_windows = checkpoint(
        windows.filter((start >= 0) & (length > 0)).dropDuplicates(["window_id"])
    )
    n_shards = ceil(count("*") / windows_per_share).alias("n_shares")
    hot_keys = broadcast_if_small(
        checkpoint(
            valid_windows.groupBy("record_id").agg(n_shards).filter("n_shares > 1")
        )
    )

    def slice_segments(joined: DataFrame) -> DataFrame:
        n_remaining = array_size(samples) - start
        segments = (
            joined.filter(n_remaining > 0)
            .withColumns(
                {
                    "samples": waveform.crop(samples, start, length),
                    "truncated": n_remaining < length,
                }
            )
            .select(
                "signal_id",
                *joined.drop("signal_id", "n_samples", "truncated").columns,
                "truncated",
            )
        )
        return (
            segments
            if factor == 1
            else segments.withColumn("samples", waveform.downsample(samples, factor))
        )

    if factor == 1 or selected_signals is not None or not fits_broadcast(valid_windows):
        return slice_segments(
            _join_windows_sharded(signals, valid_windows, hot_keys, selected_signals)
        )

    unskewed_windows = valid_windows.join(hot_keys, "record_id", "left_anti")
    unskewed = join_lookup(
        signals.dropna(subset="signal_id"),
        unskewed_windows,
        ["record_id"],
        spread_by="signal_id",
    )
    beats = slice_segments(unskewed).dropDuplicates(["signal_id", "window_id"])
    if hot_keys.isEmpty():
        return beats
    skewed_signals, skewed_windows = (
        df.join(hot_keys, "record_id", "left_semi") for df in (signals, valid_windows)
    )
    return beats.unionByName(
        slice_segments(_join_windows_sharded(skewed_signals, skewed_windows, hot_keys))
    )


def extract_beats(
    signals: DataFrame,
    windows: DataFrame,
    selected_signals: DataFrame | None = None,
    factor: int = waveform.DOWNSAMPLING_FACTOR,
) -> DataFrame:
    """Crop signals into variable-length beats, downsampled to the beat sampling rate."""
    return crop(signals, windows, selected_signals, factor=factor).drop("truncated")


def pad_to_length(beats: DataFrame, length: int = BEAT_LENGTH) -> DataFrame:
    """Pad or truncate beats to ``length``; ``n_padded`` counts the zeros added and ``n_cut`` the samples dropped."""
    length_diff = array_size("samples") - length
    return beats.withColumns(
        {
            "samples": waveform.pad_or_truncate(col("samples"), length),
            "n_padded": greatest(-length_diff, lit(0)),
            "n_cut": greatest(length_diff, lit(0)),
        }
    )


def build_study_beats(
    signals: DataFrame,
    windows: DataFrame,
    subjects: DataFrame,
    length: int = BEAT_LENGTH,
) -> DataFrame:
    """Build the study cohort's labelled beats: crop, downsample, fill missing samples, then pad or truncate."""
    study_signals = select_study_signals(signals, subjects).select(
        "signal_id", "record_id", LABEL
    )
    beats = extract_beats(
        signals.filter(is_study_lead(col("lead_name"))), windows, study_signals
    )
    filled = beats.withColumn("samples", waveform.fill_missing(col("samples")))
    return pad_to_length(filled, length).select(
        "window_id", "signal_id", "subject_id", LABEL, "samples"
    )


def build_screening_beats(
    signals: DataFrame, windows: DataFrame, length: int = BEAT_LENGTH
) -> DataFrame:
    """Build model-ready study-lead beats for all subjects: fill missing samples, min-max scale to 0..1, then pad.

    Beats that are flat or contain an infinite sample can't be scaled and are dropped.
    """
    samples = col("samples")
    min_value = col("least")
    max_value = col("greatest")
    beats = (
        extract_beats(signals.filter(is_study_lead(col("lead_name"))), windows)
        .withColumn("samples", F.slice(samples, 1, length))
        .withColumn("samples", waveform.fill_missing(samples))
        .withColumns({"least": array_min(samples), "greatest": array_max(samples)})
    )
    return (
        prevent_filter_pushdown(beats, "samples", "least", "greatest")
        .filter(is_finite(min_value) & is_finite(max_value) & (min_value < max_value))
        .withColumn("samples", waveform.min_max_scale(samples, min_value, max_value))
        .withColumn("samples", waveform.pad_or_truncate(samples, length))
        .drop("least", "greatest")
    )


def _join_windows_sharded(
    signals: DataFrame,
    windows: DataFrame,
    hot_keys: DataFrame,
    selected_signals: DataFrame | None = None,
) -> DataFrame:
    """Join each deduplicated signal to every window of its record, shuffling the raw samples once.

    Windows are joined on the ids alone. The skewed records in ``hot_keys`` would concentrate their slicing in a few
    tasks, so their windows are hashed into ``n_shares`` shards and their signals are replicated to each (salting).
    """
    n_shards = coalesce("n_shares", lit(1))
    all_shards = explode(sequence(lit(0), n_shards - 1))

    def assign_shards(df: DataFrame, shard: Column) -> DataFrame:
        return (
            df.join(hot_keys, "record_id", "left")
            .withColumn("share", shard)
            .drop("n_shares")
        )

    ids = (
        signals.select("signal_id", "record_id")
        if selected_signals is None
        else selected_signals
    ).distinct()
    sharded_windows = assign_shards(windows, pmod(xxhash64("window_id"), n_shards))
    bounds = join_lookup(
        assign_shards(ids, all_shards),
        sharded_windows,
        ["record_id", "share"],
        spread_by="signal_id",
    )
    replicas = assign_shards(
        signals.filter(array_size("samples") > 0), all_shards
    ).dropDuplicates(["signal_id", "share"])
    return replicas.join(bounds.drop("record_id"), ["signal_id", "share"]).drop("share")
