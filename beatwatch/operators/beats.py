"""Convert beats between the wide and packed layouts, and filter them for scoring or training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, posexplode_outer, when

from beatwatch.functions.arrays import column_array
from beatwatch.functions.numbers import all_finite, first_non_finite_position, is_finite
from beatwatch.layout import BEAT_LENGTH, CLASSES, LABEL, sample_columns

# These columns either leak the label or identify a beat and its source rather than describe its waveform.
NON_FEATURE_COLUMNS = frozenset({LABEL, "cohort", "topic", "beat_id", "subject_id"})


def pack_samples(
    wide_df: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Replace the feature columns, by default ``t1`` .. ``t187``, with one ``samples`` array in the same order."""
    feature_cols = list(features or sample_columns())
    if leaky_cols := [
        name for name in feature_cols if name.lower() in NON_FEATURE_COLUMNS
    ]:
        raise ValueError(f"only samples can be features, not {', '.join(leaky_cols)}")
    other_cols = [name for name in wide_df.columns if name not in feature_cols]
    return wide_df.select(*other_cols, column_array(feature_cols).alias("samples"))


def unpack_samples(beats: DataFrame, length: int = BEAT_LENGTH) -> DataFrame:
    """Replace the ``samples`` array with one column per sample."""
    other_cols = [f"`{name}`" for name in beats.columns if name != "samples"]
    return beats.selectExpr(
        *other_cols,
        *(f"samples[{i}] AS {name}" for i, name in enumerate(sample_columns(length))),
    )


def filter_complete(beats: DataFrame) -> DataFrame:
    """Keep the beats whose samples are all finite, as required for scoring."""
    return beats.filter(all_finite(col("samples")))


def filter_labelled(beats: DataFrame) -> DataFrame:
    """Keep the rows whose label is one of the two classes."""
    return beats.filter(col(LABEL).isin(*CLASSES))


def filter_trainable(beats: DataFrame) -> DataFrame:
    """Keep the beats that are complete and labelled, as required for training and evaluation."""
    return filter_complete(filter_labelled(beats))


def assemble_features(
    wide_df: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Pack wide beats into ``features``, which is null if any sample is null, NaN or infinite.

    ``n_invalid`` counts the invalid samples, and ``first_invalid`` is the 1-based position of the first.
    """
    samples = col("samples")
    is_complete = col("is_complete")
    n_invalid = array_size(F.filter(samples, lambda value: ~is_finite(value)))
    return (
        pack_samples(wide_df, features)
        .withColumn("is_complete", all_finite(samples))
        .withColumns(
            {
                "features": when(is_complete, samples),
                "n_invalid": when(is_complete, 0).otherwise(n_invalid),
                "first_invalid": when(~is_complete, first_non_finite_position(samples)),
            }
        )
        .drop("samples", "is_complete")
    )


def explode_samples(beats: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode beats into one row per sample, with ``keep_cols``, ``sample_no`` (1-based) and ``value``.

    Aggregate the result by position: with partial aggregation, each task shuffles only one row per group.
    """
    # With a non-outer explode, Spark adds a filter on the array size that would evaluate the array two more times.
    exploded = beats.select(
        *keep_cols, posexplode_outer("samples").alias("position", "value")
    )
    return exploded.select(
        *keep_cols, (col("position") + 1).alias("sample_no"), "value"
    )
