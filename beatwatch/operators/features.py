"""Fit min-max scaling on training beats."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from beatwatch.models import Scaling
from beatwatch.operators.beats import explode_samples


def compute_sample_ranges(beats: DataFrame) -> DataFrame:
    """Compute the minimum and maximum at each sample position of complete beats, and flag constant positions."""
    return (
        explode_samples(beats)
        .groupBy("sample_no")
        .agg(F.min("value").alias("feature_min"), F.max("value").alias("feature_max"))
        .withColumn("is_constant", col("feature_min") == col("feature_max"))
    )


def fit_scaling(beats: DataFrame) -> Scaling | None:
    """Fit a scaling that maps each sample position of complete beats to [0, 1]. Return None for empty input."""
    ranges = sorted(
        compute_sample_ranges(beats).collect(), key=lambda row: row.sample_no
    )
    if not ranges:
        return None
    return Scaling(
        np.array([row.feature_min for row in ranges]),
        np.array([row.feature_max for row in ranges]),
    )
