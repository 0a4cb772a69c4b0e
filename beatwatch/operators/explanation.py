"""Explain logistic regression scores by the contribution of each sample position in a heartbeat."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    posexplode_outer,
    sort_array,
    struct,
    transform,
)

from beatwatch.functions.arrays import double_array
from beatwatch.models import LogisticModel
from beatwatch.operators.beats import explode_samples

N_CONTRIBUTIONS = 5


def compute_mean_beat(beats: DataFrame) -> np.ndarray | None:
    """Return the mean of complete beats at each sample position, or None if there are no beats."""
    means = explode_samples(beats).groupBy("sample_no").agg(avg("value")).collect()
    return np.array([mean for _, mean in sorted(means)]) if means else None


def compute_top_contributions(
    beats: DataFrame,
    model: LogisticModel,
    healthy_mean: np.ndarray,
    top_n: int = N_CONTRIBUTIONS,
) -> DataFrame:
    """Replace ``samples`` with ``top_n`` rows per beat, for the positions with the largest log-odds contributions.

    Contributions are relative to the mean healthy beat and sum, over all positions, to the log-odds difference.
    Ties go to the earlier position. Ranking happens within each row, so it needs no shuffle and supports streaming.
    """
    means = double_array(healthy_mean)
    weights = double_array(model.coefficients * model.scaling.slope)
    negated_contributions = transform(
        "samples",
        lambda value, i: struct(
            (weights[i] * (means[i] - value)).alias("negated"), i.alias("at")
        ),
    )
    top_contributions = F.slice(sort_array(negated_contributions), 1, top_n)
    sample_index = col("entry.at")
    return beats.select(
        "*", posexplode_outer(top_contributions).alias("place", "entry")
    ).select(
        *(name for name in beats.columns if name != "samples"),
        (col("place") + 1).alias("rank_no"),
        (sample_index + 1).alias("sample_no"),
        col("samples")[sample_index].alias("sample_value"),
        means[sample_index].alias("healthy_mean"),
        (0.0 - col("entry.negated")).alias("contribution"),
    )
