"""Approximate beat quantiles at every sample position using mergeable sketches.

Each position gets its own KLL sketch aggregate, so the aggregation has one group per class. Each task emits one row
per class, whose size is independent of the number of input beats.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    kll_sketch_get_quantile_double,
    lit,
    posexplode_outer,
)

from beatwatch.layout import BEAT_LENGTH, LABEL

BAND_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
RANK_ERROR = 0.005

# This size keeps the rank error below a third of RANK_ERROR with 99% confidence.
_SKETCH_SIZE = 2048


def compute_quantile_bands(
    beats: DataFrame,
    quantiles: Mapping[str, float] = BAND_QUANTILES,
    length: int = BEAT_LENGTH,
) -> DataFrame:
    """Compute the count and the named quantiles of complete beats per label and sample position.

    Each quantile is an observed value. Its normalized rank error is below ``RANK_ERROR`` with very high probability.
    """
    sketch_exprs = ", ".join(
        f"kll_sketch_agg_double(samples[{i}], {_SKETCH_SIZE})" for i in range(length)
    )
    return (
        beats.groupBy(LABEL)
        .agg(
            count("*").alias("n_beats"),
            expr(f"array({sketch_exprs})").alias("sketches"),
        )
        .select(
            LABEL, "n_beats", posexplode_outer("sketches").alias("position", "sketch")
        )
        .select(
            LABEL,
            (col("position") + 1).alias("sample_no"),
            "n_beats",
            *(
                kll_sketch_get_quantile_double("sketch", lit(rank)).alias(name)
                for name, rank in quantiles.items()
            ),
        )
    )
