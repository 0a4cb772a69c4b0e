"""Cluster bootstrap confidence intervals. Subjects are resampled because beats from one subject are correlated."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, percentile, struct, when

from beatwatch.functions.outcomes import OUTCOMES, confusion_counts, metric_columns
from beatwatch.layout import SEED

METRICS = ("accuracy", "sensitivity", "specificity")
N_RESAMPLES = 2000
CONFIDENCE = 0.95


def bootstrap_confidence_intervals(
    scored: DataFrame,
    n_resamples: int = N_RESAMPLES,
    confidence: float = CONFIDENCE,
    seed: int = SEED,
) -> DataFrame:
    """Return each metric's exact ``estimate`` with the percentile interval ``ci_low`` .. ``ci_high``.

    Uses the Poisson bootstrap: a resample gives each subject, and each beat without a subject, a Poisson(1) weight.
    Subjects with the same confusion counts are interchangeable, and ``m`` of them have a combined Poisson(m)
    weight. A resample therefore needs one draw per distinct set of counts, regardless of the number of subjects.
    """
    fallback_key = when(col("subject_id").isNull(), col("beat_id"))
    outcome_groups = (
        scored.groupBy("subject_id", fallback_key)
        .agg(*confusion_counts())
        .groupBy(*OUTCOMES)
        .count()
    )

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partition's confusion counts for each resample. Resample 0 is the original, unweighted data."""
        totals = np.zeros((len(OUTCOMES), n_resamples + 1), dtype=np.int64)
        for batch in batches:
            for group in batch.to_pylist():
                outcomes = [group[name] for name in OUTCOMES]
                weights = np.random.default_rng([seed, *outcomes]).poisson(
                    group["count"], n_resamples + 1
                )
                weights[0] = group["count"]
                totals += np.outer(outcomes, weights)
        yield pa.record_batch(
            [np.arange(n_resamples + 1), *totals], names=["resample", *OUTCOMES]
        )

    resamples = (
        outcome_groups.mapInArrow(
            resample_partition,
            ", ".join(f"{name} bigint" for name in ("resample", *OUTCOMES)),
        )
        .groupBy("resample")
        .agg(*(F.sum(name).alias(name) for name in OUTCOMES))
        .withColumns(metric_columns())
    )
    tail_probability = (1 - confidence) / 2

    def build_interval(metric: str) -> Column:
        resampled = when(col("resample") > 0, col(metric))
        return struct(
            lit(metric).alias("metric"),
            F.max(when(col("resample") == 0, col(metric))).alias("estimate"),
            percentile(resampled, tail_probability).alias("ci_low"),
            percentile(resampled, 1 - tail_probability).alias("ci_high"),
        )

    return resamples.agg(
        array(*map(build_interval, METRICS)).alias("intervals")
    ).select(inline("intervals"))
