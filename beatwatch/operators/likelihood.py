"""Calibrate model scores to infarction probabilities using isotonic regression."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, lit

from beatwatch.layout import LABEL
from beatwatch.workspace import checkpoint


def fit_isotonic_calibration(scored: DataFrame) -> IsotonicRegressionModel | None:
    """Fit a non-decreasing function of ``score`` to the labels. Return None for empty input.

    Equal scores are pre-aggregated. MLlib pools each score range within its partition and merges only the pools.
    """
    score_stats = checkpoint(
        scored.groupBy("score").agg(
            avg(LABEL).alias(LABEL), count("*").alias("n_beats")
        )
    )
    if score_stats.isEmpty():
        return None
    return IsotonicRegression(
        featuresCol="score", weightCol="n_beats", predictionCol="likelihood"
    ).fit(score_stats)


def with_likelihood(
    scored: DataFrame, calibrator: IsotonicRegressionModel | None
) -> DataFrame:
    """Add ``likelihood`` to a batch or streaming DataFrame.

    Values are linearly interpolated between fitted scores, clamped outside their range, and null without a calibrator.
    """
    return (
        calibrator.transform(scored)
        if calibrator
        else scored.withColumn("likelihood", lit(None).cast("double"))
    )
