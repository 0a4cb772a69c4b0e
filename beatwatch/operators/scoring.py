"""Apply models to beats and aggregate the scores per record and per subject."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    when,
)

from beatwatch.functions.outcomes import is_positive, predicted_class
from beatwatch.layout import LABEL
from beatwatch.models import Model
from beatwatch.operators.frames import prevent_filter_pushdown
from beatwatch.operators.ordered import with_running_totals

PREVIEW_ROWS = 20


def predict(beats: DataFrame, model: Model) -> DataFrame:
    """Add ``score``, the probability of infarction, and ``prediction``. Both are null when ``samples`` is null.

    Reads only ``samples``, requires no shuffle and supports streaming DataFrames.
    """
    scored = prevent_filter_pushdown(beats.withColumn("score", model.score()), "score")
    return scored.withColumn("prediction", predicted_class(col("score")))


def score_as_array(beats: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Replace ``samples`` with a ``scores`` array holding one score per model, in a single pass over the beats."""
    scores = array(*(model.score() for model in models)).cast("array<double>")
    return prevent_filter_pushdown(
        beats.withColumn("scores", scores).drop("samples"), "scores"
    )


def score_per_model(beats: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Replace ``samples`` with ``model_name`` and ``score``, returning one row per beat and model."""
    model_names = lit([model.name for model in models]).cast("array<string>")
    named_scores = inline(arrays_zip(model_names, "scores")).alias(
        "model_name", "score"
    )
    return score_as_array(beats, models).select("*", named_scores).drop("scores")


def preview(
    beats: DataFrame,
    model: Model,
    key_columns: Sequence[str],
    n_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Score only the first ``n_rows`` beats in key order, returning label, prediction and both class probabilities."""
    return predict(beats.orderBy(*key_columns).limit(n_rows), model).select(
        *key_columns,
        LABEL,
        "prediction",
        (1 - col("score")).alias("probability_0"),
        col("score").alias("probability_1"),
    )


def summarise_records(scored: DataFrame) -> DataFrame:
    """Compute the beat count, positive prediction count, and mean and maximum score per record."""
    return scored.groupBy("record_id").agg(
        count("*").alias("n_beats"),
        count_if(is_positive(col("score"))).alias("n_positive"),
        avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
    )


def summarise_subjects(scored: DataFrame) -> DataFrame:
    """Compute the mean, exact median and maximum score per subject.

    ``at_risk`` is true if most of the subject's beats are predicted positive. The median is derived from cumulative
    counts, so even a heavily monitored subject's scores are never collected in one place.
    """
    score, n = col("score"), col("n")
    score_counts = (
        scored.dropna(subset="subject_id")
        .groupBy("subject_id", "score")
        .agg(count("*").alias("n"))
    )
    midpoint_offset = 2 * col("running_n") - col("total_n")
    lower_median = F.min(when(midpoint_offset >= 0, score))
    upper_median = F.min(when(midpoint_offset > 0, score))
    return (
        with_running_totals(score_counts, ["subject_id"], score, ["n"])
        .groupBy("subject_id")
        .agg(
            F.sum(n).alias("n_beats"),
            F.sum(when(is_positive(score), n).otherwise(0)).alias("n_positive"),
            (F.sum(n * score) / F.sum(n)).alias("mean_score"),
            ((lower_median + upper_median) / 2).alias("median_score"),
            F.max(score).alias("max_score"),
        )
        .withColumn("at_risk", 2 * col("n_positive") > col("n_beats"))
    )
