"""Compute classification metrics from *scored* rows, which have a ``score`` and a ``label`` of 0 or 1.

``group_cols`` lists the grouping columns, such as the model or the split. A metric with a zero denominator is
null. Rows with equal scores are pre-aggregated before any shuffle, so ties of any size add no cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    floor,
    least,
    lit,
    log,
    signum,
    stack,
    try_divide,
    when,
)

from beatwatch.functions.outcomes import (
    OUTCOMES,
    METRIC_NAMES,
    is_positive,
    confusion_counts,
    metric_columns,
)
from beatwatch.layout import HEALTHY, INFARCTION, LABEL
from beatwatch.operators.frames import fill_missing_groups
from beatwatch.operators.ordered import quantile_bucket
from beatwatch.workspace import checkpoint

CLASS_COUNT_COLUMNS = ("n_positive", "n_negative")
REPORT_COLUMNS = ("n_rows", *OUTCOMES, *METRIC_NAMES, "roc_auc")
MAX_AUC_ERROR = 0.002
CALIBRATION_BINS = 10

# The log-odds of a double lie between -745 and 37, so this gives at most 200,000 bins and usually a few thousand.
_BINS_PER_LOG_ODDS = 256
_LOG_ODDS_SENTINEL = 1000.0


def class_count_exprs() -> list[Column]:
    """Return aggregate expressions that count the rows of each class as ``n_positive`` and ``n_negative``."""
    return [
        count_if(col(LABEL) == label).alias(name)
        for name, label in zip(CLASS_COUNT_COLUMNS, (INFARCTION, HEALTHY))
    ]


def count_classes_by_score(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count positive and negative rows for each group and distinct score."""
    return scored.groupBy(*group_cols, "score").agg(*class_count_exprs())


def evaluate(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute class and confusion counts, accuracy, sensitivity, specificity, precision, F1 and ROC AUC per group.

    The AUC is the exact fraction of positive-negative pairs that are concordant (ranked correctly), with ties
    weighted 0.5. Pairs are counted without being materialized: first within each score range, then across ranges.
    """
    predicted_positive, positives, negatives = is_positive(col("score")), *map(
        col, CLASS_COUNT_COLUMNS
    )
    tp, fp = (
        when(predicted_positive, count).otherwise(0) for count in (positives, negatives)
    )
    count_cols = [*CLASS_COUNT_COLUMNS, *OUTCOMES]
    sum_exprs = [F.sum(name).alias(name) for name in [*count_cols, "right_pairs"]]
    score_counts = checkpoint(count_classes_by_score(scored, group_cols))
    range_counts = (
        score_counts.withColumn("range_no", quantile_bucket(score_counts, "score"))
        .withColumn(
            "right_pairs",
            positives
            * (
                _count_preceding_negatives([*group_cols, "range_no"], "score")
                + negatives / 2
            ),
        )
        .withColumns({"tp": tp, "fp": fp, "tn": negatives - fp, "fn": positives - tp})
        .groupBy(*group_cols, "range_no")
        .agg(*sum_exprs)
    )
    return (
        range_counts.withColumn(
            "right_pairs",
            col("right_pairs")
            + positives * _count_preceding_negatives(group_cols, "range_no"),
        )
        .groupBy(*group_cols)
        .agg(*sum_exprs)
        .fillna(0, count_cols)
        .withColumns(
            {
                "n_rows": positives + negatives,
                **metric_columns(),
                "roc_auc": _pair_fraction("right_pairs"),
            }
        )
        .select(*group_cols, *CLASS_COUNT_COLUMNS, *REPORT_COLUMNS)
    )


def approximate_auc(
    scored: DataFrame, group_cols: Sequence[str], max_error: float = MAX_AUC_ERROR
) -> DataFrame:
    """Estimate the ROC AUC per group from a score histogram, with a guaranteed error bound in ``max_error``.

    Only pairs in the same bin are ambiguous. They are weighted 0.5, so the error is at most half their fraction.
    Groups whose scores are too close together to meet the requested bound fall back to exact evaluation.
    """
    score, positives, negatives = col("score"), *map(col, CLASS_COUNT_COLUMNS)
    log_odds = coalesce(
        log(try_divide(score, 1 - score)), signum(score - 0.5) * _LOG_ODDS_SENTINEL
    )
    bins = scored.groupBy(
        *group_cols, floor(log_odds * _BINS_PER_LOG_ODDS).alias("bin")
    ).agg(*class_count_exprs(), (F.min(score) < F.max(score)).alias("is_mixed"))
    estimates = checkpoint(
        bins.withColumns(
            {
                "right_pairs": positives
                * (_count_preceding_negatives(group_cols, "bin") + negatives / 2),
                "doubt": when(col("is_mixed"), positives * (negatives / 2)).otherwise(
                    0.0
                ),
            }
        )
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in (*CLASS_COUNT_COLUMNS, "right_pairs", "doubt")
            )
        )
        .withColumns(
            {
                "roc_auc": _pair_fraction("right_pairs"),
                "max_error": _pair_fraction("doubt"),
            }
        )
        .drop("right_pairs", "doubt")
    )
    exceeds_bound = (col("max_error") > max_error).eqNullSafe(True)
    if estimates.filter(exceeds_bound).isEmpty():
        return estimates
    exact = evaluate(scored, group_cols).join(
        estimates.filter(exceeds_bound), list(group_cols), "left_semi"
    )
    return estimates.filter(~exceeds_bound).unionByName(
        exact.withColumn("max_error", lit(0.0)).select(estimates.columns)
    )


def compute_confusion_matrix(scored: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``predicted_0`` and ``predicted_1`` counts for each of ``groups``, one row per actual ``label``."""
    outcomes = fill_missing_groups(
        scored.groupBy(*groups.columns).agg(*confusion_counts()), groups, OUTCOMES
    )
    healthy, infarction = (lit(label).cast("bigint") for label in (HEALTHY, INFARCTION))
    matrix_rows = stack(lit(2), healthy, "tn", "fp", infarction, "fn", "tp")
    return outcomes.select(
        *groups.columns, matrix_rows.alias(LABEL, "predicted_0", "predicted_1")
    )


def compute_calibration(
    scored: DataFrame, group_cols: Sequence[str] = (), n_bins: int = CALIBRATION_BINS
) -> DataFrame:
    """Compute the mean score, observed infarction rate and Brier score per group and score bin."""
    score_bin = least(floor(col("score") * n_bins), lit(n_bins - 1)).cast("int")
    return scored.groupBy(*group_cols, score_bin.alias("score_bin")).agg(
        F.count("*").alias("n_beats"),
        avg("score").alias("mean_score"),
        avg(LABEL).alias("positive_rate"),
        avg((col("score") - col(LABEL)) ** 2).alias("brier"),
    )


def _count_preceding_negatives(partition_cols: Sequence[str], order_by: str) -> Column:
    """Count the negatives in preceding rows, as a double because pair counts can overflow 64-bit integers."""
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (F.sum("n_negative").over(running_window) - col("n_negative")).cast("double")


def _pair_fraction(pair_count_col: str) -> Column:
    return try_divide(
        pair_count_col, col("n_positive").cast("double") * col("n_negative")
    )
