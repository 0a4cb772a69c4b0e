"""Compute classifier metrics across decision thresholds. Expects the same input as ``evaluation``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from beatwatch.functions.outcomes import OUTCOMES, METRIC_NAMES, metric_columns
from beatwatch.operators.evaluation import (
    CLASS_COUNT_COLUMNS,
    class_count_exprs,
    count_classes_by_score,
)
from beatwatch.operators.frames import fill_missing_groups
from beatwatch.operators.ordered import with_running_totals

SENSITIVITY_TARGETS_PCT = (90, 95, 99)

_MILLION = 1_000_000


def compute_operating_points(
    scored: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and metrics per group, using each distinct score as an inclusive threshold."""
    tp = col("running_n_positive")
    fp = col("running_n_negative")
    outcomes = {
        "tp": tp,
        "fp": fp,
        "tn": col("total_n_negative") - fp,
        "fn": col("total_n_positive") - tp,
    }
    totals = with_running_totals(
        count_classes_by_score(scored, group_by),
        group_by,
        desc("score"),
        CLASS_COUNT_COLUMNS,
    )
    return (
        totals.withColumns(outcomes)
        .withColumns(metric_columns())
        .select(*group_by, "score", *OUTCOMES, *METRIC_NAMES)
    )


def compute_curve_points(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute ROC and precision-recall curve points, one per distinct score rounded down to millionths."""
    binned = scored.withColumn("score", floor(col("score") * _MILLION).cast("int"))
    return compute_operating_points(binned, group_by).select(
        *group_by,
        col("score").alias("score_millionths"),
        "tp",
        "fp",
        "sensitivity",
        try_divide("fp", col("fp") + col("tn")).alias("false_positive_rate"),
        "precision",
    )


def thresholds_for_sensitivity(
    scored: DataFrame,
    group_by: Sequence[str] = (),
    targets_pct: Sequence[int] = SENSITIVITY_TARGETS_PCT,
) -> DataFrame:
    """Find the highest ``threshold`` that meets each target sensitivity, per group."""
    return (
        compute_operating_points(scored, group_by)
        .withColumn("target_pct", explode(lit(list(targets_pct))))
        .filter("tp > 0 AND 100 * tp >= target_pct * (tp + fn)")
        .groupBy(*group_by, "target_pct")
        # Each metric is monotonic in the threshold, so its min or max is its value at the highest threshold.
        .agg(
            F.max("score").alias("threshold"),
            *(F.min(name).alias(name) for name in ("tp", "fp", "sensitivity")),
            F.max("specificity").alias("specificity"),
        )
    )


def sweep_thresholds(scored: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute metrics for each of ``groups`` at each ``threshold_pct`` from 1 to 99; higher scores count as positive.

    Each row is counted once, in the bin of the highest threshold it exceeds, so the window sums cover only 100 bins.
    """
    group_by = groups.columns
    rounded_pct = floor(col("score") * 100 + 0.5)
    score_bin = greatest(
        when(col("score") > rounded_pct / 100, rounded_pct).otherwise(rounded_pct - 1),
        lit(0),
    )
    bin_counts = scored.groupBy(
        *group_by, score_bin.cast("int").alias("threshold_pct")
    ).agg(*class_count_exprs())
    grid = groups.withColumn("threshold_pct", explode(sequence(lit(0), lit(99))))

    group_window = Window.partitionBy(*group_by)
    tp, fp = (
        F.sum(name).over(group_window.orderBy(desc("threshold_pct")))
        for name in CLASS_COUNT_COLUMNS
    )
    total_positives, total_negatives = (
        F.sum(name).over(group_window) for name in CLASS_COUNT_COLUMNS
    )
    return (
        fill_missing_groups(bin_counts, grid, CLASS_COUNT_COLUMNS)
        .withColumns(
            {"tp": tp, "fp": fp, "tn": total_negatives - fp, "fn": total_positives - tp}
        )
        .filter("threshold_pct > 0")
        .withColumns(metric_columns())
        .drop(*CLASS_COUNT_COLUMNS)
    )
