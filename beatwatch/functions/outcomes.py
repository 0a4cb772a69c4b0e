"""Predictions, confusion matrix counts and classification metrics. Infarction is the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from beatwatch.layout import DECISION_THRESHOLD, HEALTHY, INFARCTION

OUTCOMES = ("tp", "fp", "tn", "fn")
METRIC_NAMES = ("accuracy", "sensitivity", "specificity", "precision", "f1")


def is_positive(score: Column) -> Column:
    return score > DECISION_THRESHOLD


def predicted_class(score: Column) -> Column:
    """Return 1.0 if the score exceeds the decision threshold, 0.0 if it doesn't, and null if it is null."""
    return is_positive(score).cast("double")


def confusion_counts() -> list[Column]:
    """Build the confusion matrix aggregates from ``label`` and ``score``, ignoring rows where either is null."""
    predicted_positive = is_positive(col("score"))
    actual_positive = col("label") == INFARCTION
    actual_negative = col("label") == HEALTHY
    conditions = (
        predicted_positive & actual_positive,
        predicted_positive & actual_negative,
        ~predicted_positive & actual_negative,
        ~predicted_positive & actual_positive,
    )
    return [
        count_if(condition).alias(name) for name, condition in zip(OUTCOMES, conditions)
    ]


def metric_columns() -> dict[str, Column]:
    """Compute metrics from the confusion matrix columns. A zero denominator gives null; F1 is for class 1."""
    tp, fp, tn, fn = (col(name) for name in OUTCOMES)
    return {
        "accuracy": try_divide(tp + tn, tp + fp + tn + fn),
        "sensitivity": try_divide(tp, tp + fn),
        "specificity": try_divide(tn, tn + fp),
        "precision": try_divide(tp, tp + fp),
        "f1": try_divide(2 * tp, 2 * tp + fp + fn),
    }


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute per-row log loss from the log-odds, so it stays finite even when the score rounds to 0 or 1."""
    neg_margin = when(label == INFARCTION, -log_odds).otherwise(log_odds)
    return greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))
