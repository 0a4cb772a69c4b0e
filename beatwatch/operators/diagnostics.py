"""Classifier diagnostics: subgroup metrics, error analysis, model comparison and feature importance."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from beatwatch.functions.outcomes import is_positive, predicted_class
from beatwatch.functions.texts import UNKNOWN, normalize_text
from beatwatch.layout import LABEL
from beatwatch.models import ForestModel, Model, kernels
from beatwatch.operators.evaluation import evaluate
from beatwatch.operators.frames import create_literal_df, create_empty_df
from beatwatch.operators.joins import join_lookup
from beatwatch.operators.ordered import top_n_per_group
from beatwatch.operators.scoring import score_as_array
from beatwatch.workspace import checkpoint

UNKNOWN_AGE = -1
MAX_ERRORS_PER_KIND = 100

_AGREEMENT_SCHEMA = (
    "model_a string, model_b string, both_right bigint, only_a_right bigint, only_b_right bigint,"
    " both_wrong bigint, mcnemar double"
)
_CHILD_COUNT_COLUMNS = ("left_0", "left_1", "right_0", "right_1")


def evaluate_by_sex_and_age(scored: DataFrame, subjects: DataFrame) -> DataFrame:
    """Compute the ``evaluate`` metrics and subject count for scored beats, grouped by sex and age decade."""
    group_cols = ["sex", "age_decade"]
    age = col("age")
    demographics = subjects.select(
        "subject_id",
        normalize_text(col("sex")).alias("sex"),
        when(age >= 0, age - age % 10).alias("age_decade"),
    )
    beats = checkpoint(scored.select("beat_id", "subject_id", LABEL, "score"))
    enriched = join_lookup(
        beats, demographics, ["subject_id"], spread_by="beat_id", how="left"
    )
    enriched = enriched.fillna({"sex": UNKNOWN, "age_decade": UNKNOWN_AGE})
    subject_counts = enriched.groupBy(*group_cols).agg(
        count_distinct("subject_id").alias("n_subjects")
    )
    return subject_counts.join(evaluate(enriched, group_cols), group_cols)


def find_confident_errors(
    scored: DataFrame, n_per_kind: int = MAX_ERRORS_PER_KIND
) -> DataFrame:
    """Rank the lowest-scoring false negatives (``missed``) and highest-scoring false positives (``false_alarm``)."""
    score = col("score")
    errors = scored.filter(predicted_class(score) != col(LABEL)).select(
        when(is_positive(score), "false_alarm").otherwise("missed").alias("error_kind"),
        when(is_positive(score), -score).otherwise(score).alias("worst_first"),
        "beat_id",
        "subject_id",
        "score",
    )
    return top_n_per_group(
        errors, ["error_kind"], ["worst_first", "beat_id"], n_per_kind
    ).select(
        "error_kind", col("rank").alias("error_rank"), "beat_id", "subject_id", "score"
    )


def compute_pairwise_agreement(beats: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute the correct/incorrect contingency table and McNemar's statistic for each model pair on usable beats.

    All counts come from a single-pass aggregation, without joining or duplicating the beats.
    """
    sorted_models = sorted(models, key=lambda model: model.name)
    if len(sorted_models) < 2:
        return create_empty_df(beats.sparkSession, _AGREEMENT_SCHEMA)
    is_correct = {
        model.name: predicted_class(col("scores")[i]) == col(LABEL)
        for i, model in enumerate(sorted_models)
    }

    def count_agreement(name_a: str, name_b: str) -> Column:
        a_correct = is_correct[name_a]
        b_correct = is_correct[name_b]
        return struct(
            lit(name_a).alias("model_a"),
            lit(name_b).alias("model_b"),
            count_if(a_correct & b_correct).alias("both_right"),
            count_if(a_correct & ~b_correct).alias("only_a_right"),
            count_if(~a_correct & b_correct).alias("only_b_right"),
            count_if(~a_correct & ~b_correct).alias("both_wrong"),
        )

    only_a = col("only_a_right")
    only_b = col("only_b_right")
    return (
        score_as_array(beats, sorted_models)
        .agg(
            array(
                *(count_agreement(*pair) for pair in combinations(is_correct, 2))
            ).alias("comparisons")
        )
        .select(inline("comparisons"))
        .withColumn("mcnemar", try_divide((only_a - only_b) ** 2, only_a + only_b))
    )


def compute_gini_importance(beats: DataFrame, forest: ForestModel) -> DataFrame:
    """Compute each sample position's share of the forest's total Gini impurity decrease on usable beats.

    Each task runs its beats through the trees and emits one row of counts per split, regardless of input size.
    """
    count_splits = partial(
        kernels.split_counts, forest.trees, forest.scaling.minimum, forest.scaling.span
    )
    splits = (
        beats.select(LABEL, "samples")
        .mapInArrow(
            count_splits,
            ", ".join(
                [
                    "node bigint, sample_no int",
                    *(f"{name} bigint" for name in _CHILD_COUNT_COLUMNS),
                ]
            ),
        )
        .groupBy("node", "sample_no")
        .agg(*(F.sum(name).alias(name) for name in _CHILD_COUNT_COLUMNS))
    )
    left_0, left_1, right_0, right_1 = map(col, _CHILD_COUNT_COLUMNS)
    n_left = left_0 + left_1
    n_right = right_0 + right_1
    # Parent impurity minus child impurity, rearranged so that an uninformative split gives exactly 0.
    positive_rate_diff = try_divide(left_1, n_left) - try_divide(right_1, n_right)
    gain = 2 * n_left * try_divide(n_right, n_left + n_right) * positive_rate_diff**2
    feature_gains = checkpoint(
        splits.groupBy("sample_no").agg(
            F.sum(n_left + n_right).alias("n_visits"), F.sum(gain).alias("gain")
        )
    )
    total_gain = feature_gains.agg(F.sum("gain")).first()[0] or 0.0

    n_splits = enumerate(forest.splits_per_position().tolist(), start=1)
    return (
        create_literal_df(
            beats.sparkSession, n_splits, "sample_no int, n_splits bigint"
        )
        .join(feature_gains, "sample_no", "left")
        .withColumn("importance", try_divide("gain", lit(total_gain)))
        .fillna(0, ["n_visits", "importance"])
        .drop("gain")
    )
