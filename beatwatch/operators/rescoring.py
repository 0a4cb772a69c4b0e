"""Update stored predictions after a model change."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

RESULT_COLUMNS = ("model_name", "score", "prediction")
RESULT_SCHEMA = "model_name string, score double, prediction double, prior_prediction double, changed boolean"


def merge_predictions(
    existing: DataFrame, updates: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``existing`` on ``key_columns`` and return the merged rows.

    An updated row keeps its previous prediction in ``prior_prediction``, and ``changed`` flags whether the new one
    differs. An update that matches the existing row is a no-op, so the merge is idempotent.
    """
    old = existing.select(
        *key_columns, struct(*RESULT_COLUMNS).alias("old"), "prior_prediction"
    )
    new = updates.select(*key_columns, struct(*RESULT_COLUMNS).alias("new"))
    prior = when(col("new") != col("old"), col("old.prediction")).otherwise(
        col("prior_prediction")
    )
    return (
        old.join(new, list(key_columns), "full")
        .select(
            *key_columns,
            coalesce("new", "old").alias("current"),
            prior.alias("prior_prediction"),
        )
        .select(*key_columns, "current.*", "prior_prediction")
        .withColumn(
            "changed", (col("prior_prediction") != col("prediction")).eqNullSafe(True)
        )
    )
