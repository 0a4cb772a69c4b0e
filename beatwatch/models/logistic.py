"""A fitted logistic regression. Scoring runs in the JVM, so serving it needs no Python worker."""

from __future__ import annotations

from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from beatwatch.functions.arrays import dot_product
from beatwatch.functions.outcomes import sigmoid
from beatwatch.models.scaling import Scaling


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """A logistic regression with one coefficient per scaled sample and an intercept."""

    kind: ClassVar[str] = "logistic"

    name: str
    scaling: Scaling
    coefficients: np.ndarray
    intercept: float

    def log_odds(self, samples: str = "samples") -> Column:
        """Return the log-odds of infarction. Scaling is linear, so it is folded into the weights beforehand."""
        raw_intercept = self.intercept + self.coefficients @ self.scaling.of_beat(
            np.zeros(self.scaling.length)
        )
        return dot_product(samples, self.coefficients * self.scaling.slope) + float(
            raw_intercept
        )

    def score(self, samples: str = "samples") -> Column:
        """Return the probability of infarction for each beat in the named column, or null for a null beat."""
        return sigmoid(self.log_odds(samples))

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per position with its range and coefficient; ``sample_no`` 0 holds the intercept."""
        columns = {
            "sample_no": np.arange(self.scaling.length + 1, dtype=np.int32),
            "feature_min": [None, *self.scaling.minimum],
            "feature_max": [None, *self.scaling.maximum],
            "coefficient": [self.intercept, *self.coefficients],
        }
        return spark.createDataFrame(pa.table(columns))
