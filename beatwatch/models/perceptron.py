"""A fitted multilayer perceptron."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from beatwatch.models import kernels
from beatwatch.models.scaling import Scaling


@dataclass(frozen=True, eq=False)
class PerceptronModel:
    """A fully connected network with sigmoid hidden units and a softmax over two outputs.

    ``weights`` holds, layer by layer, the inputs x outputs matrix in row-major order followed by the biases.
    """

    kind: ClassVar[str] = "mlp"

    name: str
    scaling: Scaling
    layers: tuple[int, ...]
    weights: np.ndarray

    def __post_init__(self) -> None:
        kernels.check_broadcast_size(self.name, self.weights.nbytes)

    def score(self, samples: str = "samples") -> Column:
        """Return the probability of infarction for each beat in the named column, or null for a null beat."""
        return kernels.score_column(samples, self.scorer)

    @property
    def scorer(self) -> kernels.Scorer:
        score_block = partial(kernels.network_scores, self.matrices())
        return kernels.Scorer(self.scaling.minimum, self.scaling.span, score_block)

    def matrices(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weight matrix and biases."""
        shapes = [
            (n_inputs + 1, n_outputs) for n_inputs, n_outputs in pairwise(self.layers)
        ]
        parts = np.split(
            self.weights, np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes])[:-1]
        )
        layer_params = [part.reshape(shape) for part, shape in zip(parts, shapes)]
        return [(layer[:-1], layer[-1]) for layer in layer_params]

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per weight. Layers and units are 1-based, and ``input_no`` 0 is the bias."""
        tables = []
        for layer_no, (weights, biases) in enumerate(self.matrices(), start=1):
            values = np.vstack([biases, weights])
            input_no, output_no = np.indices(values.shape, dtype=np.int32)
            columns = {
                "layer_no": np.full(values.size, layer_no, dtype=np.int32),
                "input_no": input_no.ravel(),
                "output_no": output_no.ravel() + 1,
                "weight": values.ravel(),
            }
            tables.append(pa.table(columns))
        return spark.createDataFrame(pa.concat_tables(tables))
