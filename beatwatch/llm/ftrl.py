"""Multinomial logistic regression on sparse rows, trained with FTRL-Proximal (McMahan et al., KDD 2013)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from beatwatch.llm.batches import lengths_to_offsets, concat_ranges

_MAX_LOG_TEMPERATURE = 8.0


class SparseRows(NamedTuple):
    """A CSR matrix with no empty rows. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.columns[entries], self.values[entries]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each class's weight vector."""
        sums = [
            np.add.reduceat(
                class_weights[self.columns] * self.values, self.offsets[:-1]
            )
            for class_weights in weights
        ]
        return np.stack(sums, axis=1).astype(np.float64)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with per-coordinate learning rates and an elastic-net penalty.

    A weight stays at exactly zero until its accumulated gradient exceeds ``l1`` in magnitude. Training runs for
    ``epochs`` passes, or more if a small dataset needs them to reach ``min_steps`` steps.
    """

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    min_steps: int = 200
    batch_rows: int = 32
    seed: int = 0

    def fit(
        self, features: SparseRows, labels: np.ndarray, n_classes: int, n_features: int
    ) -> np.ndarray:
        """Train the model and return a weight matrix with one row per class."""
        # Per-coordinate accumulators: the gradient sum minus the proximal terms (z), and the sum of squared gradients.
        z = np.zeros((n_classes, n_features), np.float32)
        grad_sq_sum = np.zeros_like(z)
        rng = np.random.default_rng(self.seed)
        n_batches = -(-len(labels) // self.batch_rows)
        for _ in range(max(self.epochs, -(-self.min_steps // n_batches))):
            for batch_indices in np.array_split(
                rng.permutation(len(labels)), n_batches
            ):
                batch = features.take(batch_indices)
                active_cols, local_cols = np.unique(batch.columns, return_inverse=True)
                old_sq_sum = grad_sq_sum[:, active_cols]
                weights = self._leader(z[:, active_cols], old_sq_sum)
                errors = softmax(batch._replace(columns=local_cols).times(weights))
                errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
                lengths = np.diff(batch.offsets)
                gradient = np.stack(
                    [
                        np.bincount(
                            local_cols, np.repeat(class_errors, lengths) * batch.values
                        )
                        for class_errors in errors.T
                    ]
                )
                new_sq_sum = old_sq_sum + gradient**2
                z[:, active_cols] += (
                    gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
                )
                grad_sq_sum[:, active_cols] = new_sq_sum
        return self._leader(z, grad_sq_sum)

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised, linearised cumulative loss."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the softmax temperature to held-out logits and labels, using bisection to find the MAP estimate.

    The log temperature has a standard normal prior to avoid overconfidence on error-free data. Empty input returns 1.
    """
    targets = np.eye(logits.shape[1])[labels]
    low = -_MAX_LOG_TEMPERATURE
    high = _MAX_LOG_TEMPERATURE
    while high - low > 1e-9:
        middle = (low + high) / 2
        scaled_logits = logits / math.exp(middle)
        overconfident = (
            (softmax(scaled_logits) - targets) * scaled_logits
        ).sum() >= middle
        low, high = (middle, high) if overconfident else (low, middle)
    return math.exp(low)
