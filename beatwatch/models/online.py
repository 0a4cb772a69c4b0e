"""Online learning kernels that score each mini-batch of beats in order and then train on it.

Like ``kernels``, this module is pickled by value with the tasks that use it.
"""

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Upper bound on the curvature of the logistic loss, so a step size derived from it can't overshoot.
_MAX_CURVATURE = 0.25
_MIN_TOTAL_VARIANCE = 1.0


class UpdateSchedule(NamedTuple):
    """Online update settings. A gradient step is taken after every ``update_beats`` beats.

    A step on ``n`` labelled beats is damped by ``n / (n + inertia_beats)``, so a few labels have little effect.
    """

    update_beats: int = 50
    inertia_beats: int = 200


def score_and_learn(
    weights: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    schedule: UpdateSchedule,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the scores of scaled beats and the final weights (intercept first). A NaN label means unlabelled."""
    scores = np.empty(len(features))
    for start in range(0, len(features), schedule.update_beats):
        batch = slice(start, start + schedule.update_beats)
        scores[batch] = np.exp(
            -np.logaddexp(0, -weights[0] - features[batch] @ weights[1:])
        )
        errors = scores[batch] - labels[batch]
        if (has_label := ~np.isnan(errors)).any():
            weights = weights + _gradient_step(
                features[batch][has_label], errors[has_label], schedule.inertia_beats
            )
    return scores, weights


def _gradient_step(
    features: np.ndarray, errors: np.ndarray, inertia_beats: int
) -> np.ndarray:
    """Compute an update that never increases the batch loss. Mean-centering the features allows a much larger step."""
    learning_rate = len(errors) / (len(errors) + inertia_beats) / _MAX_CURVATURE
    mean = features.mean(axis=0)
    covariance = errors @ (features - mean) / len(errors)
    coefficient_update = (
        -learning_rate
        * covariance
        / max(features.var(axis=0).sum(), _MIN_TOTAL_VARIANCE)
    )
    return np.append(
        -learning_rate * errors.mean() - coefficient_update @ mean, coefficient_update
    )
