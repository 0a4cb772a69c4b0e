"""Reference implementations in plain Python and NumPy, used to compute expected test results."""

from __future__ import annotations

import csv
import json
import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

import numpy as np

_NUMBER = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
_MINUTE = timedelta(minutes=1)


def number(value: object) -> float | None:
    if (
        isinstance(value, str)
        and _NUMBER.fullmatch(value)
        and math.isfinite(float(value))
    ):
        return float(value)
    return None


def cells(line: str) -> list[str]:
    return next(csv.reader([line]))


class DecodedMessage(NamedTuple):
    samples: list[float] | None = None
    label: int | None = None
    sample_no: int | None = None
    reason: str | None = None


def decode(payload: bytes | None, length: int) -> DecodedMessage:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        fields = json.loads(
            (payload or b"").decode(),
            parse_float=str,
            parse_int=str,
            parse_constant=reject_constant,
        )
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return DecodedMessage(reason="malformed")
    raw_samples = [fields.get(f"t{position}") for position in range(1, length + 1)]
    samples = [number(value) for value in raw_samples]
    if None in raw_samples:
        return DecodedMessage(
            sample_no=raw_samples.index(None) + 1, reason="missing_sample"
        )
    if None in samples:
        return DecodedMessage(
            sample_no=samples.index(None) + 1, reason="invalid_sample"
        )
    if fields.get("label") in (None, ""):
        return DecodedMessage(samples)
    label = number(fields["label"])
    return (
        DecodedMessage(samples, int(label))
        if label in (0, 1)
        else DecodedMessage(reason="invalid_label")
    )


def to_arrays(
    beats: Iterable[tuple[Sequence[float], int]],
) -> tuple[np.ndarray, np.ndarray]:
    samples, labels = zip(*beats)
    return np.array(samples), np.array(labels)


def min_max_scale(
    samples: np.ndarray, minimum: np.ndarray, maximum: np.ndarray
) -> np.ndarray:
    with np.errstate(all="ignore"):
        return np.where(
            maximum == minimum, 0.5, (samples - minimum) / (maximum - minimum)
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float(np.mean((np.sign(pairwise_diffs) + 1) / 2))


def log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    return float(np.mean(np.logaddexp(0, log_odds) - labels * log_odds))


def penalised_loss(
    scaled: np.ndarray, labels: np.ndarray, weights: np.ndarray, penalty: float
) -> float:
    """Return the L2-regularised logistic regression loss. ``weights[0]`` is the intercept."""
    ridge = penalty / 2 * scaled.var(axis=0, ddof=1) @ weights[1:] ** 2
    return log_loss(weights[0] + scaled @ weights[1:], labels) + ridge


def fit_logistic_weights(
    scaled: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Find the weights that minimise ``penalised_loss`` using Newton's method."""
    variance = scaled.var(axis=0, ddof=1)
    trainable = np.concatenate([[True], variance > 0])
    design = np.column_stack([np.ones(len(scaled)), scaled])[:, trainable]
    ridge = penalty * np.concatenate([[0], variance])[trainable]
    weights = np.zeros(len(trainable))
    for _ in range(25):
        scores = sigmoid(design @ weights[trainable])
        gradient = (
            design.T @ (scores - labels) / len(labels) + ridge * weights[trainable]
        )
        hessian = (design.T * scores * (1 - scores)) @ design / len(labels) + np.diag(
            ridge
        )
        weights[trainable] -= np.linalg.solve(hessian, gradient)
    return weights


def fit_predict_log_odds(
    samples: np.ndarray, labels: np.ndarray, penalty: float, new_samples: np.ndarray
) -> np.ndarray:
    ranges = samples.min(axis=0), samples.max(axis=0)
    weights = fit_logistic_weights(min_max_scale(samples, *ranges), labels, penalty)
    return weights[0] + min_max_scale(new_samples, *ranges) @ weights[1:]


def forest_score(
    nodes: Mapping[tuple[int, int], dict], n_trees: int, samples: Sequence[float]
) -> float:
    tree_scores = []
    for tree_no in range(n_trees):
        node = nodes[tree_no, 0]
        while node["sample_no"] is not None:
            goes_left = samples[node["sample_no"] - 1] <= node["threshold"]
            node = nodes[tree_no, node["left_node" if goes_left else "right_node"]]
        tree_scores.append(node["positive_share"])
    return sum(tree_scores) / n_trees


def network_scores(weights: Sequence[dict], scaled: np.ndarray) -> np.ndarray:
    """Run an MLP forward pass using rows of ``layer_no``, ``input_no``, ``output_no`` and ``weight``."""
    activations = scaled
    for layer_no in sorted({row["layer_no"] for row in weights}):
        layer = [row for row in weights if row["layer_no"] == layer_no]
        matrix = np.zeros(
            (activations.shape[1] + 1, max(row["output_no"] for row in layer))
        )
        for row in layer:
            matrix[row["input_no"], row["output_no"] - 1] = row["weight"]
        logits = matrix[0] + activations @ matrix[1:]
        activations = sigmoid(logits)
    return sigmoid(logits[:, 1] - logits[:, 0])


def fit_isotonic_regression(
    scores_and_labels: Iterable[tuple[float, int]],
) -> tuple[list[float], list[float]]:
    """Return the distinct scores and their non-decreasing fitted values, using pool adjacent violators (PAVA)."""
    labels_by_score = defaultdict(list)
    for score, label in sorted(scores_and_labels):
        labels_by_score[score].append(label)
    pools = []
    for labels in labels_by_score.values():
        pools.append(np.array([sum(labels), len(labels), 1]))
        while (
            len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return list(labels_by_score), [
        n_positive / n_beats
        for n_positive, n_beats, n_scores in pools
        for _ in range(n_scores)
    ]


def is_near_quantile(
    estimate: float, values: Sequence[float], quantile: float, rank_error: float
) -> bool:
    values = np.asarray(values)
    return bool(
        estimate in values
        and np.sum(values < estimate) <= (quantile + rank_error) * len(values) + 1
        and np.sum(values <= estimate) >= (quantile - rank_error) * len(values) - 1
    )


def find_episodes(
    beats: Iterable[tuple[int, datetime, float]], min_beats: int
) -> list[tuple]:
    runs = defaultdict(lambda: [[]])
    for subject_id, sent_at, score in sorted(beats):
        current_run = runs[subject_id][-1]
        if score <= 0.5 or (current_run and sent_at - current_run[-1][0] > _MINUTE):
            runs[subject_id].append([])
        if score > 0.5:
            runs[subject_id][-1].append((sent_at, score))
    return [
        (
            subject_id,
            run[0][0],
            run[-1][0],
            len(run),
            sum(score for _, score in run) / len(run),
        )
        for subject_id, subject_runs in runs.items()
        for run in subject_runs
        if len(run) >= min_beats
    ]
