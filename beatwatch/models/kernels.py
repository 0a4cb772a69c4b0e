"""NumPy kernels that executors run on Arrow batches of beats.

A hundred trees or a dense network are impractical to express in SQL, so these two models are scored with
NumPy. This module imports nothing from the library and is pickled by value with the tasks that use it: executors
need NumPy and PyArrow, but don't need the package installed.
"""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCALED_CONSTANT = 0.5
MAX_MODEL_BYTES = 256 * 2**20

# Small enough to fit in the CPU cache, and a multiple of the tile heights that BLAS libraries use.
BLOCK_ROWS = 384


class Scorer(NamedTuple):
    """The model state sent to executors: scaling parameters and a function that scores a matrix of scaled beats."""

    minimum: np.ndarray
    span: np.ndarray
    score_block: Callable[[np.ndarray], np.ndarray]


class TreeArrays(NamedTuple):
    """A forest as arrays indexed by node. Leaves point to themselves, so further traversal steps are no-ops."""

    roots: np.ndarray
    position: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    positive_share: np.ndarray
    depth: int


def check_broadcast_size(name: str, n_bytes: int) -> None:
    """Raise ``ValueError`` if a model is too large to broadcast to executors."""
    if n_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"model {name} takes {n_bytes} bytes; at most {MAX_MODEL_BYTES} can be sent to tasks"
        )


def iter_scaled_blocks(
    samples: pa.Array, minimum: np.ndarray, span: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the non-null beats as scaled matrices of up to ``BLOCK_ROWS`` rows."""
    values = samples.flatten().to_numpy(zero_copy_only=False)
    beats = values.reshape(len(samples) - samples.null_count, len(minimum))
    is_constant = span == 0
    divisor = np.where(is_constant, 1.0, span)
    for start in range(0, len(beats), BLOCK_ROWS):
        block = (beats[start : start + BLOCK_ROWS] - minimum) / divisor
        block[:, is_constant] = SCALED_CONSTANT
        yield block


def score_column(samples: str, scorer: Scorer) -> Column:
    """Scale and score a column of beats block by block. A null beat has a null score."""

    @arrow_udf("double")
    def score(beats: pa.Array) -> pa.Array:
        null_mask = beats.is_null().to_numpy(zero_copy_only=False)
        scores = np.zeros(len(beats))
        if not null_mask.all():
            with np.errstate(over="ignore"):
                blocks = iter_scaled_blocks(beats, scorer.minimum, scorer.span)
                scores[~null_mask] = np.concatenate(
                    [scorer.score_block(block) for block in blocks]
                )
        return pa.array(scores, mask=null_mask)

    return score(samples)


def predict_leaves(trees: TreeArrays, block: np.ndarray) -> np.ndarray:
    """Return the leaf index for each beat (row) and tree (column), traversing all trees one level at a time."""
    # The indices are valid by construction, and clipping is faster than bounds checking.
    take = partial(np.take, mode="clip")
    row_offsets = np.arange(len(block))[:, None] * block.shape[1]
    node = np.tile(trees.roots, (len(block), 1))
    for _ in range(trees.depth):
        flat_idx = take(trees.position, node)
        flat_idx += row_offsets
        goes_right = take(block, flat_idx) > take(trees.threshold, node)
        node *= 2
        node += goes_right
        node = take(trees.children, node)
    return node


def forest_scores(trees: TreeArrays, block: np.ndarray) -> np.ndarray:
    return trees.positive_share.take(predict_leaves(trees, block)).mean(axis=1)


def split_counts(
    trees: TreeArrays,
    minimum: np.ndarray,
    span: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each split's left and right class counts for one partition of labelled beats."""
    n_nodes = len(trees.position)
    counts = np.zeros(2 * n_nodes, dtype=np.int64)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for block_no, block in enumerate(
            iter_scaled_blocks(batch["samples"], minimum, span)
        ):
            block_labels = labels[block_no * BLOCK_ROWS :][: len(block), None]
            counts += np.bincount(
                (2 * predict_leaves(trees, block) + block_labels).ravel(),
                minlength=len(counts),
            )

    counts = counts.reshape(n_nodes, 2)
    splits = np.flatnonzero(trees.children[:, 0] != np.arange(n_nodes))
    left, right = trees.children[splits].T
    for _ in range(trees.depth):
        counts[splits] = counts[left] + counts[right]
    yield pa.record_batch(
        {
            "node": splits,
            "sample_no": (trees.position[splits] + 1).astype(np.int32),
            "left_0": counts[left, 0],
            "left_1": counts[left, 1],
            "right_0": counts[right, 0],
            "right_1": counts[right, 1],
        }
    )


def network_scores(
    layers: list[tuple[np.ndarray, np.ndarray]], block: np.ndarray
) -> np.ndarray:
    """Run a forward pass with sigmoid hidden units and return the softmax probability of the second output."""
    # BLAS rounding depends on the shape. Pad to a fixed shape so equal beats get bit-identical scores and tie.
    activations = np.zeros((BLOCK_ROWS, block.shape[1]))
    activations[: len(block)] = block
    for weights, biases in layers[:-1]:
        activations = _sigmoid(activations @ weights + biases)
    weights, biases = layers[-1]
    logits = (activations @ weights + biases)[: len(block)]
    return _sigmoid(logits[:, 1] - logits[:, 0])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-values))
