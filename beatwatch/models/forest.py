"""A fitted random forest."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from beatwatch.functions.arrays import double_array
from beatwatch.models import kernels
from beatwatch.models.scaling import Scaling

SPLIT_FIELDS = ("sample_no", "threshold", "left_node", "right_node")


@dataclass(frozen=True, eq=False)
class ForestModel:
    """A random forest that scores a beat by averaging the infarction fraction of the leaves it reaches.

    ``nodes`` has one row per ``tree_no`` and ``node_no``, with node 0 as the root. A beat goes to ``left_node``
    if its scaled sample ``sample_no`` (1-based) is at most ``threshold``, else to ``right_node``; these four
    fields are null for leaves. ``count_0`` and ``count_1`` count the node's training beats per class.
    """

    kind: ClassVar[str] = "forest"

    name: str
    scaling: Scaling
    nodes: pa.Table

    def __post_init__(self) -> None:
        kernels.check_broadcast_size(self.name, self.nodes.nbytes)

    def score(self, samples: str = "samples") -> Column:
        """Return the probability of infarction for each beat in the named column, or null for a null beat."""
        return kernels.score_column(samples, self.scorer)

    @property
    def scorer(self) -> kernels.Scorer:
        score_block = partial(kernels.forest_scores, self.trees)
        return kernels.Scorer(self.scaling.minimum, self.scaling.span, score_block)

    @cached_property
    def trees(self) -> kernels.TreeArrays:
        """The nodes as NumPy arrays for traversal on executors."""
        count_0 = self._field("count_0")
        count_1 = self._field("count_1")
        return kernels.TreeArrays(
            roots=self._levels[0],
            position=np.maximum(self._field("sample_no") - 1, 0).astype(np.intp),
            threshold=self._field("threshold"),
            children=self._children,
            positive_share=count_1 / np.maximum(count_0 + count_1, 1),
            depth=len(self._levels) - 1,
        )

    def splits_per_position(self) -> np.ndarray:
        """Count the nodes that split on each sample position."""
        return np.bincount(self._field("sample_no"), minlength=self.scaling.length + 1)[
            1:
        ]

    def numbered_from_the_top(self) -> pa.Table:
        """Return ``nodes`` renumbered breadth-first per tree, so IDs are contiguous and parents precede children."""
        order = np.concatenate(self._levels)
        order = order[np.argsort(self._field("tree_no")[order], kind="stable")]
        _, tree_offsets, tree_no = np.unique(
            self._field("tree_no")[order], return_index=True, return_inverse=True
        )
        node_no = np.zeros(len(self.nodes), np.int32)
        node_no[order] = np.arange(len(order)) - tree_offsets[tree_no]
        is_leaf = self._field("sample_no")[order] == 0
        left, right = (
            pa.array(node_no[child_indices], mask=is_leaf)
            for child_indices in self._children[order].T
        )
        columns = dict(zip(self.nodes.column_names, self.nodes.take(order).columns))
        columns.update(
            tree_no=tree_no.astype(np.int32),
            node_no=node_no[order],
            left_node=left,
            right_node=right,
        )
        return pa.table(columns)

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return one row per node, with its threshold in unscaled units and its fraction of infarction beats."""
        idx = col("sample_no") - 1
        threshold = (
            double_array(self.scaling.minimum)[idx]
            + col("threshold") * double_array(self.scaling.span)[idx]
        )
        positive_share = try_divide("count_1", col("count_0") + col("count_1"))
        return (
            spark.createDataFrame(self.nodes)
            .withColumns({"threshold": threshold, "positive_share": positive_share})
            .select("tree_no", "node_no", *SPLIT_FIELDS, "positive_share")
        )

    def _field(self, name: str) -> np.ndarray:
        return self.nodes[name].fill_null(0).to_numpy()

    @cached_property
    def _children(self) -> np.ndarray:
        """Each node's left and right child as row indices into ``nodes``; a leaf points to itself on both sides."""
        tree_prefix = self._field("tree_no").astype(np.int64) << 32
        node_keys = tree_prefix + self._field("node_no")
        order = np.argsort(node_keys)
        is_split = self._field("sample_no") > 0
        children = np.repeat(np.arange(len(node_keys))[:, None], 2, axis=1)
        for side, field in enumerate(("left_node", "right_node")):
            child_keys = (tree_prefix + self._field(field))[is_split]
            if not np.isin(child_keys, node_keys).all():
                raise ValueError(
                    f"a split of model {self.name} points to a node that doesn't exist"
                )
            children[is_split, side] = order[
                np.searchsorted(node_keys, child_keys, sorter=order)
            ]
        return children

    @cached_property
    def _levels(self) -> list[np.ndarray]:
        """The row indices of the nodes at each depth, starting with the roots ordered by ``tree_no``."""
        is_split = self._field("sample_no") > 0
        roots = np.flatnonzero(self._field("node_no") == 0)
        levels = [roots[np.argsort(self._field("tree_no")[roots])]]
        while (splits := levels[-1][is_split[levels[-1]]]).size:
            levels.append(self._children[splits].ravel())
            if sum(map(len, levels)) > len(self.nodes):
                raise ValueError(f"the nodes of model {self.name} don't form trees")
        return levels
