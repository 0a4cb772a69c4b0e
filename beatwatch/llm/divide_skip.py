"""T-occurrence search over weighted posting lists using DivideSkip (Li, Lu and Lu, ICDE 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# Cost of a binary search probe relative to a heap operation. Probes are vectorised, so most lists count as long.
_PROBE_COST = 0.001
_LISTS_PER_PROBE = 64


class InvertedIndex:
    """Maps each token to a posting list: the sorted ids of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._n_sets = len(sets)
        self._tokens, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        set_ids = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
        # All posting lists share one sorted array, so one call can probe many. A sentinel keeps searches in bounds.
        self._postings = np.append(
            np.sort(list_ids * len(sets) + set_ids), np.iinfo(np.int64).max
        )

    def holds(self, tokens: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Return a boolean token-by-set membership matrix, computed by binary search."""
        probe_keys = self._list_bases(tokens)[:, None] + set_ids
        return self._postings[np.searchsorted(self._postings, probe_keys)] == probe_keys

    def search(
        self, tokens: np.ndarray, weights: np.ndarray, threshold: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and weighted query overlaps of the sets in ``id_range`` that reach ``threshold``."""
        bases = self._list_bases(tokens)
        starts = np.searchsorted(self._postings, bases + id_range.start)
        ends = np.searchsorted(self._postings, bases + id_range.stop)
        lengths = ends - starts
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        cumulative_weights = np.cumsum(weights[longest_first])
        if not len(longest_first) or cumulative_weights[-1] < threshold:
            return np.empty(0, np.int64), np.empty(0, np.int64)

        long_budget = min(
            threshold - 1, threshold / (_PROBE_COST * math.log2(lengths.max()) + 1)
        )
        long_ids, short_ids = np.split(
            longest_first, [np.searchsorted(cumulative_weights, long_budget, "right")]
        )
        remaining_weight = int(weights[long_ids].sum())
        short_lists = [
            (self._postings[starts[i] : ends[i]] - bases[i]).tolist()
            for i in short_ids.tolist()
        ]
        candidates, overlaps = merge_skip(
            short_lists, weights[short_ids].tolist(), threshold - remaining_weight
        )

        for stop in range(len(long_ids), 0, -_LISTS_PER_PROBE):
            if not len(candidates):
                break
            batch = long_ids[max(0, stop - _LISTS_PER_PROBE) : stop]
            overlaps += weights[batch] @ self.holds(tokens[batch], candidates)
            remaining_weight -= int(weights[batch].sum())
            can_reach_threshold = overlaps + remaining_weight >= threshold
            candidates = candidates[can_reach_threshold]
            overlaps = overlaps[can_reach_threshold]
        return candidates, overlaps

    def _list_bases(self, tokens: np.ndarray) -> np.ndarray:
        """Return the offset added to set ids in each token's list. Unknown tokens get a negative, empty range."""
        list_ids = np.minimum(
            np.searchsorted(self._tokens, tokens), len(self._tokens) - 1
        )
        return np.where(self._tokens[list_ids] == tokens, list_ids, -1) * self._n_sets


def merge_skip(
    lists: Sequence[list[int]], weights: Sequence[int], threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values whose lists have a total weight of at least ``threshold``, along with those totals.

    Lists must be non-empty and sorted ascending. A min-heap holds the head of each. When the minimum value misses the
    threshold, lists are popped while their combined weight stays below it, then advanced to the next head in the heap.
    """
    heap = [(values[0], list_id) for list_id, values in enumerate(lists)]
    heapify(heap)
    matches, totals = [], []
    while heap:
        min_value, weight, popped = heap[0][0], 0, []
        while heap and heap[0][0] == min_value:
            popped.append(list_id := heappop(heap)[1])
            weight += weights[list_id]
        if weight >= threshold:
            matches.append(min_value)
            totals.append(weight)
            target = min_value + 1
        else:
            while heap and weight + weights[heap[0][1]] < threshold:
                popped.append(list_id := heappop(heap)[1])
                weight += weights[list_id]
            if not heap:
                break
            target = heap[0][0]
        for list_id in popped:
            values = lists[list_id]
            if target <= values[-1]:
                heappush(heap, (values[bisect_left(values, target)], list_id))
    return np.array(matches, np.int64), np.array(totals, np.int64)
