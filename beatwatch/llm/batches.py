"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text, excluding each slice's last row, to bound memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    for start, stop in pairwise(
        find_run_boundaries(lengths_to_offsets(sizes)[:-1] // max_bytes).tolist()
    ):
        yield slice(start, stop)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Python workers are reused and would otherwise stay at peak memory usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths of contiguous runs to their start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all ``columns``, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def pack_binary(values: np.ndarray, boundaries: np.ndarray) -> pa.BinaryArray:
    """Pack ``values`` into a binary array with one element per pair of consecutive ``boundaries``."""
    offsets = pa.array(boundaries * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(boundaries) - 1, [None, offsets, data]
    )


def unpack_binary(packed: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode the output of ``pack_binary`` into a flat NumPy array, skipping nulls."""

    def get_data_buffer(chunk: pa.LargeBinaryArray) -> pa.Buffer:
        _, offsets, data = chunk.buffers()
        start, stop = np.frombuffer(offsets, np.int64)[
            [chunk.offset, chunk.offset + len(chunk)]
        ]
        return data[start:stop]

    non_empty_chunks = filter(len, packed.drop_null().cast(pa.large_binary()).chunks)
    return np.frombuffer(b"".join(map(get_data_buffer, non_empty_chunks)), dtype)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
