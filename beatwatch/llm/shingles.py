"""Compute the distinct word shingles of a batch of texts as 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from beatwatch.llm.batches import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and hashes of each text's distinct ``width``-word shingles, ordered by row.

    Texts are split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than ``width`` words
    produces a single shingle, and a text without words produces none.
    """
    word_hashes, n_words = _hash_words(texts)
    padded_lengths = np.maximum(n_words, width)
    offsets = lengths_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[concat_ranges(offsets[:-1], n_words)] = word_hashes

    hashes = np.zeros(offsets[-1], np.uint64)
    for position in range(width):
        hashes += padded[position : position + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    n_shingles = np.where(n_words > 0, padded_lengths - width + 1, 0)
    hashes = hashes[concat_ranges(offsets[:-1], n_shingles)]
    for start, stop in pairwise(lengths_to_offsets(n_shingles).tolist()):
        hashes[start:stop].sort()
    rows = np.repeat(np.arange(len(texts), dtype=np.int32), n_shingles)
    unique_indices = find_run_boundaries(rows, hashes)[:-1]
    return rows[unique_indices], hashes[unique_indices]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes, and the word count of each text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = mix64(
        np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
    )
    indices = encoded.indices.to_numpy()
    # Leading or trailing whitespace produces an empty string when split.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
    n_words = np.diff(lengths_to_offsets(is_word)[words.offsets.to_numpy()])
    return hashes[indices[is_word]], n_words
