"""Operations on a signal stored as ``array<double>``. Transforms return null for a null signal.

Most of these evaluate their argument several times, so pass a column rather than an expensive expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_max,
    array_position,
    array_remove,
    array_repeat,
    array_size,
    coalesce,
    concat,
    isnan,
    least,
    lit,
    reverse,
    sequence,
    split,
    transform,
    try_divide,
    try_element_at,
    when,
)

from beatwatch.layout import BEAT_HZ, BEAT_LENGTH, RECORDING_HZ

DOWNSAMPLING_FACTOR = RECORDING_HZ // BEAT_HZ


def is_missing(value: Column) -> Column:
    return value.isNull() | isnan(value)


def has_missing(signal: Column) -> Column:
    """Check for null or NaN elements with a compiled scan, so clean signals can skip per-element processing."""
    # array_contains returns null rather than false when there is no match and an element is null.
    return signal.isNotNull() & ~array_contains(signal, math.nan).eqNullSafe(False)


def count_missing(signal: Column) -> Column:
    """Count null and NaN elements, returning 0 for a null signal."""
    return when(
        has_missing(signal), array_size(F.filter(signal, is_missing))
    ).otherwise(0)


def longest_gap(signal: Column) -> Column:
    """Return the length of the longest run of null or NaN elements, or 0 for a null signal."""
    missing_mask = array_join(
        transform(signal, lambda value: when(is_missing(value), "x").otherwise(" ")), ""
    )
    run_lengths = transform(split(missing_mask, " +"), lambda run: F.length(run))
    return when(has_missing(signal), array_max(run_lengths)).otherwise(0)


def fill_missing(signal: Column, value: float = 0.0) -> Column:
    """Replace null and NaN elements with ``value``."""
    filled = transform(
        signal, lambda element: when(is_missing(element), value).otherwise(element)
    )
    return when(has_missing(signal), filled).otherwise(signal)


def crop(signal: Column, start: Column, length: Column) -> Column:
    """Return up to ``length`` elements from the 0-based index ``start``."""
    return F.slice(signal, start + 1, least(length, array_size(signal) - start))


def downsample(signal: Column, factor: int = DOWNSAMPLING_FACTOR) -> Column:
    """Keep every ``factor``-th element, starting with the first, without smoothing."""
    size = array_size(signal)
    downsampled = transform(
        sequence(lit(0), size - 1, lit(factor)), lambda i: signal[i]
    )
    return when(size > 0, downsampled).otherwise(signal)


def pad_or_truncate(signal: Column, length: int = BEAT_LENGTH) -> Column:
    """Truncate the signal to ``length`` elements, or right-pad it with zeros."""
    return concat(
        F.slice(signal, 1, length), array_repeat(lit(0.0), length - array_size(signal))
    )


def min_max_scale(signal: Column, min_value: Column, max_value: Column) -> Column:
    """Scale the signal linearly so that ``min_value`` maps to 0 and ``max_value`` to 1."""
    return transform(
        signal, lambda value: try_divide(value - min_value, max_value - min_value)
    )


def unpadded_length(signal: Column) -> Column:
    """Return the signal length excluding trailing zeros. The signal must not contain nulls."""
    last_nonzero = try_element_at(array_remove(signal, 0.0), lit(-1))
    position_from_end = array_position(reverse(signal), last_nonzero)
    return coalesce(array_size(signal) - position_from_end + 1, lit(0))
