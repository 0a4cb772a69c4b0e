"""Strict numeric parsing and checks for finite values.

A valid number is an ASCII decimal with optional sign, fraction and exponent that is finite as a double.
Surrounding spaces are ignored. Spark's cast is more permissive (``NaN``, ``1f``, ``0x1p3``), but matches this
format on strings with only numeric characters, so a cheap character check is enough to make it strict.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    arrays_overlap,
    coalesce,
    concat_ws,
    lit,
    transform,
    when,
)

from beatwatch.functions.arrays import double_array

NUMBER_CHARACTERS = r"0-9.eE+\- "

_LARGEST_EXACT_DOUBLE = float(2**53)


def contains_only(text: Column, char_class: str) -> Column:
    """Check whether ``text`` contains only characters from the given regex character class."""
    return text.rlike(rf"\A[{char_class}]*\z")


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise. Never returns null."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def finite_or_null(value: Column) -> Column:
    return when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null if it is invalid."""
    return when(
        contains_only(text, NUMBER_CHARACTERS), finite_or_null(text.try_cast("double"))
    )


def parse_whole_number(text: Column) -> Column:
    """Parse ``text`` as a 64-bit integer in any notation (``1``, ``1.0``, ``1e0``), returning null if it is invalid."""
    value = parse_number(text)
    decimal_value = text.try_cast("decimal(38,18)")
    return when(F.abs(value) < _LARGEST_EXACT_DOUBLE, _cast_if_integral(value)).when(
        value.isNotNull(), _cast_if_integral(decimal_value)
    )


def parse_doubles(strings: Column) -> Column:
    """Parse an array of strings as doubles, with null for malformed elements.

    Characters are validated once for the whole array, and per element only if that fails. Values that overflow
    a double become infinite; use ``all_finite`` or ``nullify_non_finite`` to handle them.
    """
    is_clean = contains_only(concat_ws("", strings), NUMBER_CHARACTERS)
    sanitized = transform(
        strings, lambda text: when(contains_only(text, NUMBER_CHARACTERS), text)
    )
    return when(is_clean, strings).otherwise(sanitized).try_cast("array<double>")


def all_finite(values: Column) -> Column:
    """Check that the array is non-null and has no null, NaN or infinite elements. Never returns null."""
    # arrays_overlap returns null rather than false when there is no overlap and an element is null.
    return arrays_overlap(
        values, double_array([math.nan, math.inf, -math.inf])
    ).eqNullSafe(False)


def nullify_non_finite(values: Column) -> Column:
    """Replace NaN and infinite elements with null."""
    # NaN sorts above infinity, so checking the min and max is enough to detect non-finite values.
    is_clean = (array_max(values) < math.inf) & (array_min(values) > -math.inf)
    return when(is_clean, values).otherwise(transform(values, finite_or_null))


def first_non_finite_position(values: Column) -> Column:
    """Return the 1-based position of the first null, NaN or infinite element, or 0 if there is none."""
    return array_position(transform(values, is_finite), False).cast("int")


def first_null_position(values: Column) -> Column:
    """Return the 1-based position of the first null element, or 0 if there is none."""
    return array_position(transform(values, lambda value: value.isNull()), True).cast(
        "int"
    )


def _cast_if_integral(value: Column) -> Column:
    return when(value % 1 == 0, value.try_cast("bigint"))
