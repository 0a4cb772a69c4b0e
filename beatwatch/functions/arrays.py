"""Large array expressions, each built in a single JVM call rather than one per element."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, expr, forall, get, lit, split, when

from beatwatch.layout import wide_columns


def double_array(values: Iterable[float]) -> Column:
    """Build a constant ``array<double>`` from ``values`` without losing precision."""
    return split(lit(",".join(repr(float(value)) for value in values)), ",").cast(
        "array<double>"
    )


def standard_header(length: int) -> Column:
    """Return the wide layout's column names as a constant ``array<string>``."""
    return split(lit(",".join(wide_columns(length))), ",")


def column_array(names: Iterable[str], struct_col: str | None = None) -> Column:
    """Combine the named columns, or the named fields of ``struct_col``, into an array."""
    prefix = f"{_quote_identifier(struct_col)}." if struct_col else ""
    return expr(
        f"array({', '.join(prefix + _quote_identifier(name) for name in names)})"
    )


def count_at_most(sorted_values: Column, n_values: int, key: Column) -> Column:
    """Count the elements <= ``key`` in a constant, ascending array of length ``n_values``, using binary search."""
    strides = lit(
        [2**power for power in reversed(range(n_values.bit_length()))]
    ).cast("array<int>")

    def search_step(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_values, count + stride - 1) <= key, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), search_step)


def dot_product(array_col: str, weights: Sequence[float]) -> Column:
    """Return the dot product of ``array_col`` and constant weights, or null if the array is null."""
    terms = [
        f"{_quote_identifier(array_col)}[{i}] * {_double_literal(weight)}"
        for i, weight in enumerate(weights)
    ]
    return _without_whole_stage_codegen(_balanced_sum(terms))


def rescale(
    array_col: str,
    offsets: Sequence[float],
    scales: Sequence[float],
    zero_scale_value: float,
) -> Column:
    """Apply ``(element - offset) / scale`` element-wise, using ``zero_scale_value`` where the scale is 0."""
    elements = (
        (
            f"({_quote_identifier(array_col)}[{i}] - {_double_literal(offset)}) / {_double_literal(scale)}"
            if scale
            else _double_literal(zero_scale_value)
        )
        for i, (offset, scale) in enumerate(zip(offsets, scales))
    )
    return _without_whole_stage_codegen(f"array({', '.join(elements)})")


def _without_whole_stage_codegen(expression: str) -> Column:
    """Exclude an unrolled array expression from whole-stage code generation.

    Compiled, unrolled arithmetic is dozens of times faster than a lambda over the array, but whole-stage codegen
    would emit it as a single method too large for the JIT compiler. Guarding it with an always-true higher-order
    function disables whole-stage codegen for the projection, so Spark splits the code into smaller methods.
    """
    return when(forall(array(lit(True)), lambda x: x), expr(expression))


def _balanced_sum(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced tree, since one nesting level per sample could overflow the optimizer's stack."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:mid])} + {_balanced_sum(terms[mid:])})"
        if mid
        else terms[0]
    )


def _double_literal(value: float) -> str:
    return f"{float(value)!r}D"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
