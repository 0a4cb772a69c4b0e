"""Column expressions for parsing a CSV line into cells.

Cells may be double-quoted. Inside quotes, commas are literal and ``""`` is an escaped quote. Multiline cells
are not supported, and an empty line has no cells.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

from beatwatch.functions.numbers import NUMBER_CHARACTERS, contains_only

_CELL_AND_COMMA = r'((?:"[^"]*+")++|[^,]*+),'
_QUOTED_TEXT = r'"[^"]*+"'
_CSV_PARSER_MAX_COLUMNS = 20_480


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return trim(line) == ""


def split_cells(line: Column) -> Column:
    """Split the line into an array of strings, unquoting each cell but otherwise leaving it unchanged."""
    quoted_cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_AND_COMMA), 1)
    return (
        when(line == "", array().cast("array<string>"))
        .when(line.contains('"'), transform(quoted_cells, _unquote))
        .otherwise(split(line, ","))
    )


def count_cells(line: Column) -> Column:
    """Count the cells without splitting the line."""
    unquoted_text = when(
        line.contains('"'), regexp_replace(line, _QUOTED_TEXT, "")
    ).otherwise(line)
    n_commas = octet_length(unquoted_text) - octet_length(
        replace(unquoted_text, lit(","))
    )
    return when(line == "", 0).otherwise(n_commas + 1)


def numeric_cells(line: Column, n_cells: int) -> Column:
    """Return an unquoted line starting with the first ``n_cells`` cells, blanking any with non-numeric characters."""
    is_clean = contains_only(line, NUMBER_CHARACTERS + ",") & (
        octet_length(line) < _CSV_PARSER_MAX_COLUMNS
    )
    sanitized = transform(
        F.slice(split_cells(line), 1, n_cells),
        lambda cell: when(contains_only(cell, NUMBER_CHARACTERS), cell).otherwise(""),
    )
    return when(is_clean, line).otherwise(array_join(sanitized, ","))


def _unquote(cell: Column) -> Column:
    unescaped = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"') & cell.endswith('"'), unescaped).otherwise(cell)
