"""Parse, validate and publish CSV lines, given as rows of ``(file_name, line_no, cohort, line_text)``.

Training maps cells to columns by position and ignores the header. Publishing maps them by the names in each
file's header. Neither needs a whole file in one partition, so individual file size does not matter.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_except,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    from_csv,
    get,
    least,
    lit,
    map_from_arrays,
    map_from_entries,
    nullif,
    reverse,
    sequence,
    transform,
    when,
)

from beatwatch.functions.arrays import column_array, standard_header
from beatwatch.functions.cells import count_cells, is_blank, numeric_cells, split_cells
from beatwatch.functions.numbers import (
    all_finite,
    nullify_non_finite,
    first_null_position,
    parse_doubles,
    parse_whole_number,
)
from beatwatch.functions.payloads import to_payload, topic_for_cohort
from beatwatch.functions.waveform import count_missing
from beatwatch.layout import (
    BEAT_LENGTH,
    CLASSES,
    INFARCTION,
    LABEL,
    sample_columns,
    wide_schema,
)
from beatwatch.operators.frames import prevent_filter_pushdown
from beatwatch.operators.joins import join_lookup
from beatwatch.workspace import checkpoint

HEADER_LINE = 1
REJECT_COLUMNS = ("file_name", "line_no", "reason", "cell_no", "n_cells", "line_text")


def parse_by_position(lines: DataFrame, length: int = BEAT_LENGTH) -> DataFrame:
    """Parse lines with the wide schema, adding ``samples`` and ``label``. Header and blank lines are skipped.

    A missing or non-numeric cell becomes null without affecting other cells. The label may be any whole number,
    in any notation. Extra cells are ignored.
    """
    line = col("line_text")
    record = from_csv(
        numeric_cells(line, length + 1), wide_schema(length, label_type="string")
    )
    return (
        lines.filter((col("line_no") != HEADER_LINE) & ~is_blank(line))
        .withColumn("record", record)
        .select(
            *lines.columns,
            column_array(sample_columns(length), "record").alias("samples"),
            f"record.{LABEL}",
        )
        .withColumns(
            {
                "samples": nullify_non_finite(col("samples")),
                LABEL: parse_whole_number(col(LABEL)),
            }
        )
    )


def validate_by_position(lines: DataFrame, length: int = BEAT_LENGTH) -> DataFrame:
    """Parse lines with ``parse_by_position`` and mark each as a valid training beat or a rejected line.

    Valid rows have ``samples``, ``label`` and a null ``reason``. Rejected rows instead have ``line_text``,
    ``n_cells``, the first applicable ``reason`` (``short_line``, ``invalid_sample`` or ``invalid_label``),
    and the 1-based ``cell_no`` of the error.
    """
    samples = col("samples")
    is_valid = col("is_beat")
    n_cells = col("n_cells")
    is_short = n_cells <= length
    has_invalid_sample = ~all_finite(samples)
    validation_cols = {
        "reason": when(is_valid, None)
        .when(is_short, "short_line")
        .when(has_invalid_sample, "invalid_sample")
        .otherwise("invalid_label"),
        "cell_no": when(is_valid, None)
        .when(is_short, n_cells + 1)
        .when(has_invalid_sample, first_null_position(samples))
        .otherwise(length + 1),
        "samples": when(is_valid, samples),
        LABEL: when(is_valid, col(LABEL)),
        "line_text": when(~is_valid, col("line_text")),
    }
    validated = (
        parse_by_position(lines, length)
        .withColumn(
            "is_beat", all_finite(samples) & col(LABEL).isin(*CLASSES).eqNullSafe(True)
        )
        .withColumn("n_cells", when(~is_valid, count_cells(col("line_text"))))
        .withColumns(validation_cols)
    )
    return prevent_filter_pushdown(validated, *validation_cols, "n_cells")


def rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected rows from the output of ``validate_by_position``."""
    return validated.filter(col("reason").isNotNull()).select(*REJECT_COLUMNS)


def summarise_validation(
    validated: DataFrame, group_cols: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Count valid, positive and rejected rows from ``validate_by_position``. ``sample_sum`` is a control total."""
    beat_sum = aggregate("samples", lit(0.0), lambda total, value: total + value)
    return validated.groupBy(*group_cols).agg(
        count(LABEL).alias("n_loaded"),
        count_if(col(LABEL) == INFARCTION).alias("n_positive"),
        count("reason").alias("n_rejected"),
        coalesce(F.sum(beat_sum), lit(0.0)).alias("sample_sum"),
    )


def parse_by_name(lines: DataFrame, length: int = BEAT_LENGTH) -> DataFrame:
    """Parse data lines by their file's header names, adding ``samples``, ``n_null`` and ``label``.

    Names must match exactly. For duplicate names, the last occurrence with a cell in the line is used.
    """
    names, cells = col("names"), col("cells")
    expected_names = standard_header(length)
    in_order = _is_standard_order(names, length) & ~_has_duplicates(names)
    header_indices = when(in_order, sequence(lit(0), lit(length))).otherwise(
        _last_indices_of(expected_names, names)
    )
    data_lines = _with_header(lines, {"in_order": in_order, "at": header_indices})

    # Reuse the per-file indices, except for short lines that may end before a duplicate name's last occurrence.
    needs_reindex = (array_size(cells) < array_size(names)) & _has_duplicates(names)
    indices = when(
        needs_reindex,
        _last_indices_of(expected_names, F.slice(names, 1, array_size(cells))),
    ).otherwise(col("at"))
    is_aligned = col("in_order") & (array_size(cells) > length)
    return (
        data_lines.withColumn(
            "cells",
            when(is_aligned, cells).otherwise(
                transform(indices, lambda i: get(cells, i))
            ),
        )
        .withColumns(
            {
                "samples": parse_doubles(F.slice(cells, 1, length)),
                LABEL: parse_whole_number(get(cells, length)),
            }
        )
        .withColumn("samples", nullify_non_finite(col("samples")))
        .select(
            *lines.columns,
            "samples",
            count_missing(col("samples")).alias("n_null"),
            LABEL,
        )
    )


def to_messages(lines: DataFrame, topics: Mapping[str, str] | None = None) -> DataFrame:
    """Convert each data line to a ``(topic, payload)`` message for its cohort's topic.

    The payload zips header names with cells as unvalidated strings, truncating to the shorter of the two. For
    duplicate names, the last paired cell is used. ``topics`` optionally maps each cohort to a topic.
    """
    names = col("names")
    n_paired = col("n_paired")
    data_lines = _with_header(
        lines,
        {"next_use": when(_has_duplicates(names), _next_occurrence_indices(names))},
    )
    paired_names = F.slice(names, 1, n_paired)
    paired_cells = F.slice("cells", 1, n_paired)
    deduped_entries = F.filter(
        arrays_zip(paired_names, paired_cells),
        lambda _, i: col("next_use")[i] >= n_paired,
    )
    fields = when(
        col("next_use").isNull(), map_from_arrays(paired_names, paired_cells)
    ).otherwise(map_from_entries(deduped_entries))
    return data_lines.withColumn(
        "n_paired", least(array_size(names), array_size("cells"))
    ).select(
        topic_for_cohort(col("cohort"), topics).alias("topic"),
        to_payload(fields).alias("payload"),
    )


def audit_headers(
    lines: DataFrame,
    group_cols: Sequence[str] = ("file_name",),
    length: int = BEAT_LENGTH,
) -> DataFrame:
    """Compare each file's header with the standard one, and count lines whose cell count differs from their header's."""
    is_header = col("line_no") == HEADER_LINE
    width_counts = lines.groupBy(
        *group_cols,
        when(is_header, col("line_text")).alias("header"),
        count_cells(col("line_text")).alias("n_cells"),
    ).agg(count_if(~is_header).alias("n_lines"))
    header_width = when(col("header").isNotNull(), col("n_cells")).otherwise(0)
    file_stats = (
        width_counts.withColumn(
            "n_names", F.max(header_width).over(Window.partitionBy(*group_cols))
        )
        .groupBy(*group_cols, "n_names")
        .agg(
            coalesce(F.max("header"), lit("")).alias("header"),
            F.sum("n_lines").alias("n_lines"),
            F.sum(
                when(col("n_cells") != col("n_names"), col("n_lines")).otherwise(0)
            ).alias("n_ragged"),
        )
    )
    names = col("names")
    return file_stats.withColumn("names", split_cells(col("header"))).select(
        *group_cols,
        "n_names",
        array_size(
            array_except(F.slice(standard_header(length), 1, length), names)
        ).alias("n_missing_samples"),
        array_contains(names, LABEL).alias("has_label"),
        _is_standard_order(names, length).alias("in_standard_order"),
        "n_lines",
        "n_ragged",
    )


def _with_header(lines: DataFrame, header_exprs: Mapping[str, Column]) -> DataFrame:
    """Return data lines with their ``cells``, the header's ``names``, and ``header_exprs`` evaluated once per file."""
    is_header = col("line_no") == HEADER_LINE
    cells = split_cells(col("line_text"))
    headers = checkpoint(
        lines.filter(is_header)
        .select("file_name", cells.alias("names"))
        .withColumns(dict(header_exprs))
    )
    return join_lookup(
        lines.filter(~is_header), headers, ["file_name"], spread_by="line_no"
    ).withColumn("cells", cells)


def _is_standard_order(names: Column, length: int) -> Column:
    return F.slice(names, 1, length + 1) == standard_header(length)


def _has_duplicates(names: Column) -> Column:
    return array_size(array_distinct(names)) < array_size(names)


def _last_indices_of(expected_names: Column, names: Column) -> Column:
    """Return the 0-based index of each expected name's last occurrence, or null if it is absent."""

    def find_last_index(name: Column) -> Column:
        return array_size(names) - nullif(array_position(reverse(names), name), lit(0))

    return transform(expected_names, find_last_index).cast("array<int>")


def _next_occurrence_indices(names: Column) -> Column:
    """Return the 0-based index of each name's next occurrence, or the array size if there is none."""
    n_names = array_size(names)

    def find_next_index(name: Column, index: Column) -> Column:
        offset = array_position(F.slice(names, index + 2, n_names), name)
        return when(offset > 0, index + offset).otherwise(n_names)

    return transform(names, find_next_index)
