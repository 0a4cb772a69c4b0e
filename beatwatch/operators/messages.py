"""Encode and decode beat messages. All operators support batch and streaming DataFrames and need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    nullif,
    raise_error,
    size,
    sort_array,
    split,
    transform,
    when,
)

from beatwatch.functions.arrays import column_array, standard_header
from beatwatch.functions.numbers import (
    all_finite,
    finite_or_null,
    first_non_finite_position,
    first_null_position,
    parse_doubles,
    parse_whole_number,
)
from beatwatch.functions.payloads import (
    is_single_json_object,
    parse_payload,
    payload_fields,
    send_id,
    extract_standard_values,
    to_payload,
    topic_for_cohort,
)
from beatwatch.layout import BEAT_LENGTH, CLASSES, LABEL, sample_columns
from beatwatch.operators.frames import prevent_filter_pushdown


def encode(beats: DataFrame, length: int = BEAT_LENGTH) -> DataFrame:
    """Replace ``cohort``, ``samples`` and ``label`` with ``topic`` and ``payload``.

    Values are serialized as strings that round-trip exactly. Null, NaN and infinite values become empty strings.
    """

    def to_string(value: Column) -> Column:
        return coalesce(value.cast("string"), lit(""))

    samples = col("samples")
    sanitized_strings = transform(
        samples, lambda value: to_string(finite_or_null(value))
    )
    sample_strings = when(all_finite(samples), samples.cast("array<string>")).otherwise(
        sanitized_strings
    )
    field_values = concat(sample_strings, array(to_string(col(LABEL))))
    payload = to_payload(map_from_arrays(standard_header(length), field_values))
    return beats.withColumns(
        {"topic": topic_for_cohort(col("cohort")), "payload": payload}
    ).drop("cohort", "samples", LABEL)


def encode_unlabelled(beats: DataFrame, length: int = BEAT_LENGTH) -> DataFrame:
    """Replace the ``samples`` of complete beats with a ``payload`` whose values round-trip exactly."""
    fields = map_from_arrays(
        F.slice(standard_header(length), 1, length),
        col("samples").cast("array<string>"),
    )
    return beats.withColumn("payload", to_payload(fields)).drop("samples")


def decode(
    messages: DataFrame, length: int = BEAT_LENGTH, *, strict: bool = False
) -> DataFrame:
    """Add ``samples`` and ``label`` to valid messages, and ``reason`` and ``sample_no`` to invalid ones.

    ``reason`` is the first of the following that applies:

    * ``malformed``: the payload is not a single UTF-8 JSON object;
    * ``missing_sample``: sample ``sample_no`` is absent or null;
    * ``invalid_sample``: sample ``sample_no`` is not a finite number, quoted or unquoted;
    * ``invalid_label``: the label is not 0 or 1 (absent, null and empty labels are allowed).

    With ``strict``, the first invalid message fails the job instead.
    """
    sample_strings = col("sample_texts")
    samples = col("samples")
    reason = col("reason")
    reason_expr = (
        when(~col("is_object"), "malformed")
        .when(
            ~all_finite(samples),
            when(first_null_position(sample_strings) > 0, "missing_sample").otherwise(
                "invalid_sample"
            ),
        )
        .when(
            (col("label_text") != "") & ~col(LABEL).isin(*CLASSES).eqNullSafe(True),
            "invalid_label",
        )
    )
    on_invalid = (
        raise_error(concat(lit("invalid message: "), reason)) if strict else None
    )
    validation_cols = {
        "samples": when(reason.isNull(), samples).otherwise(on_invalid),
        LABEL: when(reason.isNull(), col(LABEL)),
        "sample_no": when(
            reason == "missing_sample", first_null_position(sample_strings)
        ).when(reason == "invalid_sample", first_non_finite_position(samples)),
    }
    validated = (
        _with_fields(messages, length)
        .withColumn("reason", reason_expr)
        .withColumns(validation_cols)
    )
    return prevent_filter_pushdown(
        validated.select(*messages.columns, *validation_cols, "reason"),
        *validation_cols,
        "reason",
    )


def decode_payloads(encoded: DataFrame, length: int = BEAT_LENGTH) -> DataFrame:
    """Decode payloads produced by ``encode`` without validation, adding ``n_fields``, ``samples`` and ``label``.

    ``samples`` and ``label`` are null unless the payload has exactly the standard field names, in order.
    """
    fields = col("fields")
    field_values = col("texts")
    return (
        encoded.withColumn("fields", payload_fields(col("payload")))
        .select(
            *encoded.columns,
            size(fields).alias("n_fields"),
            when(map_keys(fields) == standard_header(length), map_values(fields)).alias(
                "texts"
            ),
        )
        .withColumn("samples", parse_doubles(F.slice(field_values, 1, length)))
        .withColumn(LABEL, parse_whole_number(field_values[length]))
        .drop("texts")
    )


def get_valid_beats(messages: DataFrame, length: int = BEAT_LENGTH) -> DataFrame:
    """Return the messages that can be scored, with their ``samples`` and optional ``label``."""
    return (
        decode(messages, length)
        .filter(col("reason").isNull())
        .drop("reason", "sample_no")
    )


def get_rejected_messages(messages: DataFrame, length: int = BEAT_LENGTH) -> DataFrame:
    """Return the messages that fail validation, with ``reason`` and ``sample_no``."""
    return (
        decode(messages, length)
        .filter(col("reason").isNotNull())
        .drop("samples", LABEL)
    )


def with_send_id(messages: DataFrame) -> DataFrame:
    """Replace the payload with ``send_id``, a 32-byte digest shared only by a message and its retries."""
    return messages.withColumn("send_id", send_id()).drop("payload")


def list_fields(messages: DataFrame) -> DataFrame:
    """Add each payload's ``field_names`` in code point order, and its ``field_values`` in the same order."""
    fields = sort_array(map_entries(payload_fields(col("payload"))))
    return messages.withColumn("fields", fields).select(
        *messages.columns,
        col("fields.key").alias("field_names"),
        col("fields.value").alias("field_values"),
    )


def _with_fields(messages: DataFrame, length: int) -> DataFrame:
    """Parse the payload fields into columns.

    ``sample_texts`` is used to locate missing samples. It is null for the standard layout, which has none missing.
    """
    payload = col("payload")
    standard_values = col("standard_values")
    fields = col("fields")
    is_standard = standard_values.isNotNull()
    samples = coalesce(
        split(standard_values[0], ",").try_cast("array<double>"),
        parse_doubles(col("sample_texts")),
    )
    return (
        messages.withColumn("standard_values", extract_standard_values(payload, length))
        .withColumn("fields", when(~is_standard, parse_payload(payload, length)))
        .select(
            *messages.columns,
            standard_values,
            (is_standard | is_single_json_object(payload, fields)).alias("is_object"),
            when(~is_standard, column_array(sample_columns(length), "fields")).alias(
                "sample_texts"
            ),
            coalesce(nullif(standard_values[1], lit("")), fields[LABEL]).alias(
                "label_text"
            ),
        )
        .withColumns({"samples": samples, LABEL: parse_whole_number(col("label_text"))})
    )
