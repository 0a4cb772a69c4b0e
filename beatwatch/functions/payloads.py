"""Serialize and parse message payloads: flat UTF-8 JSON objects such as ``{"t1": "1.0", ..., "label": "1"}``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    is_valid_utf8,
    json_array_length,
    json_object_keys,
    lit,
    nullif,
    regexp_replace,
    sha2,
    split,
    struct,
    substring,
    to_json,
    unhex,
    unix_micros,
    when,
)

from beatwatch.functions.numbers import NUMBER_CHARACTERS
from beatwatch.layout import TOPIC_PREFIX, wide_columns, wide_schema

_CORRUPT_RECORD_COL = "unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
}

# Fast path: nearly every message is ASCII and ends at its first closing brace, so it can skip full validation.
_FLAT_ASCII_OBJECT = r"\A[\x00-|]*\}\z"

# Java's regex engine is recursive and uses several stack frames per field.
_MAX_REGEX_SAMPLES = 256
# Large enough for the last sample and the label at full precision.
_SUFFIX_BYTES = 128


def topic_for_cohort(cohort: Column, topics: Mapping[str, str] | None = None) -> Column:
    """Look up the cohort's topic in ``topics``, falling back to the default topic name."""
    overrides = (when(cohort == name, topic) for name, topic in (topics or {}).items())
    return coalesce(*overrides, concat(lit(TOPIC_PREFIX), cohort))


def to_payload(fields: Column) -> Column:
    """Serialize a map of strings to JSON bytes."""
    return to_json(fields).cast("binary")


def payload_fields(payload: Column) -> Column:
    """Deserialize a payload to a map of strings without validation. Inverse of ``to_payload``."""
    return from_json(payload.cast("string"), "map<string, string>")


def extract_standard_values(payload: Column, length: int) -> Column:
    """Extract ``[comma-separated samples, label]`` from a payload in the standard publisher format, or return null.

    That format has the standard field names in order, an optional label, and quoted values with only numeric
    characters. A single regex match verifies this, so these payloads can skip JSON parsing and its validation.
    """
    if length > _MAX_REGEX_SAMPLES:
        return lit(None).cast("array<string>")
    *leading_samples, last_sample, label = (
        f'"{name}": *"([{NUMBER_CHARACTERS}]*)"' for name in wide_columns(length)
    )
    suffix_pattern = rf"{last_sample}(?:, *{label})?\}}\z"
    payload_pattern = r"\{" + ", *".join([*leading_samples, suffix_pattern])
    replacement = ",".join(f"${i}" for i in range(1, length + 1)) + f";${length + 1}"
    no_match_result = "," * (length - 1) + ";"

    # Check the suffix first to avoid an expensive match that would only fail at the end of the payload.
    suffix_matches = (
        substring(payload, -_SUFFIX_BYTES, _SUFFIX_BYTES)
        .cast("string")
        .rlike(suffix_pattern)
    )
    values = regexp_replace(
        when(suffix_matches, payload.cast("string")),
        rf"(?s)\A(?:{payload_pattern}|.*)",
        replacement,
    )
    return split(nullif(values, lit(no_match_result)), ";")


def parse_payload(payload: Column, length: int) -> Column:
    """Parse the payload into a wide-layout struct of strings, keeping the last value for duplicate keys.

    The fields are only valid when ``is_single_json_object`` is true.
    """
    schema = f"{wide_schema(length, 'string', 'string')}, {_CORRUPT_RECORD_COL} string"
    return from_json(payload.cast("string"), schema, _STRICT_JSON_OPTIONS)


def is_single_json_object(payload: Column, parsed: Column) -> Column:
    """Check that the payload is valid UTF-8 and exactly one JSON object. Never returns null."""
    text = payload.cast("string")
    is_parsed = parsed.isNotNull() & parsed[_CORRUPT_RECORD_COL].isNull()
    is_single_value = text.rlike(_FLAT_ASCII_OBJECT) | (
        is_valid_utf8(text) & _is_single_json_value(text)
    )
    return coalesce(is_parsed & is_single_value, lit(False))


def send_id() -> Column:
    """Hash the topic, subject, send time and payload into a deduplication key shared only by a message's retries."""
    envelope = to_json(
        struct("topic", "subject_id", unix_micros("sent_at").alias("sent_at"))
    )
    return unhex(sha2(concat(envelope.cast("binary"), col("payload")), 256))


def _is_single_json_value(text: Column) -> Column:
    """Check that ``text`` is exactly one JSON value.

    ``from_json`` ignores trailing content, but only a single value parses when wrapped in both an array and an object.
    """
    array_length = json_array_length(concat(lit("["), text, lit("]")))
    object_keys = json_object_keys(concat(lit('{"message":'), text, lit("}")))
    return (array_length == 1) & object_keys.isNotNull()
