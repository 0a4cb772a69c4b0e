"""Normalize case and surrounding spaces in free-text fields such as diagnoses and lead names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lower, trim, when

UNKNOWN = "unknown"


def normalize_text(text: Column) -> Column:
    """Trim and lowercase the text, returning ``unknown`` if it is null or blank."""
    normalized = lower(trim(text))
    return when(normalized != "", normalized).otherwise(UNKNOWN)
