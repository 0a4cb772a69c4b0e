"""Deterministic pseudorandom values derived from a seeded hash of the row key.

Unlike ``rand`` and ``randomSplit``, results are stable across repartitioning, task retries and added rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

_FRACTION_BITS = 53


def random_bits(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Hash the key to 64 pseudorandom bits. Different salts give independent values for the same seed."""
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def uniform(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a uniformly distributed value in [0, 1) for each key."""
    bits = shiftrightunsigned(random_bits(salt, seed, *key_cols), 64 - _FRACTION_BITS)
    return bits / float(2**_FRACTION_BITS)


def uniform_per_subject(salt: str, seed: int) -> Column:
    """Return a uniform value keyed by ``subject_id``, falling back to ``beat_id`` when the subject is null."""
    return when(
        col("subject_id").isNotNull(), uniform(f"{salt}:subject", seed, "subject_id")
    ).otherwise(uniform(f"{salt}:beat", seed, "beat_id"))
