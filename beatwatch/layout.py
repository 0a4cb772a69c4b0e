"""Heartbeat schemas and constants for files, messages and DataFrames.

Files and messages use the *wide* layout: one column per sample, ``t1`` .. ``t187``, then ``label``.
Internally, beats use the *packed* layout: a ``samples`` array column plus ``label``. Packed rows keep query
plans small and stay below the column count at which Spark disables whole-stage code generation.
"""

from __future__ import annotations

BEAT_LENGTH = 187
RECORDING_HZ = 1000
BEAT_HZ = 125

LABEL = "label"
HEALTHY = 0
INFARCTION = 1
CLASSES = (HEALTHY, INFARCTION)

# Cohorts and their topics, ordered by class label.
COHORTS = ("normal", "abnormal")
TOPIC_PREFIX = "ecg_data_"
TOPICS = tuple(TOPIC_PREFIX + cohort for cohort in COHORTS)

# Topics for beats extracted directly from recordings, which have no cohort.
PATIENT_TOPIC = "ecg_patients"
ANONYMOUS_TOPIC = "ecg_anonymous"

DECISION_THRESHOLD = 0.5
WARNING_THRESHOLD = 0.9
SEED = 42


def sample_columns(length: int = BEAT_LENGTH) -> list[str]:
    """Return the sample column names in time order."""
    return [f"t{position}" for position in range(1, length + 1)]


def wide_columns(length: int = BEAT_LENGTH) -> list[str]:
    """Return the standard header: the sample columns followed by the label."""
    return [*sample_columns(length), LABEL]


def wide_schema(
    length: int = BEAT_LENGTH, sample_type: str = "double", label_type: str = "bigint"
) -> str:
    """Return the wide layout as a DDL schema string."""
    return ", ".join(
        [
            *(f"{name} {sample_type}" for name in sample_columns(length)),
            f"{LABEL} {label_type}",
        ]
    )
