"""Deduplicate retried messages in a stream."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_sends(sends: DataFrame) -> DataFrame:
    """Deduplicate by ``send_id``, across restarts and regardless of how late the duplicates arrive.

    Seen IDs are stored as keyed state, so a batch costs one lookup per send regardless of history size. The state
    never expires, so configure the job using ``with_large_state``.
    """

    # Spark does no map-side deduplication on streams, so a retry storm would otherwise be shuffled to a single task.
    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["send_id"].dictionary_encode().indices, return_index=True
            )
            yield batch.take(first_indices)

    return sends.mapInArrow(deduplicate_within_batches, sends.schema).dropDuplicates(
        ["send_id"]
    )
