"""Streaming query execution and sinks.

Each job checkpoints to ``<folder>/checkpoint``, next to its output tables. Rerunning it with the same folder resumes
from the checkpoint. Storing them together keeps them in sync, since neither is reused without the other.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from beatwatch.session import (
    COALESCE_CACHED_PARTITIONS_KEY,
    LARGE_STATE_SETTINGS,
    changed_settings,
)
from beatwatch.sources.tables import KeyedTable, read_table

BATCH_INTERVAL_SECONDS = 2.0

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream and its sink. ``output`` reads the current contents of the sink.

    ``settings`` override the session configuration for this query only.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    output: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def with_large_state(self) -> StreamJob:
        """Return a copy that uses the RocksDB state store with changelog checkpointing instead of on-heap state."""
        return replace(self, settings={**self.settings, **LARGE_STATE_SETTINGS})

    def start(self, interval_seconds: float = BATCH_INTERVAL_SECONDS) -> StreamingQuery:
        """Run in the background until stopped, triggering at most one micro-batch per interval."""
        return self._start(
            processingTime=f"{int(interval_seconds * 1000)} milliseconds"
        )

    def process_waiting(self) -> None:
        """Process all available data with an ``availableNow`` trigger, then stop. Failures are raised immediately."""
        _await_and_stop(self._start(availableNow=True), StreamingQuery.awaitTermination)

    def catch_up(self) -> DataFrame:
        """Process all available data and return the output."""
        self.process_waiting()
        return self.output()

    def drain(self, interval_seconds: float = BATCH_INTERVAL_SECONDS) -> DataFrame:
        """Like ``catch_up``, but trigger at most one micro-batch per interval."""
        _await_and_stop(
            self.start(interval_seconds), StreamingQuery.processAllAvailable
        )
        return self.output()

    def _start(self, **trigger: object) -> StreamingQuery:
        with _START_LOCK, changed_settings(self.spark, self.settings):
            return (
                self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )


def create_append_job(
    stream: DataFrame, folder: str, table: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Create a job that appends each row exactly once to the Parquet table ``<folder>/<table>``."""
    spark = stream.sparkSession
    path = f"{folder}/{table}"
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return StreamJob(
        spark, writer, folder, lambda: read_table(spark, path, stream.schema)
    )


def create_upsert_job(
    aggregated: DataFrame,
    folder: str,
    table: str,
    key_columns: Sequence[str],
    max_state_partitions: int | None = None,
) -> StreamJob:
    """Create a job that upserts a streaming aggregation into ``<folder>/<table>``, one row per group.

    Aggregation state is rolled back when a batch fails, so a retried batch writes the same rows.
    Every state partition writes files in every batch, even when empty. Low-cardinality aggregations should set
    ``max_state_partitions`` rather than inherit a partition count tuned for large shuffles.
    """
    spark = aggregated.sparkSession
    target_table = KeyedTable(
        spark, f"{folder}/{table}", aggregated.schema, key_columns
    )
    writer = aggregated.writeStream.foreachBatch(
        lambda batch, batch_id: target_table.merge(batch_id, batch)
    )
    exceeds_limit = (
        max_state_partitions
        and int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)) > max_state_partitions
    )
    settings = (
        {_SHUFFLE_PARTITIONS_KEY: str(max_state_partitions)} if exceeds_limit else {}
    )
    return StreamJob(
        spark, writer.outputMode("update"), folder, target_table.read, settings
    )


def create_foreach_batch_job(
    stream: DataFrame,
    folder: str,
    handler: Callable[[DataFrame, int], None],
    read_output: Callable[[], DataFrame],
) -> StreamJob:
    """Create a job that calls ``handler`` with each micro-batch and its ID.

    The handler must be idempotent, because the last batch may be retried.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch uses the query's cloned session, so this does not affect the caller's configuration.
        batch.sparkSession.conf.set(COALESCE_CACHED_PARTITIONS_KEY, True)
        handler(batch, batch_id)

    return StreamJob(
        stream.sparkSession,
        stream.writeStream.foreachBatch(process_batch),
        folder,
        read_output,
    )


def _await_and_stop(
    query: StreamingQuery, wait: Callable[[StreamingQuery], object]
) -> None:
    try:
        wait(query)
    finally:
        query.stop()
