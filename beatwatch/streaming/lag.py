"""Serve a model while recording consumer lag."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.types import StructType

from beatwatch.functions.times import millis_between
from beatwatch.models import Model
from beatwatch.operators.frames import get_time_span
from beatwatch.operators.joins import broadcast_if_small
from beatwatch.sources.tables import KeyedTable, read_batch, read_batches, write_batch
from beatwatch.sources.topics import PARTITION_KEY
from beatwatch.streaming.jobs import StreamJob, create_foreach_batch_job
from beatwatch.streaming.serving import score_messages

_OFFSETS_SCHEMA = "topic string, partition_no bigint, last_offset bigint"
_LAG_SCHEMA = (
    "topic string, scored_at timestamp, n_handled bigint, mean_wait_ms double, max_wait_ms bigint,"
    " n_behind bigint, behind_ms bigint"
)


def _utc_now() -> datetime:
    return datetime.now(UTC)


def serve_with_lag(
    messages: DataFrame,
    read_log: Callable[[], DataFrame],
    model: Model,
    folder: str,
    clock: Callable[[], datetime] = _utc_now,
) -> StreamJob:
    """Append results to ``<folder>/results``. The job output, ``<folder>/lag``, has a row per batch and active topic.

    Wait time runs from a message's arrival to ``scored_at``, when its result is written. ``n_behind`` is the backlog
    of unscored messages at that time, and ``behind_ms`` is the age of the oldest one.
    ``read_log`` returns the topics' current contents. Only keys and timestamps are read from it, starting at the
    batch's earliest arrival time.
    """
    spark = messages.sparkSession
    results = score_messages(messages, model)
    offsets_table = KeyedTable(
        spark, f"{folder}/positions", StructType.fromDDL(_OFFSETS_SCHEMA), PARTITION_KEY
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{folder}/results", batch_id)
        scored_at = clock()
        processed = read_batch(spark, f"{folder}/results", results.schema, batch_id)
        if not (arrival_span := get_time_span(processed, "arrived_at", "arrived_at")):
            return
        offsets_table.merge(
            batch_id,
            processed.groupBy(*PARTITION_KEY).agg(
                F.max("msg_offset").alias("last_offset")
            ),
        )

        wait_ms = millis_between(col("arrived_at"), lit(scored_at))
        wait_stats = processed.groupBy("topic").agg(
            count("*").alias("n_handled"),
            avg(wait_ms).alias("mean_wait_ms"),
            F.max(wait_ms).alias("max_wait_ms"),
        )
        backlog = (
            read_log()
            .filter(col("arrived_at").between(arrival_span.start, scored_at))
            .join(broadcast_if_small(offsets_table.read()), list(PARTITION_KEY), "left")
            .filter("last_offset IS NULL OR msg_offset > last_offset")
            .groupBy("topic")
            .agg(count("*").alias("n_behind"), F.max(wait_ms).alias("behind_ms"))
        )
        report = wait_stats.join(backlog, "topic", "full").fillna(
            0, ["n_handled", "n_behind", "behind_ms"]
        )
        write_batch(
            report.withColumn("scored_at", lit(scored_at)), f"{folder}/lag", batch_id
        )

    schema = StructType.fromDDL(_LAG_SCHEMA)
    return create_foreach_batch_job(
        results,
        folder,
        process_batch,
        lambda: read_batches(spark, f"{folder}/lag", schema),
    )
