"""Heartbeat message topics, backed by Kafka or by a directory of Parquet files.

Both backends publish rows with ``topic`` and ``payload`` columns, plus optional ``subject_id`` and ``sent_at``.
Both return ``MESSAGE_COLUMNS`` on read, so every job runs on either backend.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
)

from beatwatch.filesystem import StoragePath
from beatwatch.layout import TOPICS
from beatwatch.operators.frames import union_all
from beatwatch.sources.writers import append_writer

PARTITION_KEY = ("topic", "partition_no")
MESSAGE_KEY = (*PARTITION_KEY, "msg_offset")
MESSAGE_COLUMNS = (*MESSAGE_KEY, "subject_id", "sent_at", "arrived_at", "payload")

# The topic column is last because Spark appends partition columns to the end of the schema.
_STORED_SCHEMA = (
    "partition_no bigint, msg_offset bigint, subject_id bigint, sent_at timestamp, arrived_at timestamp,"
    " payload binary, topic string"
)
_BATCH_BYTES_PER_CORE = 256 * 2**20
_ROWS_PER_TASK_ID_RANGE = 2**33


class TopicFolder:
    """A Parquet message log: a directory partitioned by topic, or any table or file with the same columns."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def publish(self, messages: DataFrame) -> None:
        """Publish unkeyed messages. Each task writes one partition with increasing offsets.

        Offsets continue from the highest stored offset, so concurrent publishers are not supported.
        """
        last_offset = (
            self.read().agg(F.max("msg_offset")).first()[0]
            if self._location().exists()
            else None
        )
        first_offset = 0 if last_offset is None else last_offset + 1
        metadata_columns = {
            "partition_no": spark_partition_id().cast("bigint"),
            "msg_offset": monotonically_increasing_id() % _ROWS_PER_TASK_ID_RANGE
            + first_offset,
            "arrived_at": current_timestamp(),
        }
        self.append(_with_sender_defaults(messages).withColumns(metadata_columns))

    def append(self, messages: DataFrame) -> None:
        """Append messages from another log, preserving their offsets and timestamps."""
        append_writer(messages.select(*MESSAGE_COLUMNS), ["topic"]).parquet(self.path)

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read the stored messages for the given topics, or for all topics by default."""
        return _filter_topics(
            self.spark.read.schema(_STORED_SCHEMA).parquet(self.path), topics
        )

    def subscribe(
        self,
        topics: Sequence[str] | None = None,
        *,
        files_per_batch: int | None = None,
        bounded: bool = True,
    ) -> DataFrame:
        """Read the log as a stream, oldest file first.

        Micro-batches are limited by ``files_per_batch`` if set, otherwise by size unless ``bounded`` is false.
        """
        reader = self.spark.readStream.schema(_STORED_SCHEMA)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        elif bounded:
            cores = self.spark.sparkContext.defaultParallelism
            reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
        return _filter_topics(reader.parquet(self._stream_path()), topics)

    def _location(self) -> StoragePath:
        return StoragePath(self.spark, self.path)

    def _stream_path(self) -> str:
        """Return the path to stream from, creating the directory if it is missing.

        The file source requires a directory or a glob, so a single file becomes a glob that matches only that file.
        """
        location = self._location()
        if location.is_file():
            return re.sub(r"([^/]+)$", r"{\1}", self.path)
        if not location.exists():
            location.make_folder()
        return self.path


class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's ``spark-sql-kafka-0-10`` package on the classpath."""

    def __init__(self, spark: SparkSession, bootstrap_servers: str):
        self.spark = spark
        self._connection = {"kafka.bootstrap.servers": bootstrap_servers}

    def publish(self, messages: DataFrame) -> None:
        """Publish unkeyed messages. The job fails unless the brokers acknowledge all of them."""
        to_kafka_records(messages).write.format("kafka").options(
            **self._connection
        ).option("kafka.acks", "all").save()

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read the messages currently retained by the brokers."""
        return from_kafka_records(
            self.spark.read.format("kafka")
            .options(**self.reader_options(topics))
            .load()
        )

    def subscribe(
        self,
        topics: Sequence[str] | None = None,
        *,
        start: str | datetime = "earliest",
        messages_per_batch: int | None = None,
    ) -> DataFrame:
        """Read the topics as a single stream. A new consumer starts at ``earliest``, ``latest`` or a timestamp."""
        options = self.reader_options(topics, start, messages_per_batch)
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def reader_options(
        self,
        topics: Sequence[str] | None = None,
        start: str | datetime = "earliest",
        messages_per_batch: int | None = None,
    ) -> dict[str, str]:
        """Build the Kafka source options. ``minPartitions`` lets Spark split a hot partition across tasks."""
        cores = self.spark.sparkContext.defaultParallelism
        options = {
            **self._connection,
            "subscribe": ",".join(topics or TOPICS),
            "minPartitions": str(cores),
        }
        options["includeHeaders"] = "true"
        if isinstance(start, datetime):
            options["startingTimestamp"] = str(int(start.timestamp() * 1000))
            options["startingOffsetsByTimestampStrategy"] = "latest"
        else:
            options["startingOffsets"] = start
        if messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(messages_per_batch)
        return options


Topics = TopicFolder | KafkaTopics


def route_to_topics(messages_by_topic: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, setting each one's ``topic`` column to its key in the mapping."""
    return union_all(
        [df.withColumn("topic", lit(topic)) for topic, df in messages_by_topic.items()]
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with ``subject_id`` and ``sent_at`` as headers.

    Records are not keyed by subject, because a high-volume subject would cause partition skew.
    """
    header_columns = {
        "subject_id": col("subject_id"),
        "sent_at": unix_micros("sent_at"),
    }
    headers = (
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_columns.items()
    )
    return _with_sender_defaults(messages).select(
        "topic", col("payload").alias("value"), array(*headers).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``MESSAGE_COLUMNS``.

    If headers are missing, ``subject_id`` falls back to the record key and ``sent_at`` to the record timestamp.
    """

    def get_header(name: str) -> Column:
        return try_element_at(
            F.filter("headers", lambda entry: entry["key"] == name), lit(-1)
        )["value"]

    def parse_bigint(value: Column) -> Column:
        return value.cast("string").try_cast("bigint")

    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        parse_bigint(coalesce(get_header("subject_id"), "key")).alias("subject_id"),
        coalesce(
            timestamp_micros(parse_bigint(get_header("sent_at"))), "timestamp"
        ).alias("sent_at"),
        col("timestamp").alias("arrived_at"),
        col("value").alias("payload"),
    )


def _with_sender_defaults(messages: DataFrame) -> DataFrame:
    """Default ``subject_id`` to null and ``sent_at`` to the current timestamp where they are not provided."""
    defaults = {"subject_id": lit(None).cast("bigint"), "sent_at": current_timestamp()}
    return messages.withColumns(
        {
            name: coalesce(name, default) if name in messages.columns else default
            for name, default in defaults.items()
        }
    )


def _filter_topics(messages: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    if topics:
        messages = messages.filter(col("topic").isin(*topics))
    return messages.select(*MESSAGE_COLUMNS)
