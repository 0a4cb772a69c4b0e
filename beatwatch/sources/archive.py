"""Access to the archive, a directory with one Parquet table, ``<name>.parquet``, per record type."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from beatwatch.filesystem import StoragePath
from beatwatch.layout import wide_schema
from beatwatch.models import Model
from beatwatch.operators.beats import filter_labelled, pack_samples, filter_trainable
from beatwatch.operators.messages import get_valid_beats
from beatwatch.sources.model_store import load_model, load_models
from beatwatch.sources.topics import TopicFolder

LIVE_LOGISTIC = "logistic_live"
PRIOR_LOGISTIC = "logistic_prior"
LIVE_FOREST = "forest_live"
LIVE_MLP = "mlp_live"

# Cutover time from the prior logistic regression model to the live one.
MODEL_CHANGED_AT = datetime(2025, 3, 4, tzinfo=UTC)

_LINES_SCHEMA = "file_name string, line_no bigint, cohort string, line_text string"

TABLE_SCHEMAS = {
    "beats": f"beat_id bigint, subject_id bigint, cohort string, {wide_schema()}",
    "training_lines": _LINES_SCHEMA,
    "replay_lines": _LINES_SCHEMA,
    "subjects": "subject_id bigint, diagnosis string, sex string, age int",
    "lead_signals": (
        "signal_id bigint, record_id bigint, subject_id bigint, lead_name string, recorded_at timestamp,"
        " samples array<double>"
    ),
    "beat_windows": "window_id bigint, record_id bigint, start_sample int, n_samples int",
}
MODEL_TABLES = ("logistic_models", "forest_models", "mlp_models")
LOG_TABLE = "topic_messages"

# Tables below this size may consist of a single row group.
SMALL_TABLE_BYTES = 128 * 2**20

_MIN_BYTES_PER_TASK = 128 * 2**10


class Archive:
    """Typed access to the archive's tables, its message log and its saved models."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self.path(table_name)
        )

    def lines(self, table_name: str) -> DataFrame:
        """Read a table of CSV lines, repartitioning if needed for parallel parsing."""
        return self.on_all_cores(table_name, self.table(table_name))

    def messages(self) -> DataFrame:
        """Read the message log as a batch DataFrame, repartitioning if needed for parallel decoding."""
        return self.on_all_cores(LOG_TABLE, self.log.read())

    def message_stream(self) -> DataFrame:
        """Read the message log as a streaming DataFrame, repartitioning if needed for parallel decoding."""
        return self.on_all_cores(LOG_TABLE, self.log.subscribe())

    def on_all_cores(self, table_name: str, df: DataFrame) -> DataFrame:
        """Repartition a small table to parallelize expensive text processing.

        Spark sizes tasks by compressed bytes and can't split a row group. Large tables keep their partitioning.
        """
        n_bytes = StoragePath(self.spark, self.path(table_name)).n_bytes(
            enough=SMALL_TABLE_BYTES
        )
        n_partitions = min(
            self.spark.sparkContext.defaultParallelism, n_bytes // _MIN_BYTES_PER_TASK
        )
        return (
            df.repartition(n_partitions)
            if n_partitions > 1 and n_bytes < SMALL_TABLE_BYTES
            else df
        )

    def beats(self) -> DataFrame:
        """Return all stored beats with their samples packed into an array column."""
        return pack_samples(self.table("beats"))

    def usable_beats(self) -> DataFrame:
        """Return the stored beats with finite samples and a label of 0 or 1."""
        return filter_trainable(self.beats())

    def labelled_messages(self) -> DataFrame:
        """Decode the log and return its valid, labelled messages. Retries are not deduplicated."""
        return filter_labelled(get_valid_beats(self.messages()))

    @property
    def log(self) -> TopicFolder:
        """The message log for all topics, supporting batch and streaming reads."""
        return TopicFolder(self.spark, self.path(LOG_TABLE))

    def logistic(self, name: str = LIVE_LOGISTIC) -> Model:
        return load_model(self.spark, self.path("logistic_models"), name)

    def forest(self, name: str = LIVE_FOREST) -> Model:
        return load_model(self.spark, self.path("forest_models"), name)

    def mlp(self, name: str = LIVE_MLP) -> Model:
        return load_model(self.spark, self.path("mlp_models"), name)

    def models(self) -> list[Model]:
        """Load all saved models of every type, sorted by name."""
        return load_models(self.spark, *map(self.path, MODEL_TABLES))
