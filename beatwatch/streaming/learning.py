"""Train a logistic regression model online from the labelled messages that it scores.

Sequential updates can't be distributed across a cluster, so each batch is hash-partitioned into *shards* of bounded
size. Each shard trains on its messages in arrival order, and the shard models are averaged at the end of the batch
(iterative parameter mixing). Scores are deterministic for a given sequence of batches.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, pmod, posexplode, xxhash64
from pyspark.sql.types import StructType

from beatwatch.functions.outcomes import predicted_class
from beatwatch.layout import LABEL
from beatwatch.models import LogisticModel
from beatwatch.models.online import UpdateSchedule, score_and_learn
from beatwatch.operators.frames import cached
from beatwatch.operators.messages import get_valid_beats
from beatwatch.sources.model_store import load_model, save_model
from beatwatch.sources.tables import read_batches, write_batch
from beatwatch.sources.topics import MESSAGE_KEY
from beatwatch.streaming.jobs import StreamJob, create_foreach_batch_job

MESSAGES_PER_SHARD = 20_000

_MESSAGE_SCHEMA = "topic string, partition_no bigint, msg_offset bigint, label bigint"
_SHARD_SCHEMA = (
    f"{_MESSAGE_SCHEMA}, initial_score double, score double, weights array<double>"
)
_PREDICTIONS_SCHEMA = (
    f"{_MESSAGE_SCHEMA}, prediction double, score double, initial_score double"
)


def learn_online(
    messages: DataFrame,
    initial_model: LogisticModel,
    folder: str,
    schedule: UpdateSchedule = UpdateSchedule(),
    messages_per_shard: int = MESSAGES_PER_SHARD,
) -> StreamJob:
    """Score each valid message with the current model before training on its label.

    ``<folder>/predictions`` gets one row per valid message, including a baseline ``initial_score`` from the initial
    model. After each batch, the updated model is saved to ``model_path`` for serving. Each batch starts from the
    previous batch's saved model, so retrying it after a failure never applies an update twice.
    """
    spark = messages.sparkSession
    path = f"{folder}/predictions"
    schema = StructType.fromDDL(_PREDICTIONS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        model = (
            load_model(spark, model_path(folder, batch_id - 1))
            if batch_id
            else initial_model
        )
        n_shards = max(1, math.ceil(batch.count() / messages_per_shard))
        beats = get_valid_beats(batch, initial_model.scaling.length).withColumn(
            "initial_score", initial_model.score()
        )
        with cached(_train_shards(beats, model, schedule, n_shards)) as scored:
            predictions = scored.withColumn("prediction", predicted_class(col("score")))
            write_batch(predictions.select(*schema.names), path, batch_id)
            save_model(
                spark,
                _average_shard_models(model, scored),
                model_path(folder, batch_id),
            )

    return create_foreach_batch_job(
        messages, folder, process_batch, lambda: read_batches(spark, path, schema)
    )


def model_path(folder: str, batch_id: int) -> str:
    """Return the path where ``learn_online`` saves the model after training on the given batch."""
    return f"{folder}/models/after-batch-{batch_id}"


def _train_shards(
    beats: DataFrame, model: LogisticModel, schedule: UpdateSchedule, n_shards: int
) -> DataFrame:
    """Train each shard and return a ``score`` per beat. One row per shard also holds its final ``weights``."""
    weights = np.append(model.intercept, model.coefficients)
    sort_keys = [(name, "ascending") for name in ("arrived_at", *MESSAGE_KEY)]
    passthrough_columns = [*MESSAGE_KEY, LABEL, "initial_score"]

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(sort_keys)
        features = (
            shard["scaled"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(shard), -1)
        )
        scores, final_weights = score_and_learn(
            weights, features, shard[LABEL].to_numpy(), schedule
        )
        weights_column = pa.array(
            [final_weights, *[None] * (len(shard) - 1)], pa.list_(pa.float64())
        )
        return (
            shard.select(passthrough_columns)
            .append_column("score", pa.array(scores))
            .append_column("weights", weights_column)
        )

    shard_id = pmod(xxhash64(*MESSAGE_KEY), lit(n_shards))
    sharded = beats.select(
        *passthrough_columns,
        "arrived_at",
        model.scaling.apply().alias("scaled"),
        shard_id.alias("lane_no"),
    )
    return sharded.groupBy("lane_no").applyInArrow(train_shard, _SHARD_SCHEMA)


def _average_shard_models(model: LogisticModel, scored: DataFrame) -> LogisticModel:
    """Average the shard models' weights. Decimal arithmetic makes the result independent of summation order."""
    weight = col("col").cast("decimal(28, 18)")
    means = (
        scored.select(posexplode("weights"))
        .groupBy("pos")
        .agg(avg(weight).cast("double"))
        .collect()
    )
    if not means:
        return model
    intercept, *coefficients = (mean for _, mean in sorted(means))
    return replace(model, coefficients=np.array(coefficients), intercept=intercept)
