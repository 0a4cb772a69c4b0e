"""Operational monitoring of model quality, traffic, data drift and delivery delay.

Each monitor is an aggregation grouped by topic, hour or sample position. Map-side partial aggregation means
that even a hot key shuffles only one row per task.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    window,
)

from beatwatch.functions.arrays import double_array
from beatwatch.functions.outcomes import (
    OUTCOMES,
    is_positive,
    confusion_counts,
    metric_columns,
)
from beatwatch.functions.times import HOUR, millis_between, period_start, utc_day
from beatwatch.layout import LABEL
from beatwatch.models import Model
from beatwatch.operators.beats import explode_samples
from beatwatch.operators.messages import get_valid_beats
from beatwatch.streaming.jobs import StreamJob, create_upsert_job
from beatwatch.streaming.serving import REJECTED, SCORED, score_messages

ALL_TOPICS = "all"
LATE_AFTER_MS = 60_000

_STATE_PARTITIONS = 8
_QUANTILE_ACCURACY = 1000
# Exact up to 16,384 subjects per hour, with a standard error of 0.8% above that.
_SUBJECT_SKETCH_BITS = 14


def running_metrics(messages: DataFrame, model: Model, folder: str) -> StreamJob:
    """Maintain per-topic confusion counts and metrics in ``<folder>/metrics``, using the messages' labels.

    The job output also includes a total row across all topics.
    """
    per_topic = (
        score_messages(messages, model)
        .groupBy("topic")
        .agg(
            count("*").alias("n_messages"),
            count_if(col("status") == REJECTED).alias("n_rejected"),
            count_if((col("status") == SCORED) & col(LABEL).isNull()).alias(
                "n_unlabelled"
            ),
            *confusion_counts(),
        )
        .withColumns(metric_columns())
    )
    job = create_upsert_job(per_topic, folder, "metrics", ["topic"], _STATE_PARTITIONS)

    def read_with_total() -> DataFrame:
        metrics = job.output()
        count_columns = ["n_messages", "n_rejected", "n_unlabelled", *OUTCOMES]
        total = metrics.agg(
            lit(ALL_TOPICS).alias("topic"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        return metrics.unionByName(
            total.fillna(0, count_columns).withColumns(metric_columns())
        )

    return replace(job, output=read_with_total)


def sliding_positive_rate(
    messages: DataFrame,
    model: Model,
    folder: str,
    length: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamJob:
    """Maintain traffic, reject counts and the positive rate per topic and sliding window in ``<folder>/windows``."""
    windows = (
        score_messages(messages, model)
        .select("topic", "sent_at", "status", "score")
        .groupBy(
            "topic", window("sent_at", length, slide)["start"].alias("window_start")
        )
        .agg(
            count_if(col("status") == SCORED).alias("n_scored"),
            count_if(col("status") == REJECTED).alias("n_rejected"),
            count_if(is_positive(col("score"))).alias("n_positive"),
            avg(is_positive(col("score")).cast("double")).alias("positive_rate"),
            avg("score").alias("mean_score"),
        )
    )
    return create_upsert_job(
        windows, folder, "windows", ["topic", "window_start"], _STATE_PARTITIONS
    )


def range_drift(messages: DataFrame, model: Model, folder: str) -> StreamJob:
    """Maintain counts of samples outside the training range, per UTC day and position, in ``<folder>/drift``."""
    value = col("value")
    sample_index = col("sample_no") - 1
    beats = get_valid_beats(messages, model.scaling.length).select(
        utc_day(col("sent_at")).alias("sent_day"), "samples"
    )
    drift = (
        explode_samples(beats, "sent_day")
        .groupBy("sent_day", "sample_no")
        .agg(
            count("*").alias("n_beats"),
            count_if(value < double_array(model.scaling.minimum)[sample_index]).alias(
                "n_below"
            ),
            count_if(value > double_array(model.scaling.maximum)[sample_index]).alias(
                "n_above"
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
        )
    )
    return create_upsert_job(
        drift, folder, "drift", ["sent_day", "sample_no"], _STATE_PARTITIONS
    )


def active_subjects(messages: DataFrame, folder: str) -> StreamJob:
    """Maintain message counts and approximate distinct subject counts per UTC hour in ``<folder>/activity``."""
    subject_sketch = theta_sketch_agg("subject_id", _SUBJECT_SKETCH_BITS)
    activity = messages.groupBy(
        period_start(col("sent_at"), HOUR).alias("hour_start")
    ).agg(
        count("*").alias("n_messages"),
        count_if(col("subject_id").isNull()).alias("n_anonymous"),
        theta_sketch_estimate(subject_sketch).alias("n_subjects"),
    )
    return create_upsert_job(
        activity, folder, "activity", ["hour_start"], _STATE_PARTITIONS
    )


def delivery_delay(
    messages: DataFrame, folder: str, late_after_ms: int = LATE_AFTER_MS
) -> StreamJob:
    """Maintain send-to-arrival latency statistics per topic and UTC arrival hour in ``<folder>/delays``."""
    delay = col("delay_ms")
    quantiles = percentile_approx(delay, [0.5, 0.95], _QUANTILE_ACCURACY)
    delays = (
        messages.withColumn(
            "delay_ms", millis_between(col("sent_at"), col("arrived_at"))
        )
        .groupBy("topic", period_start(col("arrived_at"), HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_messages"),
            count_if(delay > late_after_ms).alias("n_late"),
            F.max(delay).alias("max_delay_ms"),
            quantiles[0].alias("p50_delay_ms"),
            quantiles[1].alias("p95_delay_ms"),
        )
    )
    return create_upsert_job(
        delays, folder, "delays", ["topic", "hour_start"], _STATE_PARTITIONS
    )
