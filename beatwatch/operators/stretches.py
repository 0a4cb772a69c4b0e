"""Sessionize each subject's messages into monitoring sessions and warning episodes (gaps and islands).

The data is skewed: one subject may send a third of all messages, so a subject's full history is never sorted.
Messages are first pre-aggregated in parallel by subject and short time bucket, and only those partial aggregates
are merged. Their number is bounded by the time range rather than the message volume.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, sequence, when

from beatwatch.functions.outcomes import is_positive
from beatwatch.functions.times import (
    HOUR,
    MINUTE,
    period_index,
    period_start,
    add_seconds,
)

MAX_GAP_SECONDS = MINUTE
MIN_EPISODE_BEATS = 5

INTERVAL_KEY = ("subject_id", "started_at", "ended_at")
SESSION_SCHEMA = (
    "subject_id bigint, started_at timestamp, ended_at timestamp,"
    " n_messages bigint, n_scored bigint, n_positive bigint, max_score double"
)
EPISODE_SCHEMA = "subject_id bigint, started_at timestamp, ended_at timestamp, n_beats bigint, mean_score double"

_SESSION_AGGREGATES = {
    "n_messages": F.sum,
    "n_scored": F.sum,
    "n_positive": F.sum,
    "max_score": F.max,
}
_RUN_AGGREGATES = {
    "interrupts": F.max,
    "first_positive_at": F.min,
    "n_beats": F.sum,
    "score_sum": F.sum,
}
_BLOCK_SECONDS = 10 * MINUTE


def build_partial_sessions(
    scored: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each subject's messages into periods of ``max_gap_seconds``, too short to span two sessions.

    ``scored`` has ``subject_id``, ``sent_at`` and a ``score`` that is null for an invalid message.
    """
    return (
        scored.groupBy(
            "subject_id", period_start(col("sent_at"), max_gap_seconds).alias("period")
        )
        .agg(
            F.min("sent_at").alias("started_at"),
            F.max("sent_at").alias("ended_at"),
            count("*").alias("n_messages"),
            count("score").alias("n_scored"),
            count_if(is_positive(col("score"))).alias("n_positive"),
            F.max("score").alias("max_score"),
        )
        .drop("period")
    )


def merge_sessions(
    sessions: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Merge each subject's partial or existing sessions that overlap or are at most ``max_gap_seconds`` apart."""
    return _merge_intervals(
        sessions, ["subject_id"], max_gap_seconds, _SESSION_AGGREGATES
    ).drop("stretch_no")


def find_episodes(
    scored: DataFrame,
    min_beats: int = MIN_EPISODE_BEATS,
    max_gap_seconds: int = MAX_GAP_SECONDS,
) -> DataFrame:
    """Find maximal runs of at least ``min_beats`` consecutive positive beats, at most ``max_gap_seconds`` apart.

    Beats with the same timestamp are ordered by score. If one of them is negative, it ends the preceding run,
    and the positive ones start the next.
    """
    positive = is_positive(col("score"))
    timestamp_stats = (
        scored.groupBy("subject_id", col("sent_at").alias("started_at"))
        .agg(
            F.max(~positive).alias("interrupts"),
            F.min(when(positive, col("sent_at"))).alias("first_positive_at"),
            count_if(positive).alias("n_beats"),
            F.sum(when(positive, col("score"))).alias("score_sum"),
        )
        .withColumns(
            {
                "ended_at": col("started_at"),
                "block": period_start(col("started_at"), _BLOCK_SECONDS),
            }
        )
    )

    # Only a block's first and last runs can cross its boundary. Null their block so the second pass can merge them.
    block_key = ["subject_id", "block"]
    last_run_no = F.max("stretch_no").over(Window.partitionBy(*block_key))
    has_min_beats = col("n_beats") >= min_beats
    runs = (
        _merge_intervals(
            timestamp_stats,
            block_key,
            max_gap_seconds,
            _RUN_AGGREGATES,
            col("interrupts"),
        )
        .withColumn(
            "at_edge", (col("stretch_no") == 1) | (col("stretch_no") == last_run_no)
        )
        .filter(col("at_edge") | has_min_beats)
        .withColumn("block", when(~col("at_edge"), col("block")))
    )
    return (
        _merge_intervals(
            runs, block_key, max_gap_seconds, _RUN_AGGREGATES, col("interrupts")
        )
        .filter(has_min_beats)
        .select(
            "subject_id",
            col("first_positive_at").alias("started_at"),
            "ended_at",
            "n_beats",
            (col("score_sum") / col("n_beats")).alias("mean_score"),
        )
    )


def expand_intervals(
    intervals: DataFrame, margin_seconds: int, max_gap_seconds: int = 0
) -> DataFrame:
    """Pad each subject's intervals by ``margin_seconds`` and merge those at most ``max_gap_seconds`` apart.

    A late-arriving message therefore affects only the range around its event time, not all the hours since.
    """
    padded = intervals.groupBy(
        "subject_id", period_start(col("started_at"), _BLOCK_SECONDS)
    ).agg(
        add_seconds(F.min("started_at"), -margin_seconds).alias("started_at"),
        add_seconds(F.max("ended_at"), margin_seconds).alias("ended_at"),
    )
    return _merge_intervals(padded, ["subject_id"], max_gap_seconds, {}).select(
        *INTERVAL_KEY
    )


def explode_periods(intervals: DataFrame, period_seconds: int) -> DataFrame:
    """Explode each interval into one row per ``period_no`` it overlaps, for use as the join key in a range join."""
    first_period, last_period = (
        period_index(col(name), period_seconds) for name in ("started_at", "ended_at")
    )
    return intervals.withColumn(
        "period_no", explode(sequence(first_period, last_period))
    )


def filter_overlapping(intervals: DataFrame, time_ranges: DataFrame) -> DataFrame:
    """Keep the intervals that overlap any of the same subject's ``time_ranges``. Expects distinct ``intervals``."""
    bounds = explode_periods(time_ranges, HOUR).withColumnsRenamed(
        {"started_at": "reach_start", "ended_at": "reach_end"}
    )
    joined = explode_periods(intervals, HOUR).join(bounds, ["subject_id", "period_no"])
    return (
        joined.filter("ended_at >= reach_start AND started_at <= reach_end")
        .select(intervals.columns)
        .distinct()
    )


def _merge_intervals(
    intervals: DataFrame,
    group_by: Sequence[str],
    max_gap_seconds: int,
    aggregates: Mapping[str, Callable[[str], Column]],
    force_break: Column | None = None,
) -> DataFrame:
    """Merge each interval into the preceding one, unless the gap is too long or ``force_break`` is true."""
    time_window = Window.partitionBy(*group_by).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        time_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = ~(
        col("started_at") <= add_seconds(prev_max_end, max_gap_seconds)
    ).eqNullSafe(True)
    return (
        intervals.withColumn(
            "starts_anew",
            is_new_interval if force_break is None else is_new_interval | force_break,
        )
        .withColumn("stretch_no", count_if("starts_anew").over(time_window))
        .groupBy(*group_by, "stretch_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(agg_func(name).alias(name) for name, agg_func in aggregates.items()),
        )
    )
