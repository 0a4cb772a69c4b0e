"""Replay an archived message log to a consumer one slice at a time.

Slice boundaries are computed from the log's keys and timestamps, so they depend only on the log and one parameter.
Each slice is a predicate that is pushed down to the scan. Payloads are never sorted or shuffled, and only one key
per slice is collected to the driver.
"""

from __future__ import annotations

import time
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros

from beatwatch.functions.times import period_index
from beatwatch.operators.ordered import with_running_totals
from beatwatch.sources.topics import MESSAGE_KEY, PARTITION_KEY, TopicFolder
from beatwatch.streaming.jobs import StreamJob

_OFFSET_ORDER = ("msg_offset", *PARTITION_KEY)


class Slice(NamedTuple):
    """A filter condition on the log. For time-based slices, ``due_at`` is the end of the arrival period."""

    condition: Column
    due_at: datetime | None = None


def slice_by_offset(log: DataFrame, n_messages: int) -> Iterator[Slice]:
    """Yield slices of ``n_messages`` in offset order, preserving per-partition order. The last may be smaller."""
    if n_messages < 1:
        raise ValueError("a batch must be allowed at least one message")
    sort_key = struct(*_OFFSET_ORDER)
    offset = col("msg_offset")
    numbered = with_running_totals(
        log.select(*_OFFSET_ORDER, lit(1).alias("n")), [], sort_key, ["n"]
    )
    is_boundary = (col("running_n") % n_messages == 0) | (
        col("running_n") == col("total_n")
    )
    after_previous_slice = lit(True)
    for boundary in sorted(
        numbered.filter(is_boundary).select(*_OFFSET_ORDER).collect()
    ):
        end_key = struct(*(lit(boundary[name]).alias(name) for name in _OFFSET_ORDER))
        yield Slice(
            after_previous_slice
            & (offset <= boundary.msg_offset)
            & (sort_key <= end_key)
        )
        after_previous_slice = (offset >= boundary.msg_offset) & (sort_key > end_key)


def slice_by_arrival(log: DataFrame, period_seconds: int) -> Iterator[Slice]:
    """Yield one slice for each epoch-aligned period in which at least one message arrived."""
    arrived_at = col("arrived_at")
    periods = log.select(
        period_index(arrived_at, period_seconds).alias("period_no")
    ).distinct()
    for (period_no,) in sorted(periods.collect()):
        start, end = (
            datetime.fromtimestamp(bound * period_seconds, UTC)
            for bound in (period_no, period_no + 1)
        )
        yield Slice((arrived_at >= start) & (arrived_at < end), end)


def is_in_first_half(log: DataFrame) -> Column:
    """Return a predicate for messages that arrived in the first half of the log's time range.

    Both halves are non-empty if the log has at least two messages.
    """
    arrival = unix_micros("arrived_at")
    first_arrival, last_message = log.agg(
        F.min(arrival), F.max(struct(arrival.alias("arrival"), *MESSAGE_KEY))
    ).first()
    if last_message is None:
        return lit(False)
    is_last = struct(*MESSAGE_KEY) == struct(
        *(lit(last_message[name]).alias(name) for name in MESSAGE_KEY)
    )
    return (arrival <= (first_arrival + last_message.arrival) // 2) & ~is_last


class Replay:
    """Replays a log into the topics in ``folder``. Each slice becomes one micro-batch of ``stream``."""

    def __init__(self, log: DataFrame, folder: str):
        self._log = log
        self._topics = TopicFolder(log.sparkSession, folder)
        self._due_at: datetime | None = None
        self._delivered = -float("inf")

    def stream(self) -> DataFrame:
        return self._topics.subscribe(bounded=False)

    def clock(self) -> datetime:
        """Return the simulated time: the current slice's ``due_at`` plus the real time elapsed since its delivery.

        Requires slices from ``slice_by_arrival``.
        """
        return self._due_at + timedelta(seconds=time.monotonic() - self._delivered)

    def deliver(
        self, job: StreamJob, log_slice: Slice, interval_seconds: float = 0
    ) -> None:
        """Append a slice to ``stream`` and run ``job`` on it, at least ``interval_seconds`` after the last delivery."""
        self._topics.append(self._log.filter(log_slice.condition))
        time.sleep(max(0.0, self._delivered + interval_seconds - time.monotonic()))
        self._due_at, self._delivered = log_slice.due_at, time.monotonic()
        job.process_waiting()

    def run(
        self, job: StreamJob, slices: Iterable[Slice], interval_seconds: float = 0
    ) -> DataFrame:
        """Deliver all slices and return the job's output."""
        for log_slice in slices:
            self.deliver(job, log_slice, interval_seconds)
        return job.output()
