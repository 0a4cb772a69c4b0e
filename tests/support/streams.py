"""Helpers for supplying test input to streaming jobs and simulating crashes."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from beatwatch.sources.topics import TopicFolder
from tests.support.archives import to_table


class FileTopic:
    """A file-backed topic where each ``deliver`` call produces one micro-batch."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.topics = TopicFolder(spark, str(folder))
        self._n_deliveries = 0

    def deliver(self, messages: Sequence[dict | tuple]) -> None:
        rows = [
            tuple(row.values()) if isinstance(row, dict) else row for row in messages
        ]
        self._n_deliveries += 1
        staging_path = self.folder / ".in-transit"
        pq.write_table(to_table("topic_messages", rows), staging_path)
        os.utime(staging_path, (self._n_deliveries, self._n_deliveries))
        staging_path.rename(self.folder / f"delivery-{self._n_deliveries}.parquet")

    def stream(self) -> DataFrame:
        return self.topics.subscribe(files_per_batch=1)


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        path.unlink(missing_ok=True)
