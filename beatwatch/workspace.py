"""Persist intermediate results to shared storage so they survive executor loss.

All data is stored under the folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from beatwatch.filesystem import StoragePath

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. If it is unset, only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    configured_path = spark.conf.get(SHARED_FOLDER_KEY, None) or sc.getCheckpointDir()
    if configured_path:
        return configured_path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="beatwatch-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_path: str | None, purpose: str
) -> str:
    """Return ``output_path`` if given; otherwise generate and log a unique path under the shared folder."""
    if output_path:
        return output_path
    path = _unique_path(spark, purpose)
    logger.info(
        "no folder was given for the %s output, so it goes to %s", purpose, path
    )
    return path


def resolve_empty_output_folder(
    spark: SparkSession, output_path: str | None, purpose: str
) -> str:
    """Like ``output_folder``, for a job that delivers its own input and so can't go on from an earlier run."""
    if output_path and StoragePath(spark, output_path).names():
        raise FileExistsError(
            f"{output_path} is not empty, and this job would deliver its input there a second time"
        )
    return resolve_output_folder(spark, output_path, purpose)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder that is deleted when the application exits."""
    path = _unique_path(spark, purpose)
    folder = StoragePath(spark, path)
    folder.make_folder()
    folder.delete_on_exit()
    return path


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, preserving its partitioning. Best for data that is reread in full."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Best when later reads can prune columns or push down filters."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _unique_path(spark: SparkSession, purpose: str) -> str:
    return f"{get_shared_folder(spark)}/beatwatch/{purpose}-{uuid.uuid4().hex}"
