"""Overwrite and append writers for directories that may already contain data."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from beatwatch.filesystem import StoragePath

# Filename prefixes of Spark's data files, markers and checksums.
_SPARK_FILE_PREFIXES = ("part-", "._", ".part-", ".spark-staging", "_")


def overwrite_writer(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    also_replaces: Sequence[str] = (),
) -> DataFrameWriter:
    """Return a writer that overwrites all previous output at ``path`` and writes ``_SUCCESS`` on completion.

    Raises ``FileExistsError`` if the directory contains unrelated files, so a mistyped path can't delete them.
    """
    require_replaceable(
        df.sparkSession, path, [*(f"{name}=" for name in partition_by), *also_replaces]
    )
    options = {
        "partitionOverwriteMode": "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return df.write.mode("overwrite").options(**options).partitionBy(*partition_by)


def require_replaceable(
    spark: SparkSession, path: str, allowed_prefixes: Sequence[str] = ()
) -> None:
    """Raise ``FileExistsError`` unless every entry in ``path`` is a Spark file or matches ``allowed_prefixes``."""
    for name in StoragePath(spark, path).names():
        if not name.startswith((*_SPARK_FILE_PREFIXES, *allowed_prefixes)):
            raise FileExistsError(
                f"{path} is not replaced, because {name} is no earlier output of this kind"
            )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker that ``overwrite_writer`` writes on completion."""
    return StoragePath(spark, f"{path}/_SUCCESS").exists()


def append_writer(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrameWriter:
    """Return a writer that appends files to a directory.

    By default all writes to a directory share one staging directory, so a commit would also publish files
    left by a crashed write. A random application attempt ID isolates this write.
    """
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", 1 + secrets.randbits(30)
    )
    return writer.mode("append").partitionBy(*partition_by)
