"""Tests that jobs return the same rows when lost shuffle output is recomputed."""

import pytest

from beatwatch.llm import jobs


@pytest.mark.parametrize(
    "job", [jobs.packed_pieces, jobs.shard_manifest, jobs.nearest_embeddings]
)
def test_lost_shuffle_output_is_recomputed_deterministically(
    spark, sample_archive, job
):
    result = job(spark, sample_archive)
    before = sorted(result.collect())
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert before and sorted(result.collect()) == before
