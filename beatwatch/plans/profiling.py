"""Data profiling jobs for beats, subjects and lead signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatwatch.operators import profiles, quantiles
from beatwatch.sources.archive import Archive


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count beats and subjects by cohort and label to show class balance and cohort/label mismatches."""
    return profiles.count_by_cohort(Archive(spark, data_dir).beats())


def diagnosis_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subjects and recordings per diagnosis."""
    archive = Archive(spark, data_dir)
    return profiles.count_by_diagnosis(
        archive.table("subjects"), archive.table("lead_signals")
    )


def lead_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure missing samples and dropouts per lead."""
    return profiles.profile_lead_quality(Archive(spark, data_dir).table("lead_signals"))


def class_mean_waveform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and padding count per class and sample position."""
    return profiles.compute_mean_waveform(Archive(spark, data_dir).usable_beats())


def class_quantile_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each class's median waveform and 90% quantile band."""
    return quantiles.compute_quantile_bands(Archive(spark, data_dir).usable_beats())
