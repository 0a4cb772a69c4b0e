"""Detect myocardial infarction in ECG heartbeats with Spark, in batch and on streams."""

__version__ = "0.1.0"
