"""Ordered per-group operations that avoid sorting an entire group in a single task.

Rows are partitioned into ranges of roughly equal size, so a large group spans many ranges. Each range is sorted
independently, and only one summary row per range and group is combined across ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, struct

from beatwatch.functions.arrays import count_at_most, double_array
from beatwatch.workspace import checkpoint

_RANGES_PER_PARTITION = 4
_TOP_ROWS_FAN_IN = 64


def with_range_no(
    df: DataFrame, group_cols: Sequence[str], order_by: Column
) -> DataFrame:
    """Range-partition the rows and add ``range_no``, which is non-decreasing along ``order_by`` within a group.

    Rows with equal ``group_cols`` and ``order_by`` values can't be split across ranges, so aggregate them first.
    """
    return df.repartitionByRange(*group_cols, order_by).withColumn(
        "range_no", spark_partition_id()
    )


def quantile_bucket(df: DataFrame, value_col: str) -> Column:
    """Return the index of the approximate quantile bucket that each row's ``value_col`` falls into.

    The boundaries are computed once from ``df`` and inlined as literals, so assigning buckets needs no shuffle.
    """
    n_buckets = _RANGES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bounds = df.approxQuantile(
        value_col, [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    return (
        count_at_most(double_array(bounds), len(bounds), col(value_col))
        if bounds
        else lit(0)
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running sum ``running_<name>`` and a group total ``total_<name>`` for each of ``value_cols``.

    Rows must be unique on ``group_cols`` and ``order_by``.
    """
    # Range boundaries are sampled, so checkpoint to ensure both uses below see the same ones.
    partitioned = checkpoint(
        with_range_no(df, group_cols, order_by).withColumn(
            "group_range", struct(*group_cols, "range_no")
        )
    )
    group_window = Window.partitionBy(
        *(col("group_range")[name] for name in group_cols)
    )
    cross_range_window = group_window.orderBy("group_range.range_no")
    range_summaries = (
        partitioned.groupBy("group_range")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            "group_range",
            *(
                (F.sum(name).over(cross_range_window) - col(name)).alias(
                    f"before_{name}"
                )
                for name in value_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in value_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy("group_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": col(f"before_{name}") + F.sum(name).over(running_window)
        for name in value_cols
    }
    return (
        partitioned.join(range_summaries, "group_range")
        .withColumns(running_totals)
        .select(*df.columns, *running_totals, *(f"total_{name}" for name in value_cols))
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based ``rank``. ``order_by`` must define a total ordering.

    Each task keeps only its local top ``n``. These are reduced again per bucket before the final per-group ranking.
    """

    def take_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(col("rank") <= n)

    bucketed = df.withColumn("bundle", spark_partition_id() % _TOP_ROWS_FAN_IN)
    return take_top_n(
        take_top_n(bucketed, *group_cols, "bundle").drop("rank", "bundle"), *group_cols
    )
