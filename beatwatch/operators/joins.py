"""Skew-tolerant joins to lookup tables that grow with the data. A single key may hold a third of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from beatwatch.operators.frames import unique_column_name
from beatwatch.workspace import checkpoint

MAX_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_VALUE = 16


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a lookup table, broadcasting it if small enough and using ``salted_join`` otherwise.

    Estimating the size takes an extra pass over ``lookup``, so checkpoint it first if it is expensive to compute.
    """
    broadcast_enabled = not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_enabled and estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, spread_by=spread_by, how=how)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether ``join_lookup`` would broadcast this lookup, avoiding a shuffle of the other side."""
    broadcast_enabled = not lookup.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return broadcast_enabled and estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup's estimated size is at most ``MAX_BROADCAST_BYTES``."""
    return (
        broadcast(lookup)
        if estimate_size_bytes(lookup) <= MAX_BROADCAST_BYTES
        else lookup
    )


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter a large table, unique on ``key``, to the keys present in a micro-batch.

    For small batches the keys are broadcast, so the table is scanned but not shuffled.
    """
    return table.join(
        broadcast_if_small(batch.select(key).distinct()), key, "left_semi"
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a shuffle join, salting hot keys with a hash of ``spread_by`` to distribute their rows across tasks.

    A key is hot if it has more rows than the average shuffle partition. There are therefore fewer hot keys
    than partitions, so they are safe to broadcast. Only the lookup rows for hot keys are replicated.
    """
    join_keys = list(on)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts = checkpoint(rows.groupBy(*join_keys).agg(count("*").alias("n_rows")))
    rows_per_partition = max(
        1.0, (key_counts.agg(F.sum("n_rows")).first()[0] or 0) / n_partitions
    )
    key_col, n_salts_col, salt_col = (
        unique_column_name(rows, name) for name in ("whole_key", "n_salts", "salt")
    )
    hot_keys = key_counts.filter(col("n_rows") > rows_per_partition).select(
        struct(*join_keys).alias(key_col),
        ceil(col("n_rows") / rows_per_partition).alias(n_salts_col),
    )

    def add_salt(df: DataFrame, salt_expr: Column) -> DataFrame:
        # Struct comparison treats null fields as equal, so skewed null keys are salted too.
        with_salt_counts = df.withColumn(key_col, struct(*join_keys)).join(
            broadcast(hot_keys), key_col, "left"
        )
        return with_salt_counts.withColumn(salt_col, salt_expr).drop(
            key_col, n_salts_col
        )

    n_salts = coalesce(n_salts_col, lit(1))
    salted_rows = add_salt(rows, pmod(xxhash64(spread_by), n_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(replicated_lookup, [*join_keys, salt_col], how).drop(
        salt_col
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size from the actual values, including nested ones, erring on the high side."""
    column_sizes = (
        _estimate_value_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    return (
        rows.agg(
            F.sum(sum(column_sizes, lit(_BYTES_PER_VALUE).cast("bigint")))
        ).first()[0]
        or 0
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, (StringType, BinaryType)):
        content_bytes = octet_length(value)
    elif isinstance(kind, (ArrayType, MapType)):
        content_bytes = octet_length(value.cast("string")) + _BYTES_PER_VALUE * size(
            value
        )
    elif isinstance(kind, StructType):
        content_bytes = sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            lit(0),
        )
    else:
        return lit(_BYTES_PER_VALUE)
    return coalesce(content_bytes, lit(0)) + _BYTES_PER_VALUE
