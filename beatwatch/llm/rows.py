"""Column and DataFrame helpers shared by the corpus operators. None of them runs Python on an executor."""

from __future__ import annotations

import json
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    parse_json,
    transform,
    translate,
    xxhash64,
)

from beatwatch.operators.frames import unique_column_name
from beatwatch.operators.joins import broadcast_if_small, join_lookup

ARROW_BATCH_BYTES = 4 * 2**20


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so that results don't depend on the locale or Unicode version."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate each reference."""
    return transform(array(value), lambda bound: func(bound))[0]


def json_literal(value: object, schema: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call and parsed once, during plan optimisation."""
    return parse_json(lit(json.dumps(value))).cast(schema)


def n_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, since both the JVM and the Python worker hold a batch off-heap.

    The setting is not restored, because Spark reads it only at execution time.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing any with the same names.

    The ``explode`` keeps downstream filters from evaluating the struct a second time.
    """
    field_names = df.select(struct).schema[0].dataType.names
    struct_col = unique_column_name(df, "new_fields")
    with_struct = df.select("*", explode(array(struct)).alias(struct_col))
    return (
        with_struct.drop(*field_names).select("*", f"{struct_col}.*").drop(struct_col)
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null key of id and text hash, to distinguish documents even when ids are duplicated or null."""
    return F.struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def join_results(
    df: DataFrame, key: Column, results: DataFrame, *, spread_by: str | None = None
) -> DataFrame:
    """Left-join materialised ``results`` on their unique ``key`` column, replacing columns with the same names.

    The results are broadcast if their measured size is small, which avoids shuffling the texts. For skewed keys,
    ``spread_by`` names a column that distinguishes rows with the same key, and is used to distribute them in a shuffle.
    """
    key_col = unique_column_name(df, "attach_key")
    result_cols = [column for column in results.columns if column != "key"]
    keyed = df.withColumn(key_col, key).drop(*result_cols)
    lookup = results.withColumnRenamed("key", key_col)
    if spread_by:
        return join_lookup(
            keyed, lookup, [key_col], spread_by=spread_by, how="left"
        ).drop(key_col)
    return keyed.join(broadcast_if_small(lookup), key_col, "left").drop(key_col)


def deduplicate_by_id(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Return one row per non-null ``id``, with its maximum ``value``.

    The ids are checked on their own first, so the values are shuffled only if there are duplicates.
    """
    records = df.select(
        col(id_col).cast("bigint").alias("id"), col(value_col).alias("value")
    )
    records = records.filter(col("id").isNotNull())
    if records.groupBy("id").count().filter(col("count") > 1).isEmpty():
        return records
    return records.groupBy("id").agg(F.max("value").alias("value"))
