"""Reproducible random splits of the beats. Only rows without a key need to be shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    floor,
    least,
    lit,
    row_number,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from beatwatch.functions.draws import random_bits, uniform, uniform_per_subject
from beatwatch.layout import LABEL, SEED
from beatwatch.operators.beats import filter_labelled
from beatwatch.workspace import checkpoint

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.75
REPLAY_FRACTION = Fraction(1, 5)

_BUCKET_BITS = 18
_DUPLICATES_PER_TASK = 100_000


def split_rows(
    df: DataFrame,
    key_columns: Sequence[str],
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column, ``train`` or ``test``, based only on a seeded hash of ``key_columns``."""
    return df.withColumn(
        "split", _assign_split(uniform("split", seed, *key_columns), train_share)
    )


def split_keyless(
    df: DataFrame,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
    copies_per_task: int = _DUPLICATES_PER_TASK,
) -> DataFrame:
    """Assign a ``split`` to each row independently, without a key. Row order and partitioning don't affect the result.

    Duplicate rows are indistinguishable, so they are counted and the n-th copy is assigned by hashing the row's
    content and n. The copies of a very frequent row are regenerated across many tasks to avoid skew.
    """
    n_copies = col("count")
    first_copy = col("first_copy")
    row_counts = df.select(struct("*").alias("row")).groupBy("row").count()
    rare_rows = row_counts.filter(n_copies <= copies_per_task).withColumn(
        "first_copy", lit(0).cast("bigint")
    )
    frequent_rows = (
        row_counts.filter(n_copies > copies_per_task)
        .withColumn(
            "first_copy", explode(sequence(lit(0), n_copies - 1, lit(copies_per_task)))
        )
        .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    # Spark can't hash maps, but grouping has sorted their entries, so hashing their JSON is deterministic.
    content = to_json("row") if "map<" in df.schema.simpleString() else col("row")
    copy_ids = sequence(first_copy, least(first_copy + copies_per_task, n_copies) - 1)
    copies = rare_rows.unionByName(frequent_rows).select(
        "row", xxhash64(content).alias("digest"), explode(copy_ids)
    )
    return copies.select(
        "row.*",
        _assign_split(
            uniform("keyless split", seed, "digest", "col"), train_share
        ).alias("split"),
    )


def split_subjects(
    beats: DataFrame, train_share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign the same ``split`` to all beats of a subject to prevent leakage between the train and test sets."""
    return beats.withColumn(
        "split", _assign_split(uniform_per_subject("split", seed), train_share)
    )


def assign_subject_folds(beats: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Assign the same 1-based ``fold`` to all beats of a subject."""
    return beats.withColumn(
        "fold", (floor(uniform_per_subject("fold", seed) * n_folds) + 1).cast("int")
    )


def assign_stratified_holdout(
    beats: DataFrame,
    key_columns: Sequence[str],
    share: Fraction = REPLAY_FRACTION,
    seed: int = SEED,
    bucket_bits: int = _BUCKET_BITS,
) -> DataFrame:
    """Return labelled beats with a ``portion``: ``replay`` for exactly ``share`` of each class, else ``training``.

    The holdout size is rounded down. ``key_columns`` must be unique and are hashed to a random sort key; the rows with
    the lowest sort keys go to replay. To find the cutoff without sorting a whole class, a histogram of the leading
    hash bits locates its bucket, and only that bucket, one of ``2**bucket_bits`` evenly sized ones, is ranked.
    """
    key_hash = random_bits("holdout", seed, *key_columns)
    bucketed = filter_labelled(beats).withColumns(
        {
            "ticket": struct(key_hash.alias("draw"), *key_columns),
            "bucket": shiftright(key_hash, 64 - bucket_bits),
        }
    )

    class_window = Window.partitionBy(LABEL)
    class_size = F.sum("count").over(class_window)
    holdout_size = call_function(
        "div", class_size * share.numerator, lit(share.denominator)
    )
    n_preceding = F.sum("count").over(class_window.orderBy("bucket")) - col("count")
    cutoff_buckets = (
        bucketed.groupBy(LABEL, "bucket")
        .count()
        .withColumn("still_due", holdout_size - n_preceding)
        .filter(col("still_due").between(1, col("count")))
    )

    # Both broadcast sides have at most one row for each of the two classes.
    cutoffs = checkpoint(
        bucketed.join(broadcast(cutoff_buckets), [LABEL, "bucket"])
        .withColumn("place", row_number().over(class_window.orderBy("ticket")))
        .filter("place = still_due")
        .select(LABEL, col("ticket").alias("last_ticket"))
    )
    portion = when(col("ticket") <= col("last_ticket"), "replay").otherwise("training")
    return bucketed.join(broadcast(cutoffs), LABEL, "left").select(
        *beats.columns, portion.alias("portion")
    )


def _assign_split(random_value: Column, train_share: float) -> Column:
    return when(random_value < train_share, TRAIN).otherwise(TEST)
