"""Read and write CSV files of beats.

External files are read as raw lines with the schema ``(file_name, line_no, cohort, line_text)``, matching the
archive's line tables, so invalid records can be reported by file and line number. ``operators.lines`` parses them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lag,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    repeat,
    replace,
    translate,
    try_url_decode,
    url_encode,
)

from beatwatch.filesystem import StoragePath
from beatwatch.layout import BEAT_LENGTH, wide_columns, wide_schema
from beatwatch.operators.frames import union_all
from beatwatch.operators.joins import join_lookup
from beatwatch.sources.writers import append_writer, overwrite_writer
from beatwatch.workspace import materialize_to_parquet

LINE_COLUMNS = ("file_name", "line_no", "cohort", "line_text")

_BLOCK_KEY = ("file_name", "block_start")
_NAME_FOLDER = "original_name"


def read_lines(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read and union the lines from each cohort's CSV file, directory or glob pattern, keeping duplicates."""
    reader = spark.read.option("recursiveFileLookup", True)
    text_df = union_all(
        [
            _with_file_metadata(reader.text(path), lit(cohort))
            for cohort, path in paths.items()
        ]
    )
    # Line numbering takes two passes. Materialize the input so it is read once and both passes see the same order.
    staged_df = materialize_to_parquet(with_read_order(text_df))
    return assign_line_numbers(
        staged_df, materialize_to_parquet(compute_block_offsets(staged_df))
    )


def stream_text(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream unnumbered lines from files arriving at any depth under ``<landing_dir>/cohort=<name>/``."""
    StoragePath(spark, landing_dir).make_folder()
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(
        reader.text(landing_dir),
        extract_partition_value(col("_metadata.file_path"), "cohort"),
    )


def with_read_order(text_df: DataFrame) -> DataFrame:
    """Add ``read_no``, which increments by one per line within each file block."""
    return text_df.withColumn("read_no", monotonically_increasing_id())


def compute_block_offsets(df: DataFrame) -> DataFrame:
    """Compute the offset that converts ``read_no`` to a line number for each file block.

    Spark reads the blocks of a large file in parallel. Only the per-block aggregates are shuffled.
    """
    blocks_df = df.groupBy(*_BLOCK_KEY).agg(
        F.min("read_no").alias("first_read"), count("*").alias("n_lines")
    )
    running_total = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    return blocks_df.select(
        *_BLOCK_KEY,
        (running_total - col("n_lines") + 1 - col("first_read")).alias("offset"),
    )


def assign_line_numbers(df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Derive ``line_no`` from ``read_no`` and the offsets returned by ``compute_block_offsets``."""
    joined_df = join_lookup(df, offsets_df, _BLOCK_KEY, spread_by="read_no")
    return joined_df.withColumn("line_no", col("read_no") + col("offset")).select(
        *LINE_COLUMNS
    )


def write_beat_files(
    wide_df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    length: int = BEAT_LENGTH,
) -> None:
    """Write wide-format beats as partitioned CSV with the standard header, overwriting existing files."""
    overwrite_writer(
        wide_df.select(*partition_by, *wide_columns(length)), path, partition_by
    ).csv(path, header=True)


def read_beat_files(
    spark: SparkSession,
    path: str,
    partition_by: Sequence[str],
    length: int = BEAT_LENGTH,
) -> DataFrame:
    """Read the output of ``write_beat_files``, failing fast on records that don't match the schema."""
    schema = ", ".join(
        [wide_schema(length), *(f"{name} string" for name in partition_by)]
    )
    return spark.read.csv(path, schema=schema, header=True, mode="FAILFAST")


def restore_files(df: DataFrame, landing_dir: str) -> None:
    """Rebuild each archived file from its lines under ``<landing_dir>/cohort=<name>/original_name=<file name>/``.

    Missing lines are written as blanks to preserve line numbers. Each file must be written sequentially by a single
    task, but can be read back in parallel.
    """
    file_window = Window.partitionBy("file_name").orderBy("line_no")
    n_missing = col("line_no") - lag("line_no", default=0).over(file_window) - 1
    text = concat(repeat(lit("\n"), n_missing.cast("int")), "line_text")
    # Replace "%" with "~" so that neither Spark nor the file system double-escapes the name.
    name = translate(replace(url_encode("file_name"), lit("*"), lit("%2A")), "%", "~")
    partition_by = ["cohort", _NAME_FOLDER]
    sorted_df = df.withColumns({_NAME_FOLDER: name, "text": text}).sortWithinPartitions(
        *partition_by, "line_no"
    )
    append_writer(sorted_df.select(*partition_by, "text"), partition_by).text(
        landing_dir
    )


def original_name(path: Column) -> Column:
    """Return the original name of a file written by ``restore_files``, falling back to the path for other files."""
    return coalesce(
        try_url_decode(
            translate(extract_partition_value(path, _NAME_FOLDER), "~", "%")
        ),
        path,
    )


def extract_partition_value(path: Column, name: str) -> Column:
    """Extract the value of the innermost ``<name>=<value>`` partition in a path, or null if there is none."""
    return nullif(regexp_extract(path, f".*/{name}=([^/]*)/", 1), lit(""))


def _with_file_metadata(text_df: DataFrame, cohort: Column) -> DataFrame:
    return text_df.select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("block_start"),
        cohort.alias("cohort"),
        col("value").alias("line_text"),
    )
