"""Find benchmark passages in documents with a prefix-filtered set join. Everything runs as Spark SQL.

Each window of a benchmark item is a set of positional word shingles. A document span matches the window if enough of
these shingles appear at the same offsets; by default all must, which means a verbatim copy. Any matching span contains
one of the window's few rarest shingles, so only that prefix is joined to the documents. Each shingle match determines a
candidate span. Candidates that fall outside the document's bounds are dropped, and the rest are verified.

Windows are broadcast in blocks of bounded size, so frequent shingles are never shuffled. One pass over the corpus
counts a block's shingles; only documents that contain a prefix shingle are tokenized a second time.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    array_size,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    decode,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from beatwatch.llm.rows import join_results, row_key, with_struct_fields
from beatwatch.operators.frames import (
    prevent_filter_pushdown,
    union_all,
    unique_column_name,
)
from beatwatch.operators.joins import MAX_BROADCAST_BYTES, broadcast_if_small
from beatwatch.workspace import materialize_to_parquet

# Words are delimited by runs of non-alphanumeric ASCII characters.
WORD_SEPARATOR = (
    "["
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_BYTES_PER_VALUE = 16


@dataclass(frozen=True)
class OverlapConfig:
    """Settings for matching benchmark passages.

    Each item is split into sliding windows of ``window`` words; a shorter item is a single window. ``containment`` is
    the fraction of a window's shingles that a span of equal length must match; values below 1 allow word substitutions.
    ``block_bytes`` limits the size of each broadcast and doesn't affect the result.
    """

    window: int = 10
    shingle: int = 5
    containment: float = 1.0
    block_bytes: int = MAX_BROADCAST_BYTES

    def __post_init__(self) -> None:
        if self.window < 1 or self.shingle < 1 or not 0 < self.containment <= 1:
            raise ValueError(
                "window and shingle must be positive, and containment above 0 and at most 1"
            )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``hit_spans``, ``item_ids`` and ``contaminated`` to every row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A word is a hit if it falls within any window match.
    ``hit_spans`` holds the maximal runs of hits as zero-based, end-exclusive ranges, and ``item_ids`` lists the items
    with a matching window as sorted strings.

    Texts are searched in full. A null or empty text has no words, so such an item has no windows. Items with a null id
    produce hits but aren't listed. Duplicate items count once; items that share a window are all listed. Each document
    row is evaluated on its own text, even if its id is duplicated or null. An empty benchmark flags no documents.
    Existing columns with the same names as the output columns are overwritten, and all others are preserved.
    """
    result_col = unique_column_name(docs, "found")
    contamination = _find_contamination(docs, benchmark, overlap, id_col, text_col)
    with_word_counts = docs.withColumn(
        "n_words",
        coalesce(array_size(_split_words(col(text_col))) - 2, lit(0)).cast("bigint"),
    )
    joined = join_results(
        with_word_counts,
        row_key(id_col, text_col),
        contamination.withColumnRenamed("found", result_col),
    )
    spans = coalesce(col(result_col)["spans"], array())
    n_hit = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    output_fields = struct(
        n_hit.alias("n_hit"),
        spans.alias("hit_spans"),
        coalesce(col(result_col)["item_ids"], array()).alias("item_ids"),
        col(result_col).isNotNull().alias("contaminated"),
    )
    return with_struct_fields(joined, output_fields).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``mark_contamination`` would flag, preserving the input schema."""
    flag_col = unique_column_name(docs, "leaks")
    contaminated_keys = _find_contamination(
        docs, benchmark, overlap, id_col, text_col
    ).select("key", lit(True).alias(flag_col))
    return (
        join_results(docs, row_key(id_col, text_col), contaminated_keys)
        .filter(col(flag_col).isNull())
        .drop(flag_col)
    )


def _split_words(text: Column) -> Column:
    """Split text into an array of words, padded with an empty string at each end."""
    return split(concat(lit(" "), text, lit(" ")), WORD_SEPARATOR)


def _normalize_words(text: Column) -> Column:
    """Return normalized words that are equal if and only if the originals are equal ignoring ASCII case.

    ``lower`` is several times faster than ``translate``. With UTF-8 bytes decoded as Latin-1, it changes only A to Z
    and the lead byte of two-byte characters. That can't cause collisions: the continuation byte count disambiguates.
    """
    return array_remove(
        _split_words(lower(decode(text.cast("binary"), "ISO-8859-1"))), ""
    )


def _find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return each contaminated document's ``key`` and a ``found`` struct of ``spans`` and ``item_ids``."""
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), col(text_col).alias("text")
    )
    windows = materialize_to_parquet(_build_benchmark_windows(benchmark, overlap))
    n_bytes, widths = windows.agg(
        F.sum("n_bytes"), sort_array(collect_set("width"))
    ).first()
    n_blocks = max(1, math.ceil((n_bytes or 0) / overlap.block_bytes))
    block_id = pmod(xxhash64("window", "item_id"), lit(n_blocks))
    blocks = (windows.filter(block_id == i) for i in range(n_blocks))
    matches = union_all(
        [
            materialize_to_parquet(
                _find_window_matches(texts, block, widths or [overlap.shingle])
            )
            for block in blocks
        ]
    )
    spans = _merge_spans(sort_array(collect_set(struct("start", "end"))))
    item_ids = sort_array(collect_set("item_id"))
    match_summary = struct(spans.alias("spans"), item_ids.alias("item_ids"))
    return materialize_to_parquet(
        matches.groupBy("key").agg(match_summary.alias("found"))
    )


def _build_benchmark_windows(benchmark: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Return each item's distinct windows with their shingle width, shingle count and required number of matches."""
    items = benchmark.select(
        col("item_id").cast("string"), _normalize_words(col("text")).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - overlap.window + 1, lit(1)))
    n_required = greatest(
        ceil(F.round(col("n_shingles") * overlap.containment, 9)), lit(1)
    )
    row_bytes = (
        octet_length(concat_ws("", "item_id", "window"))
        + (size("window") + 6) * _BYTES_PER_VALUE
    )
    return (
        items.filter(size("words") > 0)
        .withColumn("start", explode(starts))
        .select(
            "item_id", F.slice("words", col("start"), overlap.window).alias("window")
        )
        .distinct()
        .withColumn("width", least(size("window"), lit(overlap.shingle)))
        .withColumn("n_shingles", size("window") - col("width") + 1)
        .withColumn("n_required", n_required)
        .withColumn("prefix_length", col("n_shingles") - col("n_required") + 1)
        .withColumn("n_bytes", col("prefix_length") * row_bytes)
    )


def _shingle_hash(words_col: str, position_col: str, widths: Sequence[int]) -> Column:
    """Hash the shingle that starts at ``position_col``, taking its length from the ``width`` column."""
    offsets = range(max(widths))
    return xxhash64(
        *(
            when(col("width") > offset, get(words_col, col(position_col) + offset))
            for offset in offsets
        )
    )


def _explode_shingles(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode to one row per position and width. Rows stay within whole-stage codegen, so ``words`` isn't copied."""
    return (
        texts.withColumn("words", _normalize_words(col("text")))
        .select("key", "words", posexplode_outer("words").alias("place", "word"))
        .withColumn(
            "width", explode(lit(widths)) if len(widths) > 1 else lit(widths[0])
        )
        .select(
            "key",
            "words",
            "place",
            _shingle_hash("words", "place", widths).alias("token"),
        )
    )


def _find_window_matches(
    texts: DataFrame, windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return ``key``, ``item_id``, ``start`` and ``end`` for each span that matches a window in the given block."""
    tokens = windows.withColumn(
        "offset", explode(sequence(lit(0), col("n_shingles") - 1))
    )
    tokens = tokens.withColumn("token", _shingle_hash("window", "offset", widths))
    vocabulary = tokens.groupBy("token").agg(count("*").alias("n_in_benchmark"))
    token_matches = materialize_to_parquet(
        _explode_shingles(texts, widths)
        .select("key", "token")
        .join(broadcast(vocabulary), "token")
    )
    token_counts = token_matches.groupBy("token", "n_in_benchmark").count()

    # Shingles absent from the corpus rank first: they use up prefix slots without producing candidates.
    rarest_first = Window.partitionBy("item_id", "window").orderBy(
        asc_nulls_first("count"), "n_in_benchmark", "token", "offset"
    )
    prefixes = materialize_to_parquet(
        tokens.join(broadcast(token_counts), "token", "left")
        .withColumn("rank", row_number().over(rarest_first))
        .filter((col("rank") <= col("prefix_length")) & col("count").isNotNull())
        .select(
            "token", "offset", "item_id", "window", "width", "n_shingles", "n_required"
        )
    )
    candidate_keys = materialize_to_parquet(
        token_matches.join(broadcast(prefixes), "token", "left_semi")
        .select("key")
        .distinct()
    )
    candidate_docs = texts.join(broadcast_if_small(candidate_keys), "key", "left_semi")

    start = col("place") - col("offset")
    end = start + size("window")
    in_bounds = (
        (size("window") <= size("words")) & (start >= 0) & (end <= size("words"))
    )
    candidate_spans = (
        _explode_shingles(candidate_docs, widths)
        .join(broadcast(prefixes), "token")
        .filter(in_bounds)
        .withColumns(
            {
                "start": start,
                "end": end,
                "stretch": F.slice("words", start + 1, size("window")),
            }
        )
        .drop("words")
    )

    def shingle_matches_at(position: Column) -> Column:
        return F.slice("stretch", position, col("width")) == F.slice(
            "window", position, col("width")
        )

    n_matched = size(F.filter(sequence(lit(1), "n_shingles"), shingle_matches_at))
    # Pushing this higher-order function into the join condition would disable whole-stage codegen for the join.
    verified = prevent_filter_pushdown(candidate_spans, "stretch").filter(
        n_matched >= col("n_required")
    )
    return verified.select("key", "item_id", "start", "end")


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted."""

    def merge_span(merged: Column, span: Column) -> Column:
        last = try_element_at(merged, lit(-1))
        extended = last.withField("end", greatest(last["end"], span["end"]))
        with_last_extended = array_append(
            F.slice(merged, 1, size(merged) - 1), extended
        )
        return when(span["start"] <= last["end"], with_last_extended).otherwise(
            array_append(merged, span)
        )

    return aggregate(
        spans, array().cast("array<struct<start: int, end: int>>"), merge_span
    )
