"""Exact self-join of documents on the Jaccard similarity of their word shingles, using T-occurrence search.

1. ``shared_shingles`` reduces each document to weighted tokens, and prunes documents with too few to match.
2. Documents with the same size and tokens, such as duplicates and filled-in templates, collapse to one representative.
3. Each representative is assigned to the cells (buckets) of its rarest tokens, one of which any match must share.
   Oversized cells are split into slices, and a task searches one tile of at most two slices at a time, so its memory
   use is independent of the size of a duplicate cluster.
4. Within each tile, DivideSkip finds the documents that reach the minimum overlap implied by the threshold. A tile
   emits one row per linked document rather than per pair, and connected components are computed from these rows.
5. Slices are first searched individually, which connects most of a large cluster at linear cost. Only the members
   left outside a cell's largest component are then compared with the other slices.

Shingles are compared by 64-bit hashes. That is the only approximation.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from beatwatch.llm.components import connected_components
from beatwatch.llm.rows import join_results, n_shuffle_partitions, deduplicate_by_id
from beatwatch.llm.shared_shingles import ShinglingConfig, profile_documents
from beatwatch.llm.tile_search import (
    TILE_KEYS,
    TILE_LINKS_SCHEMA,
    TileMember,
    search_tiles,
)
from beatwatch.operators.frames import unique_column_name
from beatwatch.operators.joins import join_lookup
from beatwatch.workspace import materialize_to_parquet

_SLICE_BYTES = 16 * 2**20


def jaccard_join(
    docs: DataFrame,
    shingling: ShinglingConfig = ShinglingConfig(),
    *,
    count_links: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``shingling.threshold``.
    ``component_id`` is the minimum id in the document's connected component, including its own. With ``count_links``,
    ``n_links`` counts the directly linked documents, including exact duplicates. Counting visits every link within a
    component, so its cost is quadratic in the size of the largest cluster of distinct near-duplicates.

    Texts are never truncated. A text shorter than one shingle counts as a single shingle; a null or blank text has no
    shingles and no links. Rows are deduplicated by id, keeping the greatest text, and rows with a null id are dropped.
    Other columns are ignored, and empty input gives empty output.
    """
    profiles = materialize_to_parquet(
        profile_documents(deduplicate_by_id(docs, id_col, text_col), shingling)
    )
    is_candidate = col("kind").isNotNull()
    profile_aggs = (
        any_value(name).alias(name)
        for name in ("n_shingles", "tokens", "cells", "links_own_kind")
    )
    representatives = materialize_to_parquet(
        profiles.where(is_candidate)
        .groupBy("kind")
        .agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("n_copies"), *profile_aggs
        )
    )
    cell_members = representatives.select(
        explode("cells").alias("cell"), "doc_id", "n_shingles", "n_copies", "tokens"
    )
    links, components = (_find_all_links if count_links else _find_spanning_links)(
        cell_members, shingling
    )

    n_intra_group_links = when(col("links_own_kind"), col("n_copies") - 1).otherwise(0)
    group_results = materialize_to_parquet(
        representatives.select("doc_id", "kind", n_intra_group_links.alias("n_links"))
        .unionByName(links.drop("root"), allowMissingColumns=True)
        .unionByName(
            components.withColumnRenamed("node", "doc_id"), allowMissingColumns=True
        )
        .groupBy("doc_id")
        .agg(
            F.max("kind").alias("kind"),
            F.min("component").alias("least"),
            F.sum("n_links").alias("n_links"),
        )
        .where(col("n_links") > 0)
        .select("kind", coalesce("least", "doc_id").alias("component_id"), "n_links")
    )
    doc_sizes = profiles.select("doc_id", "n_shingles", "kind")
    joined = (
        join_lookup(
            doc_sizes.where(is_candidate),
            group_results,
            ["kind"],
            spread_by="doc_id",
            how="left",
        )
        .unionByName(doc_sizes.where(~is_candidate), allowMissingColumns=True)
        .withColumn("component_id", coalesce("component_id", "doc_id"))
        .drop("kind")
    )
    return joined.fillna(0, "n_links") if count_links else joined.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    shingling: ShinglingConfig = ShinglingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each ``jaccard_join`` component, preserving all columns.

    Rows that share an id are deduplicated to one with the greatest text. Rows with a null id or no words are never
    treated as near-duplicates.
    """
    doc_id = col(id_col).cast("bigint")
    components = jaccard_join(docs, shingling, id_col=id_col, text_col=text_col)
    near_duplicates = components.where(col("doc_id") != col("component_id")).select(
        "doc_id", lit(False)
    )
    duplicate_ids = (
        docs.groupBy(doc_id.alias("doc_id"))
        .count()
        .where(col("count") > 1)
        .select("doc_id", lit(True))
    )
    keep_one_col = unique_column_name(docs, "stays_once")
    dedup_flags = materialize_to_parquet(
        near_duplicates.union(duplicate_ids)
        .toDF("key", "stays")
        .groupBy("key")
        .agg(F.min("stays").alias(keep_one_col))
    )

    flagged = join_results(docs, doc_id, dedup_flags)
    unique_docs = flagged.where(col(keep_one_col).isNull()).drop(keep_one_col)
    if dedup_flags.where(keep_one_col).isEmpty():
        return unique_docs
    max_text_row = max_by(struct("*"), struct(text_col))
    deduplicated = (
        flagged.where(keep_one_col)
        .drop(keep_one_col)
        .groupBy(doc_id.alias("key"))
        .agg(max_text_row.alias("kept"))
    )
    return unique_docs.union(deduplicated.select("kept.*"))


def _find_all_links(
    placed: DataFrame, shingling: ShinglingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return all links and their components. Each pair is found once, in the cell of its rarest shared token."""
    links = _search(
        _cross_slice_tiles(placed.withColumn("is_settled", lit(False)), shingling),
        shingling,
    )
    return links, connected_components(links, "doc_id", "root")


def _find_spanning_links(
    placed: DataFrame, shingling: ShinglingConfig
) -> tuple[DataFrame, DataFrame]:
    """Return a subset of links that preserves connectivity, and the connected components."""
    slice_counts = placed.groupBy("cell").agg(
        _n_slices(lit(True), shingling).alias("n_slices")
    )
    oversized_cells = materialize_to_parquet(slice_counts.where(col("n_slices") > 1))
    with_slice_counts = join_lookup(
        placed, oversized_cells, ["cell"], spread_by="doc_id", how="left"
    )
    links = _search(_intra_slice_tiles(with_slice_counts), shingling)
    components = connected_components(links, "doc_id", "root")
    if oversized_cells.isEmpty():
        return links, components

    members = materialize_to_parquet(
        with_slice_counts.where(col("n_slices") > 1).join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
    ).withColumn("component", coalesce("component", "doc_id"))
    largest = F.max(struct("count", "component"))["component"]
    largest_components = materialize_to_parquet(
        members.groupBy("cell", "component")
        .count()
        .groupBy("cell")
        .agg(largest.alias("main"))
    )
    in_largest_component = col("component") == col("main")
    flagged = join_lookup(
        members, largest_components, ["cell"], spread_by="doc_id"
    ).withColumn("is_settled", in_largest_component)
    cross_slice_links = _search(_cross_slice_tiles(flagged, shingling), shingling)
    edges = components.union(cross_slice_links.select("doc_id", "root"))
    return links.union(cross_slice_links), connected_components(
        edges, "node", "component"
    )


def _n_slices(condition: Column, shingling: ShinglingConfig) -> Column:
    """Build an aggregate expression for the number of slices needed for a cell's rows that match ``condition``."""
    n_bytes = F.sum(when(condition, octet_length("tokens")))
    return ceil(
        greatest(count_if(condition) / shingling.slice_docs, n_bytes / _SLICE_BYTES)
    )


def _intra_slice_tiles(placed: DataFrame) -> DataFrame:
    """Assign members to single-slice tiles. Oversized cells are hash-partitioned with two salts, so slices overlap."""
    n_slices = coalesce("n_slices", lit(1))
    salt = col("deal")
    return (
        placed.withColumn("deal", explode(sequence(lit(0), (n_slices > 1).cast("int"))))
        .withColumn(
            "own_slice",
            salt * n_slices + pmod(xxhash64("doc_id", "cell", salt), n_slices),
        )
        .withColumn("other_slice", col("own_slice"))
    )


def _cross_slice_tiles(placed: DataFrame, shingling: ShinglingConfig) -> DataFrame:
    """Assign members to tiles so that each pair in a cell is compared once, unless both have ``is_settled`` set.

    That flag marks members already in the cell's largest component, which go in the highest-numbered slices.
    """
    is_settled = col("is_settled")
    n_open = col("n_open")
    n_settled = col("n_settled")
    slice_counts = placed.groupBy("cell").agg(
        _n_slices(~is_settled, shingling).alias("n_open"),
        _n_slices(is_settled, shingling).alias("n_settled"),
    )
    id_hash = xxhash64("doc_id")
    return (
        join_lookup(
            placed,
            materialize_to_parquet(slice_counts.where(n_open > 0)),
            ["cell"],
            spread_by="doc_id",
        )
        .withColumn(
            "own_slice",
            when(is_settled, n_open + pmod(id_hash, n_settled)).otherwise(
                pmod(id_hash, n_open)
            ),
        )
        .withColumn(
            "n_opposite", when(is_settled, n_open).otherwise(n_open + n_settled)
        )
        .withColumn("other_slice", explode(sequence(lit(0), col("n_opposite") - 1)))
    )


def _search(sliced: DataFrame, shingling: ShinglingConfig) -> DataFrame:
    """Repartition by tile (the ``own_slice``, ``other_slice`` pair), search each tile and materialize the links."""
    tiles = (
        sliced.withColumn("low_slice", least("own_slice", "other_slice"))
        .withColumn("high_slice", greatest("own_slice", "other_slice"))
        .select(*TileMember._fields)
        .repartition(n_shuffle_partitions(sliced), *TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, "n_shingles", "doc_id")
    )
    return materialize_to_parquet(
        tiles.mapInArrow(
            partial(search_tiles, shingling.similarity),
            from_arrow_schema(TILE_LINKS_SCHEMA),
        )
    )
