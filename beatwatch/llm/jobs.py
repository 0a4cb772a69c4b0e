"""Ready-made jobs that run each corpus operator, given a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. The jobs output checksums
instead of texts, token ids and secrets, so their results are small and safe to share.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from beatwatch.llm import (
    decontamination,
    html_extraction,
    jaccard_join,
    language_id,
    license_scan,
    neighbours,
)
from beatwatch.llm.packing import pack_documents
from beatwatch.llm.secret_scan import (
    EXAMPLE,
    LIVE,
    SecretScan,
    describe_spans,
    find_secrets,
)
from beatwatch.llm.sharding import assign_shards
from beatwatch.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

TOKENIZER_FILE = "byte_bpe_50k.json"
QUERY_STRIDE = 20
N_FOLDS = 5

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)

# The documents table has no repository column, so use doc_id as the repository and source as the owner.
DOCUMENT_SECRET_SCAN = SecretScan(owner_col="source", repository_col="doc_id")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer file path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def is_held_out() -> Column:
    """Flag the documents held out of language model training: one of five folds, plus any with a null id."""
    return coalesce(crc32(col("doc_id").cast("string")) % N_FOLDS == 0, lit(True))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer_path(tokenizer_dir)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.8."""
    return jaccard_join.jaccard_join(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.build_index(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), k=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to the URL classifier."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight byte-balanced shards and return each document's position and text checksum.

    Adding a shard moves every boundary under byte balancing, so ``grown_shard`` is always null.
    """
    checksum = crc32(coalesce("text", lit("")))
    sharded = assign_shards(
        read_table(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best matching licence, strictest category and all detected licence identifiers."""
    scanned = license_scan.scan_licenses(read_table(spark, data_dir, "documents"))
    identifiers = array_join(sort_array("licenses.license"), ",").alias("licenses")
    return scanned.select("doc_id", "license", "dice", "category", identifiers)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )
    model = language_id.fit_language_model(docs.filter(~col("held_out")))
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and hash of the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.mark_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts by kind and verdict (likely live or widely copied example)."""

    def count_secrets(field: str, value: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    always_reported = F.filter("secrets", lambda secret: secret["always_reported"])
    return find_secrets(
        read_table(spark, data_dir, "documents"), DOCUMENT_SECRET_SCAN
    ).select(
        "doc_id",
        *(count_secrets("kind", kind) for kind in ("assign", "access", "hex")),
        sha2(describe_spans(always_reported), 256).alias("base_sha256"),
        describe_spans(col("secrets")).alias("spans"),
        *(count_secrets("verdict", verdict) for verdict in (LIVE, EXAMPLE)),
    )
