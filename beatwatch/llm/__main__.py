"""Run a corpus job on a directory of tables and write the result to a new directory as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from beatwatch.llm import jobs
from beatwatch.session import build_session

JOBS = {
    "pack": jobs.packed_pieces,
    "duplicates": jobs.near_duplicate_components,
    "neighbours": jobs.nearest_embeddings,
    "urls": jobs.url_verdicts,
    "shards": jobs.shard_manifest,
    "licenses": jobs.document_licenses,
    "languages": jobs.document_languages,
    "extract": jobs.page_texts,
    "contamination": jobs.benchmark_overlap,
    "secrets": jobs.secret_findings,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="beatwatch.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--tables", required=True, help="folder of Parquet tables")
    parser.add_argument(
        "--result", required=True, help="folder to write; it must not exist yet"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    JOBS[options.job](spark, options.tables).write.parquet(options.result)


if __name__ == "__main__":
    main()
