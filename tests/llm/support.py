"""Synthetic text generators and assertion helpers shared by the operator tests."""

import re
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\x00",
    "É é İ ſ K 😀 ｆｕｌｌ\u00a0width\u2003space",
    "x" * 70_000,
]

# Column names that the operators use internally, plus some that require quoting.
CLASHING_NAMES = (
    *"key id value count words token found guess attach_key new_fields sort_key part_no stays_once".split(),
    *("fitting_rule", "bucket", "cell", "draw", "label", "dotted.name", "with space"),
)


def random_words(rng: Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def random_text(rng: Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*CLASHING_NAMES, *extra_names))
    )


def preserves_clashing_columns(rows: list) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def read_stored_rows(archive: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{archive}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))
