"""Fixtures for building small corpora in the corpus operator tests."""

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame

from beatwatch.operators.frames import create_literal_df


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a multi-partition DataFrame from literal rows."""

    def create_df(
        rows: Iterable[tuple],
        schema: str = "doc_id bigint, text string",
        n_partitions: int = 3,
    ) -> DataFrame:
        return create_literal_df(spark, rows, schema).repartition(n_partitions)

    return create_df
