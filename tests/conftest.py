"""Shared fixtures for the Spark session and test archives."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from beatwatch.session import build_session
from beatwatch.workspace import SHARED_FOLDER_KEY
from tests.support import LARGE_DATA_SETTINGS, archives

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a UTC+05:45 offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("beatwatch-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def configure(spark) -> Iterator:
    """Yield a function that overrides Spark settings, and restore the original values after the test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    for key, value in LARGE_DATA_SETTINGS.items():
        configure(key, value)


@pytest.fixture
def plan_of(capsys, configure) -> Callable[[DataFrame], str]:
    """Return a function that captures a DataFrame's physical plan without truncating pushed filters."""
    configure("spark.sql.maxMetadataStringLength", 2000)

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="session")
def sample_archive() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_archive(sample_archive, tmp_path_factory) -> str:
    tables = archives.make_edge_case_tables(sample_archive)
    return archives.write_archive(
        tmp_path_factory.mktemp("awkward"), sample_archive, tables
    )


@pytest.fixture(scope="session")
def empty_archive(sample_archive, tmp_path_factory) -> str:
    return archives.write_archive(
        tmp_path_factory.mktemp("empty"), sample_archive, {}, n_files=1
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_archive(request) -> str:
    if request.param == "awkward":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(f"{request.param}_archive")
