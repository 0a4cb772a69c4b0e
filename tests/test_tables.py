"""Tests for versioned tables and the shared folder for intermediate results."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import raise_error
from pyspark.sql.types import StructType

from beatwatch import workflows, workspace
from beatwatch.operators.frames import create_literal_df
from beatwatch.plans import scoring, scoring_sql
from beatwatch.sources.archive import Archive
from beatwatch.sources.tables import KeyedTable, TimePartitionedTable, replace_table
from beatwatch.sources.writers import append_writer
from tests.support.archives import MIDNIGHT
from tests.support.compare import assert_matches_sql, assert_same_rows

SCHEMA = "key int, value string"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], compact_from=2
    )


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, SCHEMA)


def test_upserts_and_deletes_persist_across_snapshots(
    spark, open_table, rows, tmp_path
):
    table, expected = open_table(), {}
    assert table.read().isEmpty()
    for version in range(7):
        upserts = {
            version % 3: f"updated in {version}",
            10 + version: "new",
            None: f"keyless {version}",
        }
        deletes = [version % 3, 8 + version]
        table.merge(
            version, rows(*upserts.items()), rows(*((key, None) for key in deletes))
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        assert_same_rows(KeyedTable.open(spark, str(tmp_path)).read(), expected.items())


def test_small_changes_are_compacted_without_rewriting_a_large_table(
    spark, open_table, rows, tmp_path
):
    table, n_rows = open_table(), 5_000
    table.merge(
        0, spark.range(n_rows).selectExpr("int(id) AS key", "md5(string(id)) AS value")
    )
    for version in range(1, 6):
        for _attempt in range(2):
            table.merge(
                version,
                rows((0, f"version {version}"), (-version, "new")),
                rows((version, None)),
            )

    assert [path.name for path in tmp_path.glob("*snapshot")] == ["0000000000-snapshot"]
    current_df = KeyedTable.open(spark, str(tmp_path)).read()
    assert_same_rows(
        current_df.filter("key < 6"),
        [(0, "version 5"), *((-key, "new") for key in range(1, 6))],
    )
    assert current_df.count() == n_rows
    assert_same_rows(table.read(before=5).filter("key = 0"), [(0, "version 4")])
    in_use = {path.split("/")[-2] for path in current_df.inputFiles()}
    assert len(in_use) <= 3
    assert table.superseded_folders() == sorted(
        str(path) for path in tmp_path.iterdir() if path.name not in in_use
    )


def test_writer_deletes_only_its_own_superseded_versions(open_table, rows, tmp_path):
    open_table().merge(0, rows((1, "from an earlier run")))
    table = open_table()
    for version in range(1, 5):
        table.merge(version, rows((2, "from this run")))
    assert sorted(int(path.name[:10]) for path in tmp_path.iterdir()) == [0, 2, 3, 4]


def test_failed_version_is_not_visible_and_can_be_retried(open_table, rows):
    table = open_table()
    table.merge(0, rows((1, "old")))
    with pytest.raises(Exception, match="disk full"):
        table.merge(
            1,
            rows((1, "lost"))
            .repartition(1)
            .withColumn("value", raise_error("disk full").cast("string")),
        )
    assert_same_rows(table.read(), [(1, "old")])
    assert table.next_version() == 1

    for _ in range(2):
        table.merge(1, rows((1, "new")))
    assert_same_rows(table.read(), [(1, "new")])
    assert_same_rows(table.read(before=1), [(1, "old")])


def test_merge_rejects_stale_version(open_table, rows):
    for version in range(2):
        open_table().merge(version, rows((1, f"version {version}")))
    with pytest.raises(RuntimeError, match="already past version 0"):
        open_table().merge(0, rows((1, "starting over")))


def test_superseded_folders_lists_versions_from_earlier_runs(
    open_table, rows, tmp_path
):
    for version in range(3):
        open_table().replace(version, rows((1, f"run {version}")))
    assert open_table().superseded_folders() == sorted(map(str, tmp_path.iterdir()))[:2]


def test_append_does_not_commit_files_from_failed_write(spark, rows, tmp_path):
    rows((1, "lost")).write.parquet(
        str(tmp_path / "_temporary" / "0" / "task_1_0000_m_000000")
    )
    append_writer(rows((2, "added"))).parquet(str(tmp_path))
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(2, "added")])


def test_reads_prune_partitions_and_batch_writes_are_idempotent(spark, tmp_path):
    timestamps = [
        MIDNIGHT + timedelta(hours=hours, microseconds=micros)
        for hours in range(3)
        for micros in (-1, 0, 1)
    ]
    sends_df = create_literal_df(
        spark, [(ts,) for ts in timestamps], "sent_at timestamp"
    )
    table = TimePartitionedTable(
        spark, str(tmp_path), sends_df.schema, period_seconds=3600
    )
    for _ in range(2):
        table.add(sends_df, batch_no=0)
    epoch_hour = int(MIDNIGHT.timestamp()) // 3600
    result_df = table.read([epoch_hour, epoch_hour + 99])
    assert_same_rows(result_df, [(ts, epoch_hour) for ts in timestamps[1:4]])
    assert {path.split("/")[-3] for path in result_df.inputFiles()} == {
        f"period_no={epoch_hour}"
    }


def test_replace_table_does_not_overwrite_unrelated_files(rows, tmp_path):
    (tmp_path / "notes.txt").write_text("somebody's work")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            replace_table(rows((1, "a")), str(path))
    assert (tmp_path / "notes.txt").read_text() == "somebody's work"


def test_rescore_merge_is_idempotent(spark, awkward_archive, tmp_path):
    archive = Archive(spark, awkward_archive)
    scoring.rescore_log_merge(spark, awkward_archive, output=str(tmp_path))
    rescored_df = workflows.rescore(
        archive.messages().filter("partition_no = 0"), archive.logistic(), str(tmp_path)
    )
    assert_matches_sql(
        rescored_df.drop("model_name"), scoring_sql.MERGED_PREDICTIONS, awkward_archive
    )


def test_intermediate_results_are_written_to_shared_folder(spark):
    staged_df = workspace.materialize_to_parquet(spark.range(3))
    assert all(
        workspace.get_shared_folder(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )
    assert staged_df.count() == 3


def test_default_output_folder_is_logged(spark, caplog):
    with caplog.at_level("INFO", "beatwatch"):
        assert workspace.resolve_output_folder(spark, None, "model") in caplog.text


@pytest.mark.parametrize("configured", ["hdfs://cluster.example/shared/", None])
def test_cluster_requires_configured_shared_folder(configured):
    cluster_session = SimpleNamespace(
        conf={workspace.SHARED_FOLDER_KEY: configured},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    if configured:
        assert workspace.resolve_output_folder(
            cluster_session, None, "model"
        ).startswith(configured)
    else:
        with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_KEY):
            workspace.get_shared_folder(cluster_session)
