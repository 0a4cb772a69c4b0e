"""Stateful streams produce the same table regardless of batching, arrival order and failures."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from beatwatch.plans import ingestion_sql, monitoring, monitoring_sql, scoring_sql
from beatwatch.session import LARGE_STATE_SETTINGS
from beatwatch.sources.archive import Archive
from beatwatch.sources.tables import TimePartitionedTable
from beatwatch.streaming import ingestion, monitors, patients
from tests.support import plain
from tests.support.archives import (
    MIDNIGHT,
    SAMPLE_COLUMNS,
    NORMAL,
    make_payload,
    read_rows,
)
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_records,
    run_sql,
)
from tests.support.streams import FileTopic, delete_last_commit


def with_logistic_model(job):
    return lambda stream, archive, folder: job(stream, archive.logistic(), folder)


STREAMS = {
    "sends": (
        lambda stream, _, folder: ingestion.archive_sends(stream, folder),
        ingestion_sql.ARCHIVED_SENDS,
    ),
    "warnings": (
        lambda stream, archive, folder: patients.emit_early_warnings(
            stream, archive.logistic(), archive.table("subjects"), folder
        ),
        monitoring_sql.EARLY_WARNINGS,
    ),
    "episodes": (
        with_logistic_model(patients.sustained_warnings),
        monitoring_sql.EPISODES,
    ),
    "sessions": (
        with_logistic_model(patients.monitoring_sessions),
        monitoring_sql.SESSIONS,
    ),
    "latest risk": (
        with_logistic_model(patients.latest_risk),
        monitoring_sql.LATEST_RISK,
    ),
    "metrics": (
        with_logistic_model(monitors.running_metrics),
        monitoring_sql.RUNNING_METRICS,
    ),
    "windows": (
        with_logistic_model(monitors.sliding_positive_rate),
        monitoring_sql.SLIDING_POSITIVE_RATE,
    ),
    "drift": (with_logistic_model(monitors.range_drift), monitoring_sql.RANGE_DRIFT),
}


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


@pytest.fixture
def feed(spark, tmp_path):
    return FileTopic(spark, tmp_path / "topics")


@pytest.fixture(scope="module")
def beats_at(sample_archive):
    """Return a factory for one patient's messages at the given seconds after midnight.

    Messages carry the highest-scoring beat, or the lowest-scoring beat if ``healthy`` is set.
    """
    ids_by_score = (
        run_sql(scoring_sql.LOGISTIC_SCORES, sample_archive)
        .sort_by("score")["beat_id"]
        .to_pylist()
    )
    samples = {
        row["beat_id"]: [row[name] for name in SAMPLE_COLUMNS]
        for row in read_rows(sample_archive, "beats")
    }

    def make_messages(*seconds, healthy=False):
        payload = make_payload(samples[ids_by_score[0 if healthy else -1]])
        return [
            (
                NORMAL,
                0,
                second,
                1,
                MIDNIGHT + timedelta(seconds=second),
                MIDNIGHT,
                payload,
            )
            for second in seconds
        ]

    return make_messages


def get_intervals(df, count_col):
    """Return sorted (start, end, count) tuples, with start and end in seconds after midnight."""
    bounds = ("started_at", "ended_at")
    return sorted(
        (*((row[col] - MIDNIGHT).seconds for col in bounds), row[count_col])
        for row in collect_records(df)
    )


@pytest.mark.parametrize("name", STREAMS)
def test_output_matches_sql_after_out_of_order_batches_and_crash(
    spark, awkward_archive, feed, tmp_path, name
):
    make_job, sql = STREAMS[name]
    archive = Archive(spark, awkward_archive)
    folder = tmp_path / "job"
    messages = read_rows(awkward_archive, "topic_messages")
    random.Random(name).shuffle(messages)

    feed.deliver(messages[:200])
    feed.deliver(messages[200:330])
    make_job(feed.stream(), archive, str(folder)).catch_up()
    delete_last_commit(folder)
    feed.deliver([])
    feed.deliver(messages[330:])
    result_df = make_job(feed.stream(), archive, str(folder)).catch_up()
    # sent_day is part of the drift table's key. Elsewhere it is only a partition column.
    storage_columns = () if name == "drift" else ("send_id", "sent_day")
    assert_matches_sql(result_df.drop(*storage_columns), sql, awkward_archive)


def test_state_survives_restart_with_large_state_settings(
    spark, awkward_archive, feed, tmp_path, configure
):
    for key, value in LARGE_STATE_SETTINGS.items():
        configure(key, value)
    messages = read_rows(awkward_archive, "topic_messages")
    model = Archive(spark, awkward_archive).logistic()
    for batch in (messages[::2], messages[1::2]):
        feed.deliver(batch)
        risks_df = patients.latest_risk(
            feed.stream(), model, str(tmp_path / "job")
        ).catch_up()
    assert_matches_sql(risks_df, monitoring_sql.LATEST_RISK, awkward_archive)


def test_replaying_the_log_adds_no_duplicates(awkward_archive, feed, tmp_path):
    for _ in range(2):
        feed.deliver(read_rows(awkward_archive, "topic_messages"))
        sends_df = ingestion.archive_sends(
            feed.stream(), str(tmp_path / "job")
        ).catch_up()
        assert_matches_sql(
            sends_df.drop("send_id", "sent_day"),
            ingestion_sql.ARCHIVED_SENDS,
            awkward_archive,
        )


def test_late_beats_complete_extend_merge_and_split_episodes(
    spark, sample_archive, feed, tmp_path, beats_at
):
    model = Archive(spark, sample_archive).logistic()

    def process_batch(messages):
        feed.deliver(messages)
        episodes_df = patients.sustained_warnings(
            feed.stream(), model, str(tmp_path / "job")
        ).catch_up()
        return get_intervals(episodes_df, "n_beats")

    assert process_batch(beats_at(0, 60, 120, 180, *range(360, 1300, 60))) == [
        (360, 1260, 16)
    ]
    assert process_batch(beats_at(240)) == [(0, 240, 5), (360, 1260, 16)]
    assert process_batch(beats_at(300, 1261)) == [(0, 1261, 23)]
    assert process_batch(beats_at(130, 600, healthy=True)) == [
        (180, 540, 7),
        (600, 1261, 13),
    ]


def test_episodes_ignore_duplicates_null_subjects_and_malformed_payloads(
    spark, sample_archive, feed, tmp_path, beats_at
):
    # The malformed payloads are synthetic.
    malformed = [
        (*beat[:-1], payload)
        for beat, payload in zip(beats_at(1, 3, 5, 7), [None, b"", b"{}", b"\xff"])
    ]
    missing_subject = [
        (*beat[:3], None, *beat[4:]) for beat in beats_at(*range(10, 20))
    ]
    feed.deliver(beats_at(0, 2, 4, 6, 8) * 2 + malformed * 2 + missing_subject)
    model = Archive(spark, sample_archive).logistic()
    episodes_df = patients.sustained_warnings(
        feed.stream(), model, str(tmp_path / "job")
    ).catch_up()
    assert get_intervals(episodes_df, "n_beats") == [(0, 8, 5)]


def test_batch_writes_one_score_file_per_low_volume_hour(
    spark, sample_archive, feed, tmp_path, beats_at
):
    for start_second in (0, 1):
        feed.deliver(beats_at(*range(start_second, 3 * 3600, 120)))
    patients.sustained_warnings(
        feed.stream(), Archive(spark, sample_archive).logistic(), str(tmp_path)
    ).catch_up()
    partition_folders = list((tmp_path / "scores").glob("period_no=*/batch_no=*"))
    assert [len(list(folder.glob("part-*"))) for folder in partition_folders] == [1] * 6


def test_late_beat_rereads_only_its_own_hourly_partition(
    spark, sample_archive, feed, tmp_path, beats_at, monkeypatch
):
    original_read = TimePartitionedTable.read
    n_rows_read = []

    def read_and_count(table, period_nos):
        df = original_read(table, period_nos)
        n_rows_read.append(df.count())
        return df

    def make_episode_beats(*hours):
        return beats_at(
            *(
                3600 * hour + 1800 + second
                for hour in hours
                for second in range(0, 20, 2)
            )
        )

    monkeypatch.setattr(TimePartitionedTable, "read", read_and_count)
    feed.deliver(make_episode_beats(*range(20)))
    feed.deliver(make_episode_beats(20) + beats_at(3600 * 18 + 1809, healthy=True))
    feed.deliver(make_episode_beats(21) + beats_at(1809, healthy=True))
    model = Archive(spark, sample_archive).logistic()
    episodes_df = patients.sustained_warnings(
        feed.stream(), model, str(tmp_path / "job")
    ).catch_up()
    assert n_rows_read == [21, 21]
    assert_same_rows(episodes_df.groupBy("n_beats").count(), [(10, 20), (5, 4)])


@pytest.mark.parametrize("name", ["sends", "warnings"])
def test_retries_are_deduplicated_without_reading_the_sink(
    spark, sample_archive, feed, tmp_path, beats_at, name
):
    def run_job():
        return STREAMS[name][0](
            feed.stream(), Archive(spark, sample_archive), str(tmp_path / "job")
        ).catch_up()

    feed.deliver(beats_at(0, 20_000))
    run_job()
    original_files = {
        path: path.read_bytes()
        for path in (tmp_path / "job" / name).rglob("part-*.parquet")
    }
    for path in original_files:
        path.write_bytes(b"unreadable")
    feed.deliver(beats_at(0, 20_002) * 50)
    run_job()
    for path, content in original_files.items():
        path.write_bytes(content)
    assert original_files and run_job().count() == 3


def test_late_message_merges_two_sessions(
    spark, sample_archive, feed, tmp_path, beats_at
):
    model = Archive(spark, sample_archive).logistic()

    def process_batch(messages):
        feed.deliver(messages)
        sessions_df = patients.monitoring_sessions(
            feed.stream(), model, str(tmp_path / "job")
        ).catch_up()
        return get_intervals(sessions_df, "n_messages")

    assert process_batch(beats_at(0, 60, 180, 241)) == [
        (0, 60, 2),
        (180, 180, 1),
        (241, 241, 1),
    ]
    assert process_batch(beats_at(120, 30)) == [(0, 180, 5), (241, 241, 1)]


def test_active_subject_count_is_exact_at_low_cardinality(spark, any_archive):
    ids_by_hour = defaultdict(list)
    for row in read_rows(any_archive, "topic_messages"):
        ids_by_hour[truncate_to_hour(row["sent_at"])].append(row["subject_id"])
    expected = [
        (hour, len(ids), ids.count(None), len(set(ids) - {None}))
        for hour, ids in ids_by_hour.items()
    ]
    assert_same_rows(monitoring.stream_active_subjects(spark, any_archive), expected)


def test_monitor_limits_state_partitions_and_preserves_session_config(
    spark, awkward_archive, tmp_path, configure
):
    configure("spark.sql.shuffle.partitions", 500)
    monitoring.stream_active_subjects(spark, awkward_archive, output=str(tmp_path))
    assert len(list((tmp_path / "checkpoint" / "state" / "0").glob("[0-9]*"))) == 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_high_cardinality_subject_estimate_is_within_tolerance_and_ignores_duplicates(
    feed, tmp_path
):
    def process_batch(subject_ids, sent_at=MIDNIGHT):
        feed.deliver(
            [
                (NORMAL, 0, 0, subject_id, sent_at, sent_at, None)
                for subject_id in subject_ids
            ]
        )
        activity_df = monitors.active_subjects(
            feed.stream(), str(tmp_path / "job")
        ).catch_up()
        return activity_df.filter(F.col("hour_start") == sent_at).first().n_subjects

    estimate = process_batch(range(100_000))
    assert estimate == pytest.approx(100_000, rel=0.03)
    assert process_batch(range(0, 100_000, 3)) == estimate
    assert process_batch([None], MIDNIGHT + timedelta(hours=1)) == 0


def test_delay_counts_are_exact_and_quantiles_within_tolerance_across_batches(
    awkward_archive, feed, tmp_path
):
    rng = random.Random(1)
    log = read_rows(awkward_archive, "topic_messages")
    log += [
        log[0] | {"sent_at": log[0]["arrived_at"] - timedelta(seconds=rng.gauss(1, 40))}
        for _ in range(20_000)
    ]
    for batch_no in range(3):
        feed.deliver([row | {"payload": None} for row in log[batch_no::3]])
    delays_by_topic_hour = defaultdict(list)
    for row in log:
        delay_ms = (row["arrived_at"] - row["sent_at"]) // timedelta(milliseconds=1)
        delays_by_topic_hour[row["topic"], truncate_to_hour(row["arrived_at"])].append(
            delay_ms
        )

    rows = collect_records(
        monitors.delivery_delay(feed.stream(), str(tmp_path / "job")).catch_up()
    )
    assert len(rows) == len(delays_by_topic_hour)
    for row in rows:
        delays = delays_by_topic_hour[row["topic"], row["hour_start"]]
        n_late = sum(delay_ms > 60_000 for delay_ms in delays)
        assert (row["n_messages"], row["n_late"], row["max_delay_ms"]) == (
            len(delays),
            n_late,
            max(delays),
        )
        assert plain.is_near_quantile(row["p50_delay_ms"], delays, 0.5, 0.005)
        assert plain.is_near_quantile(row["p95_delay_ms"], delays, 0.95, 0.005)


def test_delivery_delay_job_counts_every_message(spark, any_archive):
    delay_stats = collect_records(monitoring.stream_delivery_delay(spark, any_archive))
    assert sum(row["n_messages"] for row in delay_stats) == len(
        read_rows(any_archive, "topic_messages")
    )
