"""Tests for beat extraction from raw recordings, random splits and feature assembly."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, create_map, lit, when

from beatwatch.operators import beats, recordings, splits
from beatwatch.operators.frames import create_literal_df
from beatwatch.plans import ingestion_sql, preparation, preparation_sql
from beatwatch.sources.archive import TABLE_SCHEMAS, Archive
from tests.support.archives import CSV_HEADER, read_rows
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_records


def assert_sampling_rate(rate, outcomes):
    outcomes = list(outcomes)
    assert abs(sum(outcomes) - rate * len(outcomes)) <= 4 * math.sqrt(
        len(outcomes) * rate * (1 - rate)
    )


def assert_stratified_replay_split(rows):
    class_counts = Counter(row["label"] for row in rows)
    replay_counts = Counter(row["label"] for row in rows if row["portion"] == "replay")
    assert replay_counts == Counter(
        {label: count // 5 for label, count in class_counts.items()}
    )
    assert {row["portion"] for row in rows} <= {"training", "replay"}


def test_beat_files_contain_exactly_the_study_beats(spark, any_archive, tmp_path):
    (tmp_path / "portion=replay" / "cohort=normal").mkdir(parents=True)
    (tmp_path / "portion=replay" / "cohort=normal" / "part-earlier.csv").write_text(
        "left by an earlier run"
    )

    prepared_df = preparation.prepare_beat_files(
        spark, any_archive, output=str(tmp_path)
    )
    assert_matches_sql(
        prepared_df.drop("portion"), preparation_sql.STUDY_BEATS, any_archive
    )
    rows = collect_records(prepared_df)
    assert_stratified_replay_split(rows)

    written_rows = []
    for path in tmp_path.glob("*/*/*.csv"):
        header, *data_lines = path.read_text().splitlines()
        assert header == CSV_HEADER
        written_rows += [
            (*path.parts[-3:-1], list(map(float, line.split(","))))
            for line in data_lines
        ]
    cohort_dirs = ("cohort=normal", "cohort=abnormal")
    expected = [
        (
            f"portion={row['portion']}",
            cohort_dirs[row["label"]],
            [*row["samples"], float(row["label"])],
        )
        for row in rows
    ]
    assert_same_rows(written_rows, expected, tolerance=0)


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_crop_with_sharded_windows_matches_reference_sql(
    spark, awkward_archive, configure, may_broadcast
):
    if not may_broadcast:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    archive = Archive(spark, awkward_archive)
    cropped_df = recordings.crop(
        archive.table("lead_signals"),
        archive.table("beat_windows"),
        windows_per_share=2,
    )
    result_df = cropped_df.select(
        "window_id", "signal_id", "lead_name", "samples", "truncated"
    )
    assert_matches_sql(result_df, preparation_sql.CROPPED_SIGNALS, awkward_archive)


@pytest.mark.parametrize(
    ("may_broadcast", "windows_per_share"), [(True, 100), (True, 2), (False, 100)]
)
def test_downsampled_crop_ignores_duplicates_nulls_and_empty_signals(
    spark, configure, may_broadcast, windows_per_share
):
    if not may_broadcast:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    signals = [
        (1, 1, [0.0, 1.0, None, 3.0, math.inf]),
        (2, 1, []),
        (3, 1, None),
        (5, 2, [math.nan]),
    ]
    signals += [(4, None, [1.0]), (None, 1, [1.0])]
    windows = [
        (1, 1, 0, 3),
        (2, 1, 1, 4),
        (3, 1, 4, 9),
        (4, 1, 5, 1),
        (5, 2, 0, 1),
        (6, 3, 0, 1),
    ]
    invalid_windows = [
        (7, None, 0, 1),
        (8, 1, None, 1),
        (9, 1, 0, None),
        (10, 1, -1, 3),
        (11, 1, 0, 0),
    ]
    cropped_df = recordings.crop(
        create_literal_df(
            spark,
            signals * 2,
            "signal_id bigint, record_id bigint, samples array<double>",
        ),
        create_literal_df(
            spark, windows * 2 + invalid_windows, TABLE_SCHEMAS["beat_windows"]
        ),
        windows_per_share=windows_per_share,
        factor=2,
    )
    assert cropped_df.columns == [
        "signal_id",
        "record_id",
        "samples",
        "window_id",
        "start_sample",
        "truncated",
    ]
    assert_same_rows(
        cropped_df.select("window_id", "signal_id", "samples", "truncated"),
        [
            (1, 1, [0.0, None], False),
            (2, 1, [1.0, 3.0], False),
            (3, 1, [math.inf], True),
            (5, 5, [math.nan], False),
        ],
    )


def test_holdout_is_exact_random_and_partitioned_by_class(
    spark, sample_archive, tmp_path
):
    rows = collect_records(
        preparation.class_holdout(spark, sample_archive, output=str(tmp_path))
    )
    labelled = [
        (row["beat_id"], row["label"])
        for row in read_rows(sample_archive, "beats")
        if row["label"] in (0, 1)
    ]
    assert_same_rows([(row["beat_id"], row["label"]) for row in rows], labelled)
    assert_stratified_replay_split(rows)
    for label in (0, 1):
        sorted_by_id = sorted(
            (row["beat_id"], row["portion"]) for row in rows if row["label"] == label
        )
        assert_sampling_rate(
            0.2,
            (
                portion == "replay"
                for _, portion in sorted_by_id[: len(sorted_by_id) // 2]
            ),
        )
    assert len(list(tmp_path.glob("portion=*/label=*"))) == 4


def test_holdout_is_independent_of_partitioning_and_bucket_count(spark):
    df = spark.range(1004).select("id", (col("id") >= 4).cast("bigint").alias("label"))
    assignments = collect_records(splits.assign_stratified_holdout(df, ["id"]))
    assert_stratified_replay_split(assignments)
    assert_same_rows(
        splits.assign_stratified_holdout(df.repartition(5), ["id"], bucket_bits=2),
        assignments,
    )
    assert (
        splits.assign_stratified_holdout(df, ["id"], share=Fraction(1))
        .filter("portion = 'training'")
        .isEmpty()
    )


def test_train_test_ratio_holds_across_id_ranges_and_classes(spark, sample_archive):
    rows = sorted(
        collect_records(preparation.train_test_split(spark, sample_archive)),
        key=lambda row: row["beat_id"],
    )
    assert len(rows) == len(read_rows(sample_archive, "beats"))
    for subset in (
        rows,
        rows[: len(rows) // 2],
        *([row for row in rows if row["label"] == label] for label in (0, 1)),
    ):
        assert_sampling_rate(0.75, (row["split"] == "train" for row in subset))


@pytest.mark.parametrize(
    "split", [lambda df: splits.split_rows(df, ["beat_id"]), splits.split_subjects]
)
def test_split_assignment_is_stable_under_filtering_and_repartitioning(
    spark, sample_archive, split
):
    beats_df = (
        Archive(spark, sample_archive)
        .table("beats")
        .select("beat_id", "subject_id", "label")
    )
    assert_same_rows(
        split(beats_df.filter("label = 0").repartition(7)),
        split(beats_df).filter("label = 0"),
    )


def test_keyless_split_assigns_duplicates_independently_regardless_of_partitioning(
    spark,
):
    value_col = when(col("id") % 3 > 0, col("id") % 100)
    df = spark.range(6000).select(
        value_col.alias("count"), create_map(lit("a"), array(value_col)).alias("row")
    )
    assignments = collect_records(splits.split_keyless(df, 0.6))
    assert_same_rows([list(row.values())[:2] for row in assignments], df)
    assert_same_rows(
        splits.split_keyless(df.repartition(7), 0.6, copies_per_task=16), assignments
    )
    assert collect_records(splits.split_keyless(df, 0.6, seed=1)) != assignments
    assert len({(row["count"], row["split"]) for row in assignments}) == 2 * 101
    assert_sampling_rate(
        0.6, (row["split"] == "train" for row in assignments if row["count"] is None)
    )


def test_keyless_split_preserves_all_valid_lines(spark, any_archive):
    split_df = preparation.split_keyless_rows(spark, any_archive)
    valid_lines_sql = f"FROM ({ingestion_sql.LINES_PARSED_BY_POSITION}) WHERE list_count(samples) = 187 AND label IN (0, 1)"
    assert_matches_sql(split_df.drop("split"), valid_lines_sql, any_archive)
    assert_sampling_rate(
        0.75, (row["split"] == "train" for row in collect_records(split_df))
    )


def test_subject_split_keeps_train_and_test_subjects_disjoint(spark, sample_archive):
    rows = collect_records(preparation.subject_split(spark, sample_archive))
    subject_splits = {
        (row["subject_id"], row["split"])
        for row in rows
        if row["subject_id"] is not None
    }
    null_subject_splits = [row["split"] for row in rows if row["subject_id"] is None]
    assert len(subject_splits) == len(dict(subject_splits))
    assert set(null_subject_splits) == {"train", "test"}
    assert_sampling_rate(
        0.75,
        (
            split == "train"
            for split in [*dict(subject_splits).values(), *null_subject_splits]
        ),
    )


@pytest.mark.parametrize("leak", ["label", "LABEL", "cohort", "subject_id"])
def test_assemble_features_rejects_non_sample_columns(spark, awkward_archive, leak):
    with pytest.raises(ValueError, match=leak):
        beats.assemble_features(
            Archive(spark, awkward_archive).table("beats"), ["t1", "t2", leak]
        )
