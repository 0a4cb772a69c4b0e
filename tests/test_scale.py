"""Tests for scalability on large and skewed data: query plan shape and row distribution across partitions."""

import random
import re
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id, when

from beatwatch.operators import joins, ordered, recordings, stretches
from beatwatch.operators.frames import create_literal_df, create_empty_df
from beatwatch.operators.lines import validate_by_position, rejected_lines
from beatwatch.plans import evaluation, ingestion, preparation, profiling, scoring
from beatwatch.sources.archive import Archive
from beatwatch.streaming import patients
from beatwatch.streaming.serving import select_predictions, score_messages
from tests.support import plain
from tests.support.archives import MIDNIGHT
from tests.support.compare import assert_same_rows, collect_records


@pytest.fixture
def no_small_tables(monkeypatch):
    """Treat the sample tables as large, so they are not repartitioned across cores on read."""
    monkeypatch.setattr("beatwatch.sources.archive.SMALL_TABLE_BYTES", 1)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and another third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(9000).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(400).select(
        col("id").alias("key"), col("id").cast("string").alias("name")
    )


def max_partition_fraction(df):
    partition_ids = [
        row["task"]
        for row in collect_records(df.withColumn("task", spark_partition_id()))
    ]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.usefixtures("no_small_tables")
def test_serving_parses_and_scores_once_without_shuffle_or_python_udf(
    spark, sample_archive, plan_of
):
    archive = Archive(spark, sample_archive)
    predictions_df = select_predictions(
        score_messages(archive.messages(), archive.logistic())
    )
    plan = plan_of(
        predictions_df.filter("score > 0.9 AND label = 1 AND topic = 'ecg_data_normal'")
    )
    assert (plan.count("from_json("), plan.count("EXP(")) == (1, 1)
    assert "EqualTo(topic,ecg_data_normal)" in plan
    assert "Exchange" not in plan and "Python" not in plan


def test_payload_column_is_pruned_before_scoring(spark, sample_archive, plan_of):
    archive = Archive(spark, sample_archive)
    plan = plan_of(patients._score_sends(archive.messages(), archive.logistic()))
    plan_after_parsing = plan[: plan.index("malformed")]
    assert "EXP(" in plan_after_parsing and "payload#" not in plan_after_parsing
    assert (plan.count("sha2("), plan.count("regexp_replace(")) == (1, 1)


@pytest.mark.usefixtures("no_small_tables")
def test_csv_lines_are_parsed_once_without_shuffle(spark, sample_archive, plan_of):
    plan = plan_of(
        rejected_lines(
            validate_by_position(Archive(spark, sample_archive).lines("training_lines"))
        )
    )
    assert plan.count("from_csv(") == 1
    assert "Exchange" not in plan


@pytest.mark.usefixtures("no_small_tables")
@pytest.mark.parametrize(
    "job",
    [
        ingestion.message_decode,
        ingestion.message_encode,
        scoring.score_logistic,
        scoring.score_forest,
        scoring.explain_high_risk_beats,
        preparation.subject_split,
    ],
)
def test_decoding_scoring_and_splitting_need_no_shuffle(
    spark, sample_archive, plan_of, job
):
    assert "Exchange" not in plan_of(job(spark, sample_archive))


def test_all_models_share_one_scan_and_one_arrow_transfer(
    spark, sample_archive, plan_of
):
    plan = plan_of(evaluation.score_calibration(spark, sample_archive))
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)
    assert "In(label, [0,1])" in plan
    assert "SinglePartition" not in plan and "NestedLoop" not in plan


def test_exact_auc_uses_two_exchanges_without_global_sort(
    spark, sample_archive, plan_of
):
    plan = plan_of(evaluation.evaluation_report(spark, sample_archive))
    assert (
        plan.count("Exchange") == 2
        and "rangepartitioning" not in plan
        and "SinglePartition" not in plan
    )


def test_quantile_bands_merge_sketches_in_one_shuffle_without_python_udf(
    spark, sample_archive, plan_of
):
    plan = plan_of(profiling.class_quantile_bands(spark, sample_archive))
    assert plan.count("Exchange") == 1 and "partial_kll_sketch" in plan
    assert "Python" not in plan and "Arrow" not in plan


def test_raw_samples_pass_through_exactly_one_exchange(
    spark, sample_archive, as_on_a_cluster, capsys
):
    tables = map(
        Archive(spark, sample_archive).table,
        ("lead_signals", "beat_windows", "subjects"),
    )
    jobs = (
        preparation.signal_crop,
        preparation.signal_pad_to_length,
        scoring.score_raw_recordings,
    )
    for result_df in (
        recordings.build_study_beats(*tables),
        *(job(spark, sample_archive) for job in jobs),
    ):
        result_df.explain("formatted")
        exchanges = re.findall(r"\) \w*Exchange\nInput .*", capsys.readouterr().out)
        assert (
            sum(
                bool(re.search(r"\bsamples#|first#", node.split(":", 1)[1]))
                for node in exchanges
            )
            == 1
        ), exchanges


def test_crop_distributes_skewed_record_across_partitions(spark, as_on_a_cluster):
    signals_df = create_literal_df(
        spark,
        [(1, 1, [0.0] * 50)] * 2,
        "signal_id bigint, record_id bigint, samples array<double>",
    )
    windows_df = spark.range(3000).selectExpr(
        "id AS window_id", "1L AS record_id", "0 AS start_sample", "2 AS n_samples"
    )
    cropped_df = recordings.crop(signals_df, windows_df, windows_per_share=30)
    assert cropped_df.count() == 3000 and max_partition_fraction(cropped_df) < 0.25


@pytest.mark.parametrize("windows_fit", [True, False])
def test_downsampling_precedes_single_exchange_only_when_windows_are_broadcast(
    spark, sample_archive, capsys, monkeypatch, windows_fit
):
    if not windows_fit:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    preparation.signal_pad_to_length(spark, sample_archive).explain("formatted")
    plan = capsys.readouterr().out
    (exchange,) = re.finditer(r"\) \w*Exchange\nInput .*\b(samples|first)#", plan)
    assert (plan.index("transform(sequence(") < exchange.start()) == windows_fit


def test_crop_distributes_skewed_record_and_downsamples_others_before_shuffle(
    spark, configure, plan_of
):
    # Simulate large tables by disabling partition coalescing and automatic broadcast joins.
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", 0)
    rows = [(i, i, [0.0] * 50) for i in (1, 2)] * 2
    signals_df = create_literal_df(
        spark, rows, "signal_id bigint, record_id bigint, samples array<double>"
    )
    exprs = (
        "id AS window_id",
        "IF(id < 3000, 1L, 2L) AS record_id",
        "0 AS start_sample",
        "20 AS n_samples",
    )
    beats_df = recordings.crop(
        signals_df, spark.range(3010).selectExpr(*exprs), windows_per_share=30, factor=8
    )
    assert re.search(r"hashpartitioning\(signal_id#\w+, window_id#", plan_of(beats_df))
    assert beats_df.count() == 3010 and max_partition_fraction(beats_df) < 0.25


def test_unused_sample_columns_are_pruned(spark, sample_archive, plan_of):
    assert "t1#" not in plan_of(preparation.train_test_split(spark, sample_archive))
    assert "samples" not in plan_of(profiling.diagnosis_profile(spark, sample_archive))


def test_join_with_empty_table_is_optimized_away(spark, skewed, plan_of):
    assert "Join" not in plan_of(
        create_empty_df(spark, "key bigint, name string").join(skewed, "key", "full")
    )


def test_lookup_is_broadcast_only_when_estimated_size_is_within_limit(
    skewed, lookup, plan_of, monkeypatch
):
    assert "salt" not in plan_of(
        joins.join_lookup(skewed, lookup, ["key"], spread_by="id")
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", joins.estimate_size_bytes(lookup))
    large_lookup_df = lookup.withColumn("name", repeat("name", 2))
    assert "salt" in plan_of(
        joins.join_lookup(skewed, large_lookup_df, ["key"], spread_by="id")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(
    skewed, lookup, as_on_a_cluster, configure, how
):
    configure("spark.sql.shuffle.partitions", 40)
    unsalted_df = skewed.join(lookup, "key", how)
    salted_df = joins.salted_join(skewed, lookup, ["key"], spread_by="id", how=how)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        max_partition_fraction(salted_df)
        < 0.12
        < 0.33
        < max_partition_fraction(unsalted_df)
    )


def test_salted_join_preserves_columns_that_collide_with_internal_names(skewed, lookup):
    df = skewed.withColumns(
        dict.fromkeys(("salt", "n_salts", "whole_key", "n_rows"), lit("mine"))
    )
    assert_same_rows(
        joins.salted_join(df, lookup, ["key"], spread_by="id"), df.join(lookup, "key")
    )


@pytest.mark.parametrize(
    "nested", ["struct(s)", "struct(struct(array(s)))", "array(struct(s))", "map(1, s)"]
)
def test_broadcast_size_estimate_includes_nested_values(spark, nested):
    strings_df = spark.range(10).select(repeat(lit("x"), 1000).alias("s"))
    assert (
        10_000
        < joins.estimate_size_bytes(strings_df.selectExpr(f"{nested} AS nested"))
        < 12_000
    )


def test_running_totals_split_large_groups_into_ranges(skewed, as_on_a_cluster):
    assert (
        max_partition_fraction(ordered.with_range_no(skewed, ["key"], desc("id"))) < 0.2
    )
    rows = collect_records(
        ordered.with_running_totals(skewed, ["key"], desc("id"), ["id"])
    )
    assert len(rows) == 9000
    for key in (0, None, 7):
        group = sorted(
            (row for row in rows if row["key"] == key), key=lambda row: -row["id"]
        )
        assert [row["running_id"] for row in group] == list(
            accumulate(row["id"] for row in group)
        )
        assert {row["total_id"] for row in group} == {group[-1]["running_id"]}


def test_range_assignment_is_stable_when_lost_shuffle_output_is_recomputed(
    spark, skewed, as_on_a_cluster
):
    partitioned_df = ordered.with_range_no(skewed.distinct(), ["key"], col("id"))
    expected = partitioned_df.collect()
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(partitioned_df.collect(), expected)


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed, plan_of):
    top_df = ordered.top_n_per_group(skewed, ["key"], [desc("id")], 2)
    assert plan_of(top_df).count("2, Partial") == 2
    assert_same_rows(top_df.filter("key = 0"), [(8997, 0, 1), (8994, 0, 2)])


@pytest.mark.parametrize("min_beats", [1, 5])
def test_blockwise_episode_detection_matches_full_history_reference(
    spark, as_on_a_cluster, min_beats
):
    rng = random.Random(min_beats)
    beats = []
    for subject_id, healthy_fraction in enumerate([0.0, 0.002, 0.05, 0.3, 0.9]):
        sent_at = MIDNIGHT
        for _ in range(3000):
            sent_at += timedelta(
                seconds=rng.choices([0, 2, 20, 60, 61, 700], [60, 200, 100, 40, 1, 1])[
                    0
                ]
            )
            beats.append(
                (
                    subject_id,
                    sent_at,
                    rng.choice([0.1, 0.5]) if rng.random() < healthy_fraction else 0.8,
                )
            )
    scored_df = create_literal_df(
        spark, beats, "subject_id bigint, sent_at timestamp, score double"
    )
    assert_same_rows(
        stretches.find_episodes(scored_df, min_beats),
        plain.find_episodes(beats, min_beats),
    )
