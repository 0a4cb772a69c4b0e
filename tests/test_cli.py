"""End-to-end CLI tests using files on disk and synthetic three-sample beats."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel

from beatwatch.cli import main
from beatwatch.plans.catalogue import JOBS
from beatwatch.sources.archive import Archive
from beatwatch.sources.model_store import load_model, save_model

BEATS_PER_FILE = 40


def run(command, *args, **options):
    flags = [
        token
        for name, value in options.items()
        for token in (f"--{name.replace('_', '-')}", str(value))
    ]
    main([command, *args, *flags])


@pytest.fixture
def files(spark, tmp_path):
    rng = random.Random(0)
    for label, cohort in enumerate(["normal", "abnormal"]):
        beats = [
            f"{rng.gauss(label, 0.1)},{rng.random()},0.0,{label}.0"
            for _ in range(BEATS_PER_FILE)
        ]
        (tmp_path / f"{cohort}.csv").write_text(
            "\n".join(["t1,t2,t3,label", *beats, "0.5,n/a,0.0,1"])
        )
    return {"normal": tmp_path / "normal.csv", "abnormal": tmp_path / "abnormal.csv"}


def test_train_then_publish_then_serve(spark, files, tmp_path, capsys):
    model_dir = tmp_path / "model"
    broker_dir = tmp_path / "topics"
    train_options = {
        "classifier": "forest",
        "n_trees": 31,
        "max_depth": 2,
        "train_share": 1,
        "seed": 7,
    }
    run(
        "train",
        **files,
        **train_options,
        length=3,
        model=model_dir,
        rejects=tmp_path / "rejects",
    )
    assert re.search(rf"n_rows +\| {2 * BEATS_PER_FILE} ", capsys.readouterr().out)
    trees = load_model(spark, str(model_dir)).trees
    assert len(trees.roots) == 31 and trees.depth <= 2
    assert [
        row.line_no for row in spark.read.parquet(str(tmp_path / "rejects")).collect()
    ] == [BEATS_PER_FILE + 2] * 2

    run("publish", **files, broker=broker_dir)
    run(
        "serve",
        broker=broker_dir,
        model=model_dir,
        output=tmp_path / "served",
        until="caught-up",
    )
    results_df = spark.read.parquet(str(tmp_path / "served" / "results"))
    assert results_df.filter("prediction = label").count() == 2 * BEATS_PER_FILE
    assert results_df.filter("reason = 'invalid_sample'").count() == 2

    console_options = {
        "sink": "console",
        "topics": "ecg_data_normal",
        "until": "drained",
        "interval": 0.1,
    }
    run(
        "serve",
        broker=broker_dir,
        model=model_dir,
        output=tmp_path / "shown",
        **console_options,
    )
    stdout = capsys.readouterr().out
    assert "ecg_data_normal" in stdout and "ecg_data_abnormal" not in stdout


def test_system_command_runs_end_to_end(spark, files, tmp_path):
    replay_files = {f"replay_{cohort}": path for cohort, path in files.items()}
    folders = {name: tmp_path / name for name in ("model", "broker", "output")}
    run(
        "system",
        "--topics",
        "well",
        "ill",
        **files,
        **replay_files,
        **folders,
        length=3,
    )
    results_df = spark.read.parquet(str(tmp_path / "output" / "results"))
    topic_counts_df = (
        results_df.filter("prediction = label").groupBy("topic", "label").count()
    )
    assert sorted(topic_counts_df.collect()) == [
        ("ill", 1, BEATS_PER_FILE),
        ("well", 0, BEATS_PER_FILE),
    ]


def test_publish_accepts_custom_topics_and_subject_id(spark, files, tmp_path):
    run(
        "publish",
        "--topics",
        "bed-4",
        "bed-4",
        **files,
        subject_id=17,
        broker=tmp_path / "topics",
    )
    published_df = spark.read.parquet(str(tmp_path / "topics"))
    assert published_df.select("topic", "subject_id").distinct().collect() == [
        ("bed-4", 17)
    ]


def test_train_rejects_option_for_different_classifier(files, tmp_path):
    with pytest.raises(SystemExit, match="has no setting --n-trees"):
        run("train", **files, n_trees=5, model=tmp_path / "model")


def test_promotes_only_better_challenger_and_exports_champion(
    spark, sample_archive, tmp_path
):
    live_model = Archive(spark, sample_archive).logistic()
    model_dir = str(tmp_path / "served")
    save_model(
        spark, replace(live_model, coefficients=-live_model.coefficients), model_dir
    )
    beats_path = f"{sample_archive}/beats.parquet"
    run(
        "promote",
        "--hidden",
        "4",
        "3",
        beats=beats_path,
        model=model_dir,
        classifier="mlp",
        max_iterations=25,
        block_size=64,
    )
    run(
        "promote",
        beats=beats_path,
        model=model_dir,
        classifier="forest",
        n_trees=1,
        max_depth=0,
    )
    run("export", model=model_dir, to=tmp_path / "exported")
    assert PipelineModel.load(str(tmp_path / "exported")).stages[-1].getLayers() == [
        187,
        4,
        3,
        2,
    ]


def test_train_fails_without_valid_lines(files, tmp_path):
    with pytest.raises(SystemExit, match="no line can be trained on"):
        run("train", **files, model=tmp_path / "model")


def test_load_ingests_files_from_landing_directory(spark, files, tmp_path):
    run(
        "load",
        landing=tmp_path,
        output=tmp_path / "_loaded",
        length=3,
        until="caught-up",
    )
    assert (
        spark.read.parquet(
            str(tmp_path / "_loaded" / "lines" / "status=loaded")
        ).count()
        == 2 * BEATS_PER_FILE
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("warn", "warnings"),
        ("learn", "predictions"),
        ("watch metrics", "metrics"),
        ("watch lag", "lag"),
    ],
)
def test_streaming_commands_write_output_tables(
    spark, awkward_archive, tmp_path, command, table
):
    options = (
        {"subjects": f"{awkward_archive}/subjects.parquet"} if command == "warn" else {}
    )
    run(
        *command.split(),
        broker=f"{awkward_archive}/topic_messages.parquet",
        model=f"{awkward_archive}/logistic_models.parquet",
        model_name="logistic_live",
        start="2025-03-04T00:00",
        output=tmp_path,
        until="caught-up",
        **options,
    )
    assert not spark.read.parquet(
        *map(str, (tmp_path / table).rglob("part-*.parquet"))
    ).isEmpty()


def test_show_prints_streaming_output_table(spark, awkward_archive, tmp_path, capsys):
    run(
        "watch",
        "activity",
        broker=f"{awkward_archive}/topic_messages.parquet",
        output=tmp_path,
        until="caught-up",
    )
    run("show", str(tmp_path / "activity"), rows=2)
    assert capsys.readouterr().out.count("|2025-03-0") == 2


def test_jobs_can_be_listed_and_run_by_name(spark, awkward_archive, tmp_path, capsys):
    run("jobs")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    run(
        "job",
        "csv_reject_lines",
        archive=awkward_archive,
        output=tmp_path / "files",
        result=tmp_path / "result",
    )
    counts = {
        spark.read.parquet(str(tmp_path / name)).count() for name in ("files", "result")
    }
    assert len(counts) == 1 and counts != {0}
