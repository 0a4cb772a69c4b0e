"""Tests for reading, writing and incrementally loading CSV files on disk, using synthetic data."""

import gzip

import pytest
from pyspark.sql.functions import substring_index

from beatwatch.operators import lines
from beatwatch.operators.frames import create_literal_df
from beatwatch.plans import ingestion
from beatwatch.sources import csv_files
from beatwatch.streaming.ingestion import load_csv_files
from tests.support.archives import CSV_HEADER, read_valid_beats, write_archive
from tests.support.compare import assert_same_rows, collect_records
from tests.support.streams import delete_last_commit

LINES_SCHEMA = "file_name string, line_no bigint, cohort string, line_text string"


def with_file_basenames(df):
    return df.withColumn("file_name", substring_index("file_name", "/", -1))


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_line_numbers_are_correct_across_file_splits(
    spark, tmp_path, configure, may_broadcast
):
    configure("spark.sql.files.maxPartitionBytes", 700)
    configure("spark.sql.files.openCostInBytes", 10)
    if not may_broadcast:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
    csv_lines = [
        "t1,t2,label",
        "",
        *(f"{i},{'0' * (i % 40)},1" for i in range(200)),
        "é,,",
    ]
    (tmp_path / "normal" / "nested").mkdir(parents=True)
    (tmp_path / "normal" / "unix.csv").write_text(
        "\n".join(csv_lines), encoding="utf-8"
    )
    (tmp_path / "normal" / "nested" / "packed.csv.gz").write_bytes(
        gzip.compress("\n".join(csv_lines).encode())
    )
    (tmp_path / "windows.csv").write_bytes(
        "".join(f"{text}\r\n" for text in csv_lines).encode("utf-8-sig")
    )

    actual_df = csv_files.read_lines(
        spark, {"normal": str(tmp_path / "normal"), "abnormal": str(tmp_path / "*.csv")}
    )
    cohort_by_file = {
        "unix.csv": "normal",
        "packed.csv.gz": "normal",
        "windows.csv": "abnormal",
    }
    expected = [
        (name, line_no, cohort, text)
        for name, cohort in cohort_by_file.items()
        for line_no, text in enumerate(csv_lines, start=1)
    ]
    assert_same_rows(with_file_basenames(actual_df), expected)


def test_parse_by_position_nulls_only_invalid_fields(spark):
    expected = {
        "1,2,1": ([1.0, 2.0], 1),
        '"1", 2 ,1.0': ([1.0, 2.0], 1),
        'x,"2",0': ([None, 2.0], 0),
        '"0,5",1e999,7': ([None, None], 7),
        "1": ([1.0, None], None),
        ",": ([None, None], None),
        "1,2,0.5,9": ([1.0, 2.0], None),
        "1,2,1" + ",3" * 30_000: ([1.0, 2.0], 1),
    }
    csv_lines = ["t2,t1,label", "  ", *expected]
    lines_df = create_literal_df(
        spark,
        [
            ("a.csv", line_no, "normal", text)
            for line_no, text in enumerate(csv_lines, start=1)
        ],
        LINES_SCHEMA,
    )
    parsed_rows = collect_records(lines.parse_by_position(lines_df, length=2))
    assert {
        row["line_text"]: (row["samples"], row["label"]) for row in parsed_rows
    } == expected


def test_export_writes_headers_and_exact_values_and_overwrites_previous_output(
    spark, sample_archive, awkward_archive, tmp_path
):
    for archive in (sample_archive, awkward_archive):
        ingestion.csv_export_cohorts(spark, archive, output=str(tmp_path))

    assert {path.name for path in tmp_path.glob("cohort=*")} == {
        "cohort=normal",
        "cohort=abnormal",
    }
    exported_beats = []
    for path in tmp_path.glob("*/*.csv"):
        header, *body = path.read_text().splitlines()
        assert header == CSV_HEADER
        exported_beats += [
            (list(map(float, fields[:-1])), int(fields[-1]))
            for fields in (line.split(",") for line in body)
        ]
    assert sorted(exported_beats) == sorted(read_valid_beats(awkward_archive))


def test_invalid_line_in_large_archived_file_is_quarantined_with_file_name_and_line_number(
    spark, awkward_archive, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    name = "2025/a b~*%=é.csv"
    valid_line = ",".join(["0.5"] * 187 + ["1"])
    csv_lines = {
        1: CSV_HEADER,
        **dict.fromkeys(range(2, 55_000), " "),
        7: valid_line,
        50_002: "cut short",
        60_000: valid_line,
    }
    archive = write_archive(
        tmp_path / "archive",
        awkward_archive,
        {
            "training_lines": [
                (name, line_no, "normal", csv_lines[line_no]) for line_no in csv_lines
            ]
        },
    )
    totals_df = ingestion.csv_incremental_load(
        spark, archive, output=str(tmp_path / "job")
    )
    assert_same_rows(totals_df, [(name, 2, 2, 1, 187.0)])
    assert len(list((tmp_path / "job" / "landing").rglob("part-*"))) == 1
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "job" / "lines")).select(
            "file_name", "line_no", "status"
        ),
        [(name, 7, "loaded"), (name, 50_002, "rejected"), (name, 60_000, "loaded")],
    )


def test_files_are_loaded_exactly_once_across_restarts(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    job_dir = tmp_path / "job"

    def write_landing_file(cohort, name, text):
        (landing_dir / f"cohort={cohort}").mkdir(parents=True, exist_ok=True)
        (landing_dir / f"cohort={cohort}" / name).write_text(text)

    def run_load():
        return load_csv_files(
            csv_files.stream_text(spark, str(landing_dir)), str(job_dir), length=2
        ).catch_up()

    assert run_load().isEmpty()
    write_landing_file("normal", "a.csv", "0,1,1\n0.5,0.25,0\n\n0.5,0.25,0\n")
    assert run_load().count() == 2
    write_landing_file("abnormal", "b.csv", "\n1,2,1.0\n1,?,1\n")
    run_load()
    delete_last_commit(job_dir)
    assert_same_rows(
        with_file_basenames(run_load()).select(
            "file_name", "line_no", "cohort", "status", "samples", "label", "reason"
        ),
        [
            ("a.csv", 2, "normal", "loaded", [0.5, 0.25], 0, None),
            ("a.csv", 4, "normal", "loaded", [0.5, 0.25], 0, None),
            ("b.csv", 2, "abnormal", "loaded", [1.0, 2.0], 1, None),
            ("b.csv", 3, "abnormal", "rejected", None, None, "invalid_sample"),
        ],
    )
