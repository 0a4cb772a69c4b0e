"""Build small test archives with edge-case rows. All patients, signals and corrupted values are synthetic."""

from __future__ import annotations

import json
import math
import random
import shutil
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SAMPLES_PER_BEAT = 187
SAMPLE_COLUMNS = [f"t{position}" for position in range(1, SAMPLES_PER_BEAT + 1)]
CSV_HEADER = ",".join([*SAMPLE_COLUMNS, "label"])
NORMAL = "ecg_data_normal"
ABNORMAL = "ecg_data_abnormal"
MIDNIGHT = datetime(2025, 3, 4, tzinfo=UTC)
SKEWED_SUBJECT_ID = 1

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_LINES_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "line_no": pa.int64(),
        "cohort": pa.string(),
        "line_text": pa.string(),
    }
)
SCHEMAS = {
    "beats": pa.schema(
        {"beat_id": pa.int64(), "subject_id": pa.int64(), "cohort": pa.string()}
        | dict.fromkeys(SAMPLE_COLUMNS, pa.float64())
        | {"label": pa.int64()}
    ),
    "training_lines": _LINES_SCHEMA,
    "replay_lines": _LINES_SCHEMA,
    "topic_messages": pa.schema(
        {"topic": pa.string()}
        | dict.fromkeys(["partition_no", "msg_offset", "subject_id"], pa.int64())
        | {
            "sent_at": _TIMESTAMP_TYPE,
            "arrived_at": _TIMESTAMP_TYPE,
            "payload": pa.binary(),
        }
    ),
    "subjects": pa.schema(
        {
            "subject_id": pa.int64(),
            "diagnosis": pa.string(),
            "sex": pa.string(),
            "age": pa.int32(),
        }
    ),
    "lead_signals": pa.schema(
        dict.fromkeys(["signal_id", "record_id", "subject_id"], pa.int64())
        | {
            "lead_name": pa.string(),
            "recorded_at": _TIMESTAMP_TYPE,
            "samples": pa.list_(pa.float64()),
        }
    ),
    "beat_windows": pa.schema(
        {
            "window_id": pa.int64(),
            "record_id": pa.int64(),
            "start_sample": pa.int32(),
            "n_samples": pa.int32(),
        }
    ),
}

INVALID_NUMBERS = [
    "",
    " ",
    "n/a",
    "NaN",
    "Inf",
    "-Infinity",
    "1e999",
    "1f",
    "2d",
    "0x1p3",
]
INVALID_NUMBERS += ["1 2", "0.4.1", "−0.2", "٣", "e"]
EDGE_CASE_NUMBERS = [" 0.5 ", "+.5", "1.", "-0.0", "5E-1", "1e-999", "000.25", "1.5"]
RAW_LABELS = [
    "0",
    "1",
    "1.0",
    " 0 ",
    "1.000e+00",
    "-0",
    "1.7",
    "2",
    "-1",
    "yes",
    "",
    "1e30",
]


def to_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def write_archive(
    folder: Path,
    models_archive: str,
    tables: Mapping[str, Sequence[Sequence]],
    n_files: int = 3,
) -> str:
    """Write each table as a directory of ``n_files`` Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        (folder / f"{name}.parquet").mkdir(parents=True)
        for file_no in range(n_files):
            part = to_table(name, tables.get(name, [])[file_no::n_files])
            pq.write_table(part, folder / f"{name}.parquet" / f"part-{file_no}.parquet")
    for model_file in Path(models_archive).glob("*_models.parquet"):
        shutil.copyfile(model_file, folder / model_file.name)
    return str(folder)


def read_rows(archive: str, table: str) -> list[dict]:
    return pq.read_table(f"{archive}/{table}.parquet").to_pylist()


def read_valid_beats(archive: str) -> list[tuple[list[float], int]]:
    """Return ``(samples, label)`` for each beat with finite samples and a binary label."""
    beats = (
        ([row[name] for name in SAMPLE_COLUMNS], row["label"])
        for row in read_rows(archive, "beats")
    )
    return [
        (samples, label)
        for samples, label in beats
        if label in (0, 1)
        and all(value is not None and math.isfinite(value) for value in samples)
    ]


def make_payload(samples: Sequence[float], **fields: object) -> bytes:
    return json.dumps(
        dict(zip(SAMPLE_COLUMNS, map(str, samples))) | fields, ensure_ascii=False
    ).encode()


def make_edge_case_tables(seed_archive: str) -> dict[str, list]:
    """Mix realistic beats from ``seed_archive`` with invalid rows, ties, duplicates and boundary values."""
    rng = random.Random(7)
    seed_beats = read_valid_beats(seed_archive)[:90]
    signals, windows = _make_recordings(rng)
    return {
        "beats": _make_beats(rng, seed_beats),
        "training_lines": _make_csv_lines(rng, seed_beats, "training"),
        "replay_lines": _make_csv_lines(rng, seed_beats, "replay"),
        "topic_messages": _make_messages(rng, seed_beats),
        "subjects": _make_subjects(),
        "lead_signals": signals,
        "beat_windows": windows,
    }


def _replace_at(values: Sequence, index: int, value: object) -> list:
    return [*values[:index], value, *values[index + 1 :]]


def _make_subjects() -> list[tuple]:
    return [
        (SKEWED_SUBJECT_ID, "Myocardial infarction", "female", 70),
        (2, "  HEALTHY control ", " Male ", 39),
        (3, "Myocardial infarction (suspected)", "", 0),
        (4, None, None, None),
        (5, "  ", "FEMALE", -4),
        (6, "myocardial infarction", "male", 100),
        (-7, "Unknown", "male", 9),
        (8, "Healthy control", "female", 79),
    ]


def _make_beats(rng: random.Random, seed_beats: list) -> list[tuple]:
    template = seed_beats[0][0]
    beats = [*seed_beats, *[(template, 1)] * 25, *[(template, 0)] * 15]
    beats += [
        (_replace_at(template, i, invalid), 1)
        for i in (0, 90, 186)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    beats += [
        ([0.0] * SAMPLES_PER_BEAT, 0),
        ([-0.0] * SAMPLES_PER_BEAT, 1),
        ([None] * SAMPLES_PER_BEAT, 0),
        ([0.0] * 186 + [None], 1),
    ]
    beats += [
        (_replace_at(template, 5, 1 / 3), 1),
        (_replace_at(template, 6, 1e-300), 0),
        (_replace_at(template, 7, -2.5), 0),
    ]
    beats += [(template, label) for label in (None, -1, 2, 2**40)]
    subject_ids = [SKEWED_SUBJECT_ID] * 5 + [None, None, 2, 3, 4, 5, 6, -7, 99]
    return [
        (
            beat_id,
            rng.choice(subject_ids),
            rng.choice(["normal", "abnormal"]),
            *samples,
            label,
        )
        for beat_id, (samples, label) in zip(
            rng.sample(range(-50, 500), len(beats)), beats
        )
    ]


def _make_csv_lines(rng: random.Random, seed_beats: list, source: str) -> list[tuple]:
    def make_row() -> list[str]:
        samples, label = rng.choice(seed_beats)
        return [*map(str, samples), str(label)]

    def make_body(n_valid: int) -> list[list[str]]:
        rows = [make_row() for _ in range(n_valid)]
        rows += [
            rows[0],
            rows[0],
            [""],
            ["  "],
            ["", ""],
            CSV_HEADER.split(","),
            make_row()[:100],
            make_row()[:-1],
        ]
        rows += [
            _replace_at(make_row(), rng.randrange(SAMPLES_PER_BEAT), text)
            for text in [*INVALID_NUMBERS, *EDGE_CASE_NUMBERS, '"0,5"']
        ]
        rows += [_replace_at(make_row(), SAMPLES_PER_BEAT, text) for text in RAW_LABELS]
        rows += [
            [f'"{field}"' for field in make_row()],
            [*make_row(), '"say ""é"", then rest"'],
            [*make_row(), "0.25", "0", "1"],
        ]
        return rows

    files = {
        ("normal", "plain.csv"): [CSV_HEADER.split(","), *make_body(60)],
        ("abnormal", "label first, 再測定 100%.csv"): [
            row[-1:] + row[:-1] for row in [CSV_HEADER.split(","), *make_body(3)]
        ],
        ("abnormal", "repeats/names=3.csv"): [
            [*SAMPLE_COLUMNS, '"label"', "t2", "label", "t2"],
            *make_body(3),
        ],
        ("normal", "upper.csv"): [CSV_HEADER.upper().split(","), make_row()],
        ("abnormal", "unlabelled.csv"): [SAMPLE_COLUMNS, make_row()[:-1], make_row()],
        ("normal", "spaced.csv"): [[" t1", *SAMPLE_COLUMNS[1:], "label"], make_row()],
        ("normal", "empty header.csv"): [[""], make_row()],
        ("abnormal", "only header.csv"): [CSV_HEADER.split(",")],
        ("abnormal", "no header.csv"): [None, make_row(), None, make_row()],
    }
    return [
        (f"{source}/{name}", line_no, cohort, ",".join(row))
        for (cohort, name), rows in files.items()
        for line_no, row in enumerate(rows, start=1)
        if row is not None
    ]


def _make_messages(rng: random.Random, seed_beats: list) -> list[tuple]:
    template = seed_beats[0][0]
    valid_payload = make_payload(template, label="1")
    edge_cases = [
        None,
        b"",
        b"  ",
        b"null",
        b"17",
        b"[]",
        b"{}",
        b"\xff\xfe",
        valid_payload[:-1],
        valid_payload[:400],
        b"[" + valid_payload + b"]",
    ]
    edge_cases += [
        valid_payload + b" x",
        valid_payload + valid_payload,
        b" " + valid_payload + b"\n",
        valid_payload[:-1] + b', "note": "\xff"}',
    ]
    edge_cases += [
        valid_payload[:-1] + b', "t1": "n/a"}',
        b'{"t1": "n/a", ' + valid_payload[1:],
        valid_payload.upper(),
        make_payload(template[:-1]),
    ]
    edge_cases += [
        make_payload(template, t9=value)
        for value in [
            *INVALID_NUMBERS,
            *EDGE_CASE_NUMBERS,
            None,
            True,
            0.25,
            1,
            [0.5],
            {},
        ]
    ]
    edge_cases += [
        make_payload(template, label=value)
        for value in [*RAW_LABELS, " ", None, 1, 0.0, False]
    ]
    edge_cases += [
        make_payload(template, t3="n/a", t8=None),
        make_payload(template, note={"text": "} é"}),
    ]

    abnormal_beats = [beat for beat in seed_beats if beat[1] == 1]
    messages = []
    for subject_id, n_messages in (
        (SKEWED_SUBJECT_ID, 130),
        (2, 40),
        (4, 25),
        (99, 25),
        (None, 15),
    ):
        sent_at = MIDNIGHT - timedelta(minutes=11)
        for _ in range(n_messages):
            sent_at += timedelta(
                seconds=rng.choices(
                    [0, 2, 30, 60, 60.000001, 900], [3, 20, 8, 4, 1, 1]
                )[0]
            )
            samples, label = rng.choice(
                abnormal_beats if rng.random() < 0.8 else seed_beats
            )
            messages.append(
                (
                    rng.choice([NORMAL, ABNORMAL]),
                    subject_id,
                    sent_at,
                    make_payload(samples, label=str(label)),
                )
            )
    messages += [(*rng.choice(messages)[:3], payload) for payload in edge_cases]
    messages += [
        (NORMAL, 6, MIDNIGHT + timedelta(hours=9), None),
        (NORMAL, 8, MIDNIGHT, valid_payload),
    ]
    messages += [*rng.sample(messages, 20), *[messages[3]] * 30]

    delays = [
        timedelta(seconds=seconds)
        for seconds in (-0.0015, 0, 0.2, 0.9, 60, 60.001, 5000)
    ]
    arrivals = sorted(
        ((message[2] + rng.choice(delays), message) for message in messages),
        key=lambda arrival: arrival[0],
    )
    offsets = {
        (topic, partition): count(partition * 5_000_000_000)
        for topic in (NORMAL, ABNORMAL)
        for partition in range(2)
    }
    rows = [
        (
            NORMAL,
            7,
            3,
            2,
            MIDNIGHT - timedelta(hours=5),
            MIDNIGHT - timedelta(hours=5),
            valid_payload,
        )
    ]
    for arrived_at, (topic, subject_id, sent_at, payload) in arrivals:
        partition_no = rng.randrange(2)
        rows.append(
            (
                topic,
                partition_no,
                next(offsets[topic, partition_no]),
                subject_id,
                sent_at,
                arrived_at,
                payload,
            )
        )
    return rows


def _make_recordings(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def make_waveform(n_samples: int) -> list[float]:
        return [
            round(math.sin(i / 40) + rng.gauss(0, 0.2), 3) for i in range(n_samples)
        ]

    waveforms = [make_waveform(2000) for _ in range(3)] + [
        None,
        [],
        [0.5],
        [1.0] * 900,
        [None] * 20,
        make_waveform(9),
    ]
    waveforms += [
        _replace_at(make_waveform(1700), 16, math.inf),
        _replace_at(make_waveform(1700), 1600, -math.inf),
    ]
    waveforms += [
        [
            None,
            math.nan,
            *make_waveform(300),
            *[math.nan] * 30,
            None,
            *make_waveform(600),
            None,
        ]
    ]
    leads = ["II"] * 4 + [" ii "] * 3 + ["III", "aVR", "", None]
    ids = count()
    signals = [
        (next(ids), record_id, subject_id, rng.choice(leads), MIDNIGHT, samples)
        for record_id, subject_id in enumerate(
            [SKEWED_SUBJECT_ID, SKEWED_SUBJECT_ID, 2, 3, None, 99]
        )
        for samples in waveforms
    ]
    spans = [
        (0, 1496),
        (0, 1497),
        (3, 800),
        (8, 1),
        (890, 600),
        (1999, 5),
        (2000, 5),
        (5, 2**31 - 1),
        (2**31 - 1, 9),
    ]
    spans += [(-1, 100), (None, 100), (10, 0), (10, None), (10, -5)]
    windows = [
        (next(ids), record_id, *span)
        for record_id in (0, 2, 3, 4, 77)
        for span in spans
    ]
    return signals + signals[:7] * 2, windows + windows[:5]
