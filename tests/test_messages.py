"""Tests for message encoding, publishing and decoding. The malformed payloads are synthetic."""

import json
import math
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from beatwatch.operators import messages
from beatwatch.operators.frames import create_literal_df
from beatwatch.plans import ingestion, system
from beatwatch.sources.topics import (
    MESSAGE_COLUMNS,
    KafkaTopics,
    TopicFolder,
    from_kafka_records,
    route_to_topics,
    to_kafka_records,
)
from tests.support import plain
from tests.support.archives import (
    ABNORMAL,
    SAMPLES_PER_BEAT,
    MIDNIGHT,
    SAMPLE_COLUMNS,
    NORMAL,
    read_rows,
)
from tests.support.compare import assert_same_rows, collect_records

MALFORMED = plain.DecodedMessage(reason="malformed")

TWO_SAMPLE_PAYLOADS = {
    b'{"t1":"0.5","t2":"1e-3","label":"1"}': plain.DecodedMessage([0.5, 0.001], 1),
    b'{"t2":0,"extra":{"t1":"}"},"label":0,"t1":0.5}\r\n': plain.DecodedMessage(
        [0.5, 0.0], 0
    ),
    b'{"t1":"0.5","t2":"0","label":"1.000e+00"}': plain.DecodedMessage([0.5, 0.0], 1),
    b'{"\\u00741":"\\u0031","t2":"x","t2":"2"}': plain.DecodedMessage([1.0, 2.0]),
    b'{"t1":"1","t2":"2","unparsed":"a field like any other"}': plain.DecodedMessage(
        [1.0, 2.0]
    ),
    b'{"t1":"0.5","t2":"0","label":"1.7"}': plain.DecodedMessage(
        reason="invalid_label"
    ),
    b'{"t1":"abc"}': plain.DecodedMessage(sample_no=2, reason="missing_sample"),
    b'{"T1":"0.5","T2":"0"}': plain.DecodedMessage(
        sample_no=1, reason="missing_sample"
    ),
    b'{"t1":"1","t2":"2","t2":null}': plain.DecodedMessage(
        sample_no=2, reason="missing_sample"
    ),
    b'{"t1":"1","t2":1e999}': plain.DecodedMessage(
        sample_no=2, reason="invalid_sample"
    ),
    b'{"t1":"\\t1","t2":"NaN"}': plain.DecodedMessage(
        sample_no=1, reason="invalid_sample"
    ),
    b'{"t1":NaN,"t2":"0"}': MALFORMED,
    b"{'t1':'1','t2':'2'}": MALFORMED,
    b'{"t1":"1","t2":"2",}': MALFORMED,
    b'{"t1":"1","t2":"2"}}': MALFORMED,
    b'{"t1":"1","t2":"2"}] }': MALFORMED,
    b'{"t1":"1","t2":"2"},"more":{}': MALFORMED,
    b'{"t1":"1","t2":"2","note":"\\q"}': MALFORMED,
    b'{"t1":"1","t2":"2","note":"\xc3"}': MALFORMED,
    '{"t1":"1","t2":"2"}'.encode("utf-16"): MALFORMED,
    None: MALFORMED,
}


def decode_payloads(spark, payloads, length, **options):
    payloads_df = create_literal_df(
        spark, enumerate(payloads), "row_no int, payload binary"
    )
    decoded = sorted(
        collect_records(messages.decode(payloads_df, length, **options)),
        key=lambda row: row["row_no"],
    )
    return [
        plain.DecodedMessage(*(row[name] for name in plain.DecodedMessage._fields))
        for row in decoded
    ]


def test_decode_returns_expected_values_or_rejection_reason(spark):
    assert (
        dict(zip(TWO_SAMPLE_PAYLOADS, decode_payloads(spark, TWO_SAMPLE_PAYLOADS, 2)))
        == TWO_SAMPLE_PAYLOADS
    )


def test_decode_matches_json_module(spark, awkward_archive):
    payloads = [row["payload"] for row in read_rows(awkward_archive, "topic_messages")]
    assert decode_payloads(spark, payloads, SAMPLES_PER_BEAT) == [
        plain.decode(payload, SAMPLES_PER_BEAT) for payload in payloads
    ]


def test_decode_matches_json_module_on_truncated_and_mutated_payloads(spark):
    original = '{"t1": "0.5", "x": [1, "é"], "t2": -2e1, "label": "1"}'.encode()
    payloads = [original[:pos] for pos in range(len(original))]
    replacements = [b"", *(bytes([byte]) for byte in b'"\\{}[],: 0e\n\x00\xff')]
    payloads += [
        original[:pos] + repl + original[pos + 1 :]
        for pos in range(len(original) + 1)
        for repl in replacements
    ]
    assert dict(zip(payloads, decode_payloads(spark, payloads, 2))) == {
        raw: plain.decode(raw, 2) for raw in payloads
    }


def test_standard_payloads_skip_json_parsing(spark):
    parsed_as_json = {
        b'{"t1":"0.5","t2":"1.0E-4","label":"1"}': False,
        b'{"t1": "0.5", "t2": "-2", "label": ""}': False,
        b'{"t1":"0.5","t2":"0"}': False,
        b'{"t2":"0.5","t1":"0"}': True,
        b'{"t1":0.5,"t2":"0"}': True,
        b'{"t1":"0.5","t2":"0","bed":"4"}': True,
    }
    payloads_df = create_literal_df(spark, zip(parsed_as_json), "payload binary")
    rows = collect_records(messages._with_fields(payloads_df, 2))
    assert {
        row["payload"]: row["sample_texts"] is not None for row in rows
    } == parsed_as_json


def test_decode_matches_json_module_on_mutated_standard_payloads(spark):
    replacements = [
        b"",
        *(bytes([byte]) for byte in b'"\\{}[],;:$ 0-.edfx\t\n\x00\xff'),
    ]
    payloads = [
        None,
        b"0.5,1;1",
        b",;",
        b'{"t1":"","t2":""}',
        b'{"t1":"1","t2":"1e999"}',
    ]
    for original in (
        b'{"t1": "0.5", "t2": "-2e1", "label": "1"}',
        b'{"t1":"1","t2":"0"}',
    ):
        payloads += [original * 2, *(original[:pos] for pos in range(len(original)))]
        for pos in range(len(original) + 1):
            payloads += [
                original[:pos] + repl + original[pos + n_deleted :]
                for repl in replacements
                for n_deleted in (0, 1)
            ]
    assert dict(zip(payloads, decode_payloads(spark, payloads, 2))) == {
        raw: plain.decode(raw, 2) for raw in payloads
    }


@pytest.mark.parametrize("length", [256, 2000])
def test_decode_handles_long_beats(spark, length):
    payload = json.dumps({f"t{i + 1}": str(i) for i in range(length)}).encode()
    assert decode_payloads(spark, [payload], length) == [
        plain.DecodedMessage(list(map(float, range(length))))
    ]


def test_strict_decode_raises_on_invalid_message(spark):
    assert decode_payloads(spark, [b'{"t1":"1"}'], 1, strict=True) == [
        plain.DecodedMessage([1.0])
    ]
    with pytest.raises(PySparkException, match="invalid message: missing_sample"):
        decode_payloads(spark, [b'{"t1":"1"}', b"{}"], 1, strict=True)


def test_encode_decode_round_trip_preserves_finite_values(spark, awkward_archive):
    encoded_by_id = {
        row["beat_id"]: row
        for row in collect_records(ingestion.message_encode(spark, awkward_archive))
    }
    beats = read_rows(awkward_archive, "beats")
    assert len(encoded_by_id) == len(beats)
    for beat in beats:
        row = encoded_by_id[beat["beat_id"]]
        expected = [
            value if value is not None and math.isfinite(value) else None
            for value in map(beat.get, SAMPLE_COLUMNS)
        ]
        fields = json.loads(row["payload"])
        assert list(fields) == [*SAMPLE_COLUMNS, "label"]
        assert [
            float(fields[name]) if fields[name] != "" else None
            for name in SAMPLE_COLUMNS
        ] == expected
        assert (row["topic"], row["n_fields"]) == (f"ecg_data_{beat['cohort']}", 188)
        assert (row["samples"], row["label"]) == (expected, beat["label"])


def test_published_replay_lines_take_field_names_from_their_file_header(
    spark, any_archive
):
    lines = read_rows(any_archive, "replay_lines")
    headers = {
        line["file_name"]: plain.cells(line["line_text"])
        for line in lines
        if line["line_no"] == 1
    }
    expected = []
    for line in lines:
        if line["line_no"] > 1 and line["file_name"] in headers:
            fields = dict(
                sorted(
                    dict(
                        zip(headers[line["file_name"]], plain.cells(line["line_text"]))
                    ).items()
                )
            )
            expected.append(
                (f"ecg_data_{line['cohort']}", list(fields), list(fields.values()))
            )

    published = collect_records(system.publish_replay_files(spark, any_archive))
    assert_same_rows(
        [(row["topic"], row["field_names"], row["field_values"]) for row in published],
        expected,
    )
    for row in published:
        assert json.loads(row["payload"]) == dict(
            zip(row["field_names"], row["field_values"])
        )


def test_offsets_keep_increasing_across_publishes(spark, tmp_path):
    topics = TopicFolder(spark, str(tmp_path / "topics"))
    for payload in (b"first", b"second"):
        rows = [(topic, payload) for topic in (NORMAL, ABNORMAL) for _ in range(10)]
        topics.publish(
            create_literal_df(spark, rows, "topic string, payload binary").repartition(
                3
            )
        )

    published = collect_records(topics.read())
    assert (
        len(
            {
                (row["topic"], row["partition_no"], row["msg_offset"])
                for row in published
            }
        )
        == 40
    )
    assert [
        row["payload"] for row in sorted(published, key=lambda row: row["msg_offset"])
    ] == sorted(row["payload"] for row in published)
    assert {row["topic"] for row in collect_records(topics.read([NORMAL]))} == {NORMAL}


def test_publisher_propagates_write_failure(spark, awkward_archive, tmp_path):
    (tmp_path / "occupied").write_text("a file where a folder should be")
    with pytest.raises(Exception, match="occupied"):
        system.publish_replay_files(
            spark, awkward_archive, output=str(tmp_path / "occupied" / "topics")
        )


def test_kafka_reader_options_set_topics_start_position_and_rate_limit(spark):
    kafka = KafkaTopics(spark, "broker.example:9092")
    assert kafka.reader_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "ecg_data_normal,ecg_data_abnormal",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "includeHeaders": "true",
        "startingOffsets": "earliest",
    }
    options = kafka.reader_options(
        ["ward"], datetime(1970, 1, 1, 0, 1, tzinfo=UTC), messages_per_batch=500
    )
    assert (options["subscribe"], options["startingTimestamp"]) == ("ward", "60000")
    assert options["maxOffsetsPerTrigger"] == "500"


def test_converted_kafka_records_match_topic_folder_schema(spark, empty_archive):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    rows = [
        (key, b"{}", NORMAL, 2, offset, MIDNIGHT)
        for offset, key in enumerate([b"17", None, b"bed 4"])
    ]
    null_headers = lit(None).cast("array<struct<key: string, value: binary>>")
    converted_df = from_kafka_records(
        create_literal_df(spark, rows, schema).withColumn("headers", null_headers)
    )
    assert converted_df.columns == list(MESSAGE_COLUMNS)
    assert (
        converted_df.dtypes
        == TopicFolder(spark, f"{empty_archive}/topic_messages.parquet").read().dtypes
    )
    assert [row["subject_id"] for row in collect_records(converted_df)] == [
        17,
        None,
        None,
    ]


def test_routing_preserves_subject_and_send_time_on_both_transports(spark, tmp_path):
    sent_at = MIDNIGHT.replace(microsecond=7)
    schema = "subject_id bigint, sent_at timestamp, payload binary"
    df = create_literal_df(spark, [(17, sent_at, b"a"), (None, sent_at, b"b")], schema)
    routed_df = route_to_topics(
        {
            "ward": df.filter("subject_id = 17"),
            "street": df.filter("subject_id IS NULL"),
        }
    )
    folder = TopicFolder(spark, str(tmp_path / "topics"))
    folder.publish(routed_df)
    # Simulate the columns a broker adds to a record with no key.
    kafka_df = to_kafka_records(routed_df).selectExpr(
        "*", "binary(NULL) key", "0 partition", "0L offset", "now() timestamp"
    )
    for received_df in (folder.read(), from_kafka_records(kafka_df)):
        actual_df = received_df.filter("arrived_at > sent_at").select(
            "topic", *df.columns
        )
        assert_same_rows(
            actual_df, [("ward", 17, sent_at, b"a"), ("street", None, sent_at, b"b")]
        )
