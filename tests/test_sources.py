"""Tests for the input file readers and the message log. The malformed lines are synthetic."""

import itertools
import json

import pytest

from tallyhouse.sources.message_log import FolderLog, KafkaLog, open_log
from tallyhouse.sources.registry import read_registry_pages
from tallyhouse.sources.return_files import (
    input_stem,
    read_numbered_lines,
    read_numbered_returns,
    read_returns,
    stream_returns,
)
from tallyhouse.streaming.consumer import append_stream
from tests.support import make_df
from tests.worked_example import write_delivery


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_lines_are_parsed_permissively(spark, tmp_path, line_end):
    lines = [" A ;B", "", " \t", 'A;;"C;""D""";NaN', "#;" * 30_000, 'A;"B;C']
    path = write_delivery(tmp_path / "first night+.csv", lines, line_end)
    rows = read_returns(spark, path).collect()
    assert len(rows) == 4
    assert [tuple(row[:5]) for row in rows[:3]] == [
        ("first night+.csv", " A ", "B", None, None),
        ("first night+.csv", "A", None, 'C;"D"', "NaN"),
        ("first night+.csv", "#", "#", "#", "#"),
    ]


@pytest.mark.parametrize("as_stream", [False, True])
def test_only_header_and_blank_lines_are_skipped(spark, tmp_path, configure, as_stream):
    configure({"spark.sql.files.minPartitionNum": "1"})
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_text("\nT1\nT2\n")
    (landing / "b.csv").write_text(
        f'T3\nT3\n\x1a\n \t\n{"W;" * 200_000}\n"Q";{"w;" * 200_000}'
    )
    (landing / "c.csv").write_text("")
    returns_df = read_returns(spark, str(landing))
    if as_stream:
        returns_df = append_stream(
            stream_returns(spark, str(landing)), str(tmp_path), "rows"
        ).drain()
    assert sorted(
        returns_df.select("source_file", "region", "votes_contested").collect()
    ) == [
        ("a.csv", "T1", None),
        ("a.csv", "T2", None),
        ("b.csv", "\x1a", None),
        ("b.csv", "Q", "w"),
        ("b.csv", "T3", None),
        ("b.csv", "W", "W"),
    ]


def test_quoted_text_round_trips_and_unquoted_text_does_not_fail(spark, tmp_path):
    texts = ["".join(chars) for chars in itertools.product('a ";\\\x00\r', repeat=4)]
    quoted = ['A;"' + text.replace('"', '""') + '"' for text in texts]
    path = write_delivery(
        tmp_path / "night.csv", [*quoted, *(f"B;{text}" for text in texts)]
    )
    rows = read_returns(spark, path, line_end="\n").collect()
    assert [row.province for row in rows if row.region == "A"] == texts
    assert len(rows) == 2 * len(texts)


def test_ids_follow_input_order_across_files_and_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    regions = [f"R{i}" for i in range(1500)]
    for name, chunk in {
        "a": regions[:100],
        "b": regions[100:1400],
        "c": regions[1400:],
    }.items():
        write_delivery(tmp_path / f"{name}.csv", chunk)

    returns_df = read_numbered_returns(spark, str(tmp_path)).select(
        "return_id", "region"
    )
    configure({"spark.sql.files.maxPartitionBytes": "1300"})
    assert sorted(returns_df.collect()) == list(enumerate(regions, 1))
    lines = sorted(read_numbered_lines(spark, str(tmp_path)).collect())
    assert [
        line.line_text for line in lines if line.line_text.startswith("R")
    ] == regions


@pytest.mark.parametrize(
    "path",
    [
        "night.csv",
        "/in/night.csv.gz",
        "hdfs:///in/night/",
        "in/night/*.csv",
        "night.parquet",
    ],
)
def test_report_name_is_derived_from_input_path(path):
    assert input_stem(path) == "night"


def test_registry_reads_one_page_per_file_numbered_by_filename(spark, tmp_path):
    (tmp_path / "page_0042.json").write_text("{\n}")
    (tmp_path / "latest.json").write_text("<html>")
    assert dict(read_registry_pages(spark, str(tmp_path)).collect()) == {
        42: "{\n}",
        0: "<html>",
    }


def make_outgoing_df(spark, *payloads):
    rows = [
        (return_id, "NORD", 3, payload) for return_id, payload in enumerate(payloads)
    ]
    return make_df(
        spark, "return_id bigint, topic string, partition_no int, payload binary", rows
    )


def test_folder_log_appends_in_order_and_skips_duplicate_loads(spark, tmp_path):
    log = open_log(str(tmp_path), "unused")
    assert isinstance(log, FolderLog)
    log.append(make_outgoing_df(spark, b"a", b"b"))
    log.append(make_outgoing_df(spark, b"c", b"d"))
    log.append(make_outgoing_df(spark, b"a", b"b"))
    assert dict(log.read(spark).select("msg_offset", "payload").collect()) == dict(
        enumerate([b"a", b"b", b"c", b"d"])
    )
    assert (tmp_path / "version=1" / "topic=NORD" / "partition_no=3").is_dir()


def test_kafka_log_maps_partitions_and_columns_for_the_connector(
    spark, tmp_path, monkeypatch
):
    # The broker address is a placeholder; no connection is made.
    log = open_log("kafka://broker.invalid:9092", str(tmp_path))
    messages = make_outgoing_df(spark, b"a", b"b")
    options = log.consumer_options(messages)
    assert options["kafka.bootstrap.servers"] == "broker.invalid:9092"
    assert json.loads(options["assign"]) == {"NORD": [3]}
    assert options["startingOffsets"] == "earliest"

    sent_batches = []
    monkeypatch.setattr(
        KafkaLog, "send", lambda _, records: sent_batches.append(records)
    )
    for batch in (messages, make_outgoing_df(spark, b"c", b"d"), messages):
        log.append(batch)
    first_batch, second_batch = sent_batches
    assert first_batch.columns == ["topic", "partition", "key", "value"]

    # Simulate broker offsets in reverse order, plus a null-key record from another producer.
    external_df = spark.sql("SELECT 'NORD', 3, binary(NULL), binary('z')")
    kafka_df = first_batch.union(second_batch).union(external_df)
    kafka_df = kafka_df.selectExpr(
        "*", "200L - ascii(string(value)) AS offset", "NULL AS timestamp"
    )
    assert sorted(KafkaLog.from_records(kafka_df).drop("sent_at").collect()) == [
        ("NORD", 3, *message)
        for message in [*enumerate([b"a", b"b", b"c", b"d"]), (78, b"z")]
    ]
