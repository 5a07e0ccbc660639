"""Tests for streaming consumers: small batches, late or out-of-order data, restarts and replays."""

import os
from pathlib import Path

import pytest

from tallyhouse.jobs.stream import (
    route_table,
    run_consumer,
    run_ingest_job,
    run_producer,
    run_relay_job,
    run_stream_job,
)
from tallyhouse.operators.messages import decode
from tallyhouse.plans import inputs, streams
from tallyhouse.sources.message_log import FolderLog
from tallyhouse.streaming.reports import maintain_corrected_report
from tallyhouse.streaming.totals import maintain_partition_totals
from tests import worked_example as example
from tests.support import (
    make_message,
    make_payload,
    append_file,
    write_dataset,
)


def remove_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash after a batch wrote its output."""
    commits_dir = Path(output_dir) / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def write_message_log(data_dir, *payloads):
    messages = [
        make_message(offset, payload) for offset, payload in enumerate(payloads)
    ]
    return write_dataset(
        data_dir, return_messages=messages, topic_partitions=[("NORD", 0)]
    )


def test_rule_violations_alert_exactly_once_despite_replay(spark, tmp_path):
    data_dir = write_message_log(
        tmp_path / "data",
        make_payload(),
        make_payload(voters=1),
        make_payload(voters_m=0),
    )
    streams.stream_validated_report(spark, data_dir, str(tmp_path))
    remove_last_commit(tmp_path)
    streams.stream_validated_report(spark, data_dir, str(tmp_path))
    alerts = spark.read.parquet(str(tmp_path / "alerts")).select("msg_offset", "rule")
    assert sorted(alerts.collect()) == [(1, "unbalanced"), (2, "zero")]


def test_recounts_update_town_state_across_restarts(spark, tmp_path):
    data_dir = write_dataset(tmp_path / "data", topic_partitions=[("NORD", 0)])
    for offset, town in enumerate("ABCAB"):
        message = make_message(offset, make_payload(town=town, electors=10**offset))
        append_file(data_dir, "return_messages", [message])
        report = streams.stream_corrected_report(spark, data_dir, str(tmp_path))
    assert report.select("counted_messages", "electors").first() == (3, 11_100)


def test_recount_batch_for_one_town_causes_single_state_update(spark, tmp_path):
    data_dir = write_message_log(
        tmp_path / "data", *(make_payload(town=f"T{town}") for town in range(300))
    )
    consumer = maintain_corrected_report(
        *inputs.load_subscription(spark, data_dir), str(tmp_path / "out")
    )
    active_stream = consumer.follow("100 milliseconds")
    try:
        active_stream.catch_up()
        recounts = [
            make_message(n, make_payload(town="T7", electors=n))
            for n in range(1001, 1501)
        ]
        append_file(data_dir, "return_messages", recounts)
        active_stream.catch_up()
        batches = [
            batch
            for batch in active_stream.queries[-1].recentProgress
            if batch.numInputRows
        ]
    finally:
        active_stream.stop()
    assert consumer.result().select("counted_messages", "electors").first() == (
        300,
        300_500,
    )
    assert (batches[-1].numInputRows, batches[-1].stateOperators[0].numRowsUpdated) == (
        1,
        1,
    )


def test_rejected_payloads_are_excluded_from_deduplication_state(spark, tmp_path):
    data_dir = write_message_log(
        tmp_path / "data",
        make_payload(),
        b"junk",
        make_payload(voters="x"),
        make_payload(),
    )
    streams.stream_deduplicated_report(spark, data_dir, str(tmp_path))
    assert (
        spark.read.format("statestore").load(str(tmp_path / "_checkpoint")).count() == 1
    )


def test_repaired_messages_are_valid_and_published_exactly_once(spark, tmp_path):
    latin1_payload = make_payload(town="FORLÌ").decode().encode("latin-1")
    malformed = [
        make_payload(town="A, B"),
        make_payload(town="C", voters="700.0"),
        latin1_payload,
        b"\xffjunk",
    ]
    data_dir = write_message_log(tmp_path / "data", *malformed, make_payload())
    streams.replay_dead_letters(spark, data_dir, str(tmp_path), fallback="NORD")
    remove_last_commit(tmp_path)
    append_file(
        data_dir,
        "return_messages",
        [make_message(0, make_payload(town="D"), topic="NRD")],
    )
    streams.replay_dead_letters(spark, data_dir, str(tmp_path), fallback="NORD")

    replayed = decode(FolderLog(str(tmp_path / "replay_log")).read(spark))
    assert sorted(
        replayed.select("topic", "msg_offset", "town", "voters", "fault").collect()
    ) == [
        ("NORD", offset, town, 700, None)
        for offset, town in enumerate(["A, B", "C", "FORLÌ", "D"])
    ]
    dead_letters = spark.read.parquet(str(tmp_path / "dead_letters")).select(
        "reason", "outcome", "payload"
    )
    assert dead_letters.collect() == [("encoding", "field_count", b"\xffjunk")]


def write_province_delivery(path, *provinces):
    lines = [
        f"MOLISE;{province};{path.stem};1000;5;8;4;4;4;0;0;0" for province in provinces
    ]
    return example.write_delivery(path, lines)


def test_file_is_published_once_despite_reruns_and_crashes(
    spark, tmp_path, crash_before_rename
):
    registry = example.write_registry(tmp_path / "registry.json")
    job_paths = registry, str(tmp_path / "log"), str(tmp_path)
    first_file = write_province_delivery(tmp_path / "night.csv", "A")
    second_file = write_province_delivery(tmp_path / "dawn.csv", "A")
    for crash_path in ("routes/version=0", "log/version=0", "aggregated.csv"):
        with crash_before_rename(crash_path):
            run_stream_job(spark, first_file, *job_paths)
    for input_path, row_count in [(first_file, 1), (second_file, 2), (first_file, 2)]:
        assert (
            run_stream_job(spark, input_path, *job_paths).first().electors
            == 1000 * row_count
        )
        assert route_table(spark, str(tmp_path)).latest().first().row_count == row_count


def test_running_consumer_discovers_new_province_partition(spark, tmp_path):
    registry = example.write_registry(tmp_path / "registry.json")
    log, output = str(tmp_path / "log"), str(tmp_path)
    run_producer(
        spark,
        write_province_delivery(tmp_path / "night.csv", "A"),
        registry,
        log,
        output,
    )
    routes = route_table(spark, output)
    consumer = maintain_partition_totals(
        FolderLog(log).subscribe(routes.latest()), routes.latest, output
    )
    active_stream = consumer.follow("100 milliseconds")
    try:
        run_producer(
            spark,
            write_province_delivery(tmp_path / "dawn.csv", "B"),
            registry,
            log,
            output,
        )
        active_stream.catch_up()
    finally:
        active_stream.stop()
    totals = consumer.result().select("partition_no", "electors")
    assert dict(totals.collect()) == {0: 1000, 1: 1000}
    assert run_consumer(spark, log, output).first().electors == 2000


def test_relay_job_keeps_partition_offsets_contiguous_across_files(spark, tmp_path):
    registry = example.write_registry(tmp_path / "registry.json")
    first_file = write_province_delivery(tmp_path / "night.csv", "A", "A")
    lines = [
        "MOLISE;A;x",
        "MOLSE;B;y;9;5;7;4;3;4;0;0;0",
        "MOLISE;A;z;9;5;7;4;3;4;0;0;0",
    ]
    for input_path in (
        first_file,
        example.write_delivery(tmp_path / "dawn.csv", lines),
        first_file,
    ):
        received = run_relay_job(
            spark, input_path, registry, f"{tmp_path}/log", str(tmp_path), None
        )
        remove_last_commit(tmp_path)
    assert sorted(received.drop("return_id").collect()) == [
        ("MOLISE", 0, 0, True, 8),
        ("MOLISE", 0, 1, True, 16),
        ("MOLISE", 0, 2, False, 16),
        ("MOLISE", 0, 3, True, 23),
        ("MOLSE", 0, 0, True, 7),
    ]


def test_running_consumer_updates_table_and_preserves_session_config(spark, tmp_path):
    data_dir = write_message_log(tmp_path / "data", make_payload())
    original_conf = spark.conf.getAll
    consumer = maintain_partition_totals(
        *inputs.load_subscription(spark, data_dir), str(tmp_path / "out")
    )
    active_stream = consumer.follow("100 milliseconds")
    try:
        active_stream.catch_up()
        assert consumer.result().first().voters == 700
        append_file(data_dir, "return_messages", [make_message(9, make_payload())])
        active_stream.catch_up()
        assert consumer.result().select("voters", "last_offset").first() == (1400, 9)
    finally:
        active_stream.stop()
    assert spark.conf.getAll == original_conf


def test_stream_job_writes_report_without_double_counting(spark, tmp_path):
    first_file = example.write_delivery(tmp_path / "night.csv")
    registry = example.write_registry(tmp_path / "registry.json")
    log = str(tmp_path / "log")
    output = str(tmp_path / "out")
    report_file = Path(output) / "kafka-night-aggregated.csv"

    run_stream_job(spark, first_file, registry, log, output)
    assert report_file.read_text().splitlines() == example.STREAM_REPORT

    line = "MOLISE;ISERNIA;A, B;10;5;8;4;4;4;0;0;0"
    second_file = example.write_delivery(tmp_path / "dawn.csv", [line])
    routes = run_producer(spark, second_file, registry, log, output)
    run_consumer(spark, log, output, "night")
    new_region_line = "MOLISE,10,5,5,0.8000,0.5000,0.5000,0.0000,0.0000,0.0000"
    expected = [*example.STREAM_REPORT[:2], new_region_line, *example.STREAM_REPORT[2:]]
    assert report_file.read_text().splitlines() == expected
    abruzzo_routes = routes.filter("region = 'ABRUZZO'").select(
        "province", "partition_no"
    )
    assert dict(abruzzo_routes.collect()) == {"TERAMO": 0, "CHIETI": 1}


def test_ingests_each_file_exactly_once_even_with_old_modification_time(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    output = tmp_path / "out"
    example.write_delivery(landing / "a.csv", example.LINES[:10])
    run_ingest_job(spark, str(landing), str(output))
    remove_last_commit(output)
    os.utime(example.write_delivery(landing / "b.csv", example.LINES[10:13]), (0, 0))

    assert sorted(run_ingest_job(spark, str(landing), str(output)).collect()) == [
        ("a.csv", "clean", 8, 7060),
        ("a.csv", "dirty", 1, 900),
        ("a.csv", "unbalanced", 1, 650),
        ("b.csv", "dirty", 2, 601),
        ("b.csv", "zero", 1, 600),
    ]
    assert (
        spark.read.parquet(str(output / "clean"))
        .filter("town = 'T01'")
        .first()
        .electors
        == 1000
    )
    quarantined = spark.read.parquet(str(output / "quarantine")).filter("town = 'T10'")
    assert quarantined.first().electors == "12a00"
