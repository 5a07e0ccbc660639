"""End-to-end tests for the batch, analyst and strict jobs."""

import logging

import pytest

from tallyhouse.functions.rounding import scaled_even
from tallyhouse.jobs.batch import (
    publish_all_layouts,
    publish_reports_per_file,
    run_analyst_job,
    run_batch_job,
)
from tallyhouse.jobs.strict import run_strict_job
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.report_files import get_current_reports
from tests import worked_example as example
from tests.support import make_return, make_df, make_returns_df


@pytest.fixture
def delivery(tmp_path):
    return example.write_delivery(tmp_path / "in" / "night.csv")


@pytest.fixture
def registry(tmp_path):
    return example.write_registry(tmp_path / "registry.json")


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def read_output_files(output_dir):
    return {
        path.name: path.read_text().splitlines() for path in output_dir.glob("[!._]*")
    }


def test_batch_job_writes_both_reports_and_logs_rejections(
    spark, delivery, registry, output, caplog
):
    with caplog.at_level(logging.INFO, "tallyhouse"):
        run_batch_job(spark, delivery, registry, str(output))
    assert read_output_files(output) == {
        "night-aggregated.csv": [example.BATCH_HEADER, *example.CLEAN_REPORT],
        "withRecovery_night-aggregated.csv": [
            example.BATCH_HEADER,
            *example.RECOVERED_REPORT,
        ],
    }
    for rule, row_count in {
        "dirty": 4,
        "incomplete": 0,
        "unbalanced": 2,
        "zero": 3,
    }.items():
        assert f"rejected as {rule}: {row_count} rows" in caplog.messages
    assert f"loss ratio {9 / 17}" in caplog.text


def test_rerun_overwrites_report_and_archives_stale_recovery_report(
    spark, tmp_path, registry, output
):
    for lines in (example.LINES, [example.LINES[5]]):
        delivery = example.write_delivery(tmp_path / "night.csv", lines)
        run_batch_job(spark, delivery, registry, str(output), rounding=scaled_even)
    half_even_line = (
        "VALLE D'AOSTA,100,100,200,0.8000,0.4375,0.5250,0.0312,0.0062,0.0000"
    )
    assert read_output_files(output) == {
        "night-aggregated.csv": [example.BATCH_HEADER, half_even_line]
    }
    assert list(output.glob("_superseded/*/withRecovery_night-aggregated.csv"))
    assert not list(output.glob("_staging*"))


def test_publish_all_layouts_returns_updated_lines_on_rerun(spark, output):
    regions_df = make_df(spark, "region string", [("NORD",)])
    for electors in (1000, 2000):
        raw_df = make_returns_df(spark, [make_return(electors=electors)])
        lines_df = publish_all_layouts(raw_df, regions_df, str(output), "night").filter(
            "line_no = 1"
        )
    ratios = "0.3500,0.4286,0.5429,0.0143,0.0114,0.0029"
    assert dict(lines_df.drop("line_no").collect()) == {
        "batch": f"NORD,480,1520,2000,{ratios}",
        "strict": f"NORD,480,1520,2000,{ratios}",
        "stream": f"NORD,2000,480,1520,{ratios}",
    }


def test_analyst_job_skips_region_repair_and_rounding(spark, delivery, output):
    run_analyst_job(spark, delivery, str(output))
    files = read_output_files(output)
    assert set(files) == {"night-aggregated.csv", "withRecovery_night-aggregated.csv"}
    misspelt_line = f"SICLIA,490,510,1000,0.6,0.3,{410 / 600},{5 / 600},{5 / 600},0.0"
    for lines in files.values():
        assert (lines[0], lines[3]) == (example.BATCH_HEADER, misspelt_line)


def test_unrounded_ratios_are_written_without_scientific_notation(
    spark, tmp_path, output
):
    line = "A;B;C;3;1;30000000;1;15000000;14999999;1;0;0"
    run_analyst_job(
        spark, example.write_delivery(tmp_path / "night.csv", [line]), str(output)
    )
    ratios = read_output_files(output)["night-aggregated.csv"][1].split(",")[4:]
    small_ratio = "0.000000033333333333333334"
    assert ratios == [
        "10000000.0",
        "0.5",
        str(14999999 / 30000000),
        small_ratio,
        "0.0",
        "0.0",
    ]
    assert float(small_ratio) == 1 / 30000000


def test_unknown_region_names_are_preserved_without_fallback(
    spark, delivery, registry, output
):
    reports_df = run_batch_job(spark, delivery, registry, str(output), fallback=None)
    assert (
        reports_df.filter("report = 'clean' AND region = 'SICLIA'").first().electors
        == 1000
    )


def test_rerun_rename_count_is_independent_of_file_count(spark, output, monkeypatch):
    regions_df = make_df(spark, "region string", [("NORD",)])
    rename_counts = []
    original_move = Folder.move

    def move_spy(folder, source, target):
        rename_counts[-1] += 1
        original_move(folder, source, target)

    monkeypatch.setattr(Folder, "move", move_spy)
    for num_files in (1, 1, 20):
        rename_counts.append(0)
        raw_df = make_returns_df(
            spark, [make_return(source_file=i) for i in range(num_files)]
        )
        publish_reports_per_file(raw_df, regions_df, str(output))
    assert rename_counts[1:] == [1, 1]


def test_strict_job_writes_headerless_part_files_and_fails_if_output_exists(
    spark, delivery, output
):
    run_strict_job(spark, delivery, str(output))
    with pytest.raises(FileExistsError):
        run_strict_job(spark, delivery, str(output))
    parts = read_output_files(output)
    assert [
        line for name in sorted(parts) for line in parts[name]
    ] == example.STRICT_REPORT


def test_partial_rerun_preserves_reports_for_other_files(spark, output):
    def publish_and_read(*returns):
        regions_df = make_df(spark, "region string", [("NORD",)])
        publish_reports_per_file(
            make_returns_df(spark, returns), regions_df, str(output)
        )
        current_reports = get_current_reports(spark, str(output)).collect()
        return {
            (file, report_type): read_report_lines(file, report_type, version)
            for file, report_type, version in current_reports
        }

    def read_report_lines(file, report_type, version):
        (path,) = output.glob(
            f"reports/version={version}/source_file={file}/report={report_type}/*.csv"
        )
        return path.read_text().splitlines()

    files = ("a.csv", "b b.csv", "c.csv")
    elector_values = (1000, "10x00")
    before = publish_and_read(
        *(
            make_return(source_file=file, electors=value)
            for file in files
            for value in elector_values
        )
    )
    after = publish_and_read(
        make_return(source_file="b b.csv", electors=2000),
        make_return(source_file="c.csv", voters=1),
    )

    assert set(before) == {
        (file, report_type) for file in files for report_type in ("clean", "recovered")
    }
    assert after == {
        ("a.csv", "clean"): before["a.csv", "clean"],
        ("a.csv", "recovered"): before["a.csv", "recovered"],
        ("b b.csv", "clean"): [
            example.BATCH_HEADER,
            "NORD,480,1520,2000,0.3500,0.4286,0.5429,0.0143,0.0114,0.0029",
        ],
        ("c.csv", "clean"): [example.BATCH_HEADER],
    }
