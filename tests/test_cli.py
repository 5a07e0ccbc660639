"""Test the CLI and check that all of its queries are documented."""

import re
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.catalog import QUERIES
from tests import worked_example as example


@pytest.mark.parametrize(
    "arguments", [[], ["strict"], ["strict", "in.csv"], ["query", "nonsense"]]
)
def test_missing_arguments_print_usage(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith("usage: tallyhouse")


def test_existing_output_fails_without_traceback(spark, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["strict", "in.csv", str(tmp_path)], spark)
    assert exc_info.value.code == 1
    assert "already exists" in capsys.readouterr().err


def test_batch_accepts_rounding_mode(spark, tmp_path):
    delivery = example.write_delivery(tmp_path / "night.csv")
    registry = example.write_registry(tmp_path / "registry.json")
    main(
        ["batch", delivery, registry, str(tmp_path), "--rounding", "binary_even"], spark
    )
    assert (
        (tmp_path / "night-aggregated.csv")
        .read_text()
        .endswith("0.0312,0.0063,0.0000\n")
    )


def test_loaded_files_can_be_queried_and_merged(spark, tmp_path, capsys):
    delivery = example.write_delivery(tmp_path / "night.csv")
    registry = example.write_registry(tmp_path / "registry.json")
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "saved")
    main(["load", delivery, registry, data_dir], spark)

    main(["query", "slice_returns", data_dir, "--offset", "9", "--length", "1"], spark)
    assert "12a00" in capsys.readouterr().out
    main(
        [
            "merge",
            f"{data_dir}/town_returns.parquet",
            registry,
            data_dir,
            "--save",
            output_dir,
        ],
        spark,
    )
    assert spark.read.parquet(output_dir).count() == 7


def test_docs_list_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^- \*\*(\w+)\*\*", guide, re.MULTILINE) == list(QUERIES)
