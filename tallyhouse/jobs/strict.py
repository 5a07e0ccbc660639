"""Strict job that reports only on lines passing strict validation, without any repair."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.reports import build_report
from tallyhouse.operators.strict import get_accepted_lines
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.report_files import write_report_folder
from tallyhouse.sources.return_files import read_lines
from tallyhouse.workspace import checkpoint


def run_strict_job(
    spark: SparkSession, input_path: str, output_path: str, line_end: str | None = None
) -> DataFrame:
    """Write the regional report to a new directory of headerless CSV files and return it.

    Raises ``FileExistsError`` before reading any input if the output already exists.
    """
    if Folder(spark, output_path).has(""):
        raise FileExistsError(f"the output {output_path} already exists")
    report = checkpoint(
        build_report(get_accepted_lines(read_lines(spark, input_path, line_end)))
    )
    write_report_folder(report, output_path)
    return report
