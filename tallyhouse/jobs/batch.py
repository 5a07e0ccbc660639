"""Batch job that validates returns, repairs recoverable rows and publishes the reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sums
from tallyhouse.functions.rounding import Rounding, half_up, unrounded
from tallyhouse.operators.recovery import finalize_recovery_totals, tally
from tallyhouse.operators.recovery_reports import (
    build_clean_and_recovered_reports,
    gate,
    build_gated_reports,
)
from tallyhouse.operators.regions import (
    FALLBACK_REGION,
    get_official_regions,
    repair_regions,
)
from tallyhouse.operators.reports import build_regional_report
from tallyhouse.operators.validation import (
    REJECTION_STATUSES,
    classify_returns,
    filter_clean,
)
from tallyhouse.schema import COUNT_COLUMNS
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.registry import read_registry_pages
from tallyhouse.sources.report_files import (
    BATCH_LAYOUT,
    STREAM_LAYOUT,
    STRICT_LAYOUT,
    UNROUNDED_LAYOUT,
    ReportLayout,
    read_report_lines,
    report_file_name,
    write_report_file,
    write_report_folder,
    write_reports_per_file,
)
from tallyhouse.sources.return_files import input_stem, read_returns
from tallyhouse.workspace import checkpoint

log = logging.getLogger(__name__)

REPORT_KINDS = ("clean", "recovered")


def run_batch_job(
    spark: SparkSession,
    input_path: str,
    registry_path: str,
    output_dir: str,
    rounding: Rounding = half_up,
    line_end: str | None = None,
    fallback: str | None = FALLBACK_REGION,
) -> DataFrame:
    """Build regional reports from the input files and return those that were written."""
    regions = get_official_regions(read_registry_pages(spark, registry_path))
    raw_df = read_returns(spark, input_path, line_end)
    stem = input_stem(input_path)
    return publish_reports(
        raw_df, regions, output_dir, stem, rounding, fallback=fallback
    )


def run_analyst_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Write and return unrounded analyst reports for the input files."""
    raw_df = read_returns(spark, input_path)
    return publish_unrounded_reports(raw_df, output_dir, input_stem(input_path))


def validate_and_aggregate_returns(
    raw_df: DataFrame, *group_cols: str, wide_sums: bool = False
) -> DataFrame:
    """Validate, repair and aggregate the returns by region and outcome in a single scan."""
    return finalize_recovery_totals(
        checkpoint(tally(classify_returns(raw_df), group_cols, wide_sums)), group_cols
    )


def publish_reports(
    raw_df: DataFrame,
    regions: DataFrame,
    output_dir: str,
    stem: str,
    rounding: Rounding = half_up,
    kinds: Sequence[str] = REPORT_KINDS,
    fallback: str | None = FALLBACK_REGION,
) -> DataFrame:
    """Write the reports in ``kinds``, skipping the recovered report if its quality gate fails.

    A rerun overwrites the files. If the gate no longer passes, the previous recovered report
    is archived so that it is not mistaken for current output.
    """
    repaired = repair_regions(validate_and_aggregate_returns(raw_df), regions, fallback)
    totals = repaired.groupBy("region", "status", "outcome").agg(
        *sums("row_count", *COUNT_COLUMNS)
    )
    # Only a few rows per report line, so use one partition to avoid gate and report shuffles.
    coalesced_totals = checkpoint(totals).coalesce(1)
    gate_stats = gate(coalesced_totals, statuses=REJECTION_STATUSES).first()
    _log_recovery_stats(gate_stats)

    kinds_to_write = [kind for kind in kinds if kind == "clean" or gate_stats.gate_open]
    reports = build_clean_and_recovered_reports(
        coalesced_totals, rounding=rounding
    ).filter(F.col("report").isin(kinds_to_write))
    for kind in kinds:
        name = report_file_name(kind, stem)
        if kind in kinds_to_write:
            write_report_file(select_report(reports, kind), output_dir, name)
        else:
            Folder(raw_df.sparkSession, output_dir).archive(name)
    return reports


def _log_recovery_stats(stats: Row) -> None:
    for status in REJECTION_STATUSES:
        log.info("rejected as %s: %d rows", status, stats[f"{status}_rows"])
    log.info("loss ratio %s of %d rows", stats.loss_ratio, stats.total_rows)
    log.info(
        "recovered %d of %d candidates", stats.recovered_rows, stats.candidate_rows
    )


def select_report(reports: DataFrame, kind: str) -> DataFrame:
    """Select the 'clean' or 'recovered' report from the combined DataFrame."""
    return reports.filter(F.col("report") == kind).drop("report")


def publish_clean_report(
    raw_df: DataFrame, regions: DataFrame, output_dir: str, stem: str
) -> DataFrame:
    """Write only the clean report, avoiding the cost of recovery."""
    report = checkpoint(
        build_regional_report(filter_clean(classify_returns(raw_df)), regions)
    )
    write_report_file(report, output_dir, report_file_name("clean", stem))
    return report


def publish_unrounded_reports(
    raw_df: DataFrame, output_dir: str, stem: str
) -> DataFrame:
    """Write both reports without region repair, gating or rounding, which could mask issues."""
    reports = checkpoint(
        build_clean_and_recovered_reports(
            validate_and_aggregate_returns(raw_df), rounding=unrounded
        )
    )
    for kind in REPORT_KINDS:
        name = report_file_name(kind, stem)
        write_report_file(
            select_report(reports, kind), output_dir, name, UNROUNDED_LAYOUT
        )
    return reports


def publish_reports_per_file(
    raw_df: DataFrame, regions: DataFrame, output_dir: str
) -> DataFrame:
    """Write reports for every ``source_file`` in one run, each with its own ratios and gate."""
    totals = checkpoint(
        repair_regions(validate_and_aggregate_returns(raw_df, "source_file"), regions)
    )
    reports = checkpoint(build_gated_reports(totals, ["source_file"]))
    write_reports_per_file(reports, totals, output_dir)
    return reports


def publish_all_layouts(
    raw_df: DataFrame, regions: DataFrame, output_dir: str, stem: str
) -> DataFrame:
    """Write the clean report in each published ``layout``, and read the lines back."""
    report = publish_clean_report(raw_df, regions, output_dir, stem)
    batch_path = f"{output_dir}/{report_file_name('clean', stem)}"
    stream_path = write_report_file(
        report, output_dir, report_file_name("stream", stem), STREAM_LAYOUT
    )
    folder = Folder(raw_df.sparkSession, output_dir)
    with folder.staging() as staging_dir:
        write_report_folder(report, folder.child(staging_dir))
        folder.replace_folder(staging_dir, f"{stem}-strict")

    def read_layout_lines(name: str, path: str, layout: ReportLayout) -> DataFrame:
        return read_report_lines(raw_df.sparkSession, path, layout).select(
            F.lit(name).alias("layout"), "*"
        )

    return (
        read_layout_lines("batch", batch_path, BATCH_LAYOUT)
        .union(read_layout_lines("stream", stream_path, STREAM_LAYOUT))
        .union(
            read_layout_lines("strict", folder.child(f"{stem}-strict"), STRICT_LAYOUT)
        )
    )
