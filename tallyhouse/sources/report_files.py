"""CSV layouts and writers for the published regional report."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.rounding import DECIMALS
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.tables import VersionedTable, create_empty_table

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_INDEX_SCHEMA = "source_file string, report string, version int"


@dataclass(frozen=True)
class ReportLayout:
    """Report columns and their header labels, in output order. Rows are sorted by ``region``."""

    labels: dict[str, str]
    header: bool = True
    fixed_decimals: bool = True

    def columns(self, report: DataFrame) -> list[Column]:
        """Return labelled string columns. Ratios cast via decimal to avoid scientific notation."""
        dtypes = dict(report.dtypes)

        def format_column(name: str) -> Column:
            if dtypes[name] != "double":
                return F.col(name)
            fixed_point = F.col(name).cast(f"decimal(38, {DECIMALS})")
            return (
                fixed_point
                if self.fixed_decimals
                else _format_unrounded_ratio(F.col(name))
            )

        return [
            format_column(name).cast("string").alias(label)
            for name, label in self.labels.items()
        ]


def _format_unrounded_ratio(ratio: Column) -> Column:
    """Format a ratio of counts as its shortest round-trip string, without scientific notation."""
    high_scale, low_scale = (ratio.cast(f"decimal(38, {scale})") for scale in (37, 18))
    # try_cast always uses ANSI semantics, which never format a decimal in scientific notation.
    padded = F.when(F.abs(ratio) < 1, high_scale.try_cast("string")).otherwise(
        low_scale.try_cast("string")
    )
    return F.regexp_replace(padded, r"(?<=[0-9])0+\z", "")


# Column labels expected by downstream consumers of the published files.
BATCH_LAYOUT = ReportLayout(
    {
        "region": "Regione",
        "electors_m": "Elettori Maschi",
        "electors_f": "Elettori Femmine",
        "electors": "Elettori Totali",
        "turnout": "Percentuali votanti",
        "share_yes": "Percentuali voti si",
        "share_no": "Percentuali voti no",
        "share_blank": "Percentuale schede bianche",
        "share_invalid": "Percentuale schede non valide",
        "share_contested": "Percentuale schede contestate",
    }
)
STREAM_LAYOUT = ReportLayout(
    {
        "region": "REGIONE",
        "electors": "ELETTORI",
        "electors_m": "ELETTORI_M",
        "electors_f": "ELETTORI_F",
        "turnout": "%_VOTANTI",
        "share_yes": "%_VOTI_SI",
        "share_no": "%_VOTI_NO",
        "share_blank": "%_SCHEDE_BIANCHE",
        "share_invalid": "%_SCHEDE_NON_VALIDE",
        "share_contested": "%_SCHEDE_CONTESTATE",
    }
)
STRICT_LAYOUT = replace(BATCH_LAYOUT, header=False)
UNROUNDED_LAYOUT = replace(BATCH_LAYOUT, fixed_decimals=False)

# Output file name templates, by report type.
FILE_NAMES = {
    "clean": "{stem}-aggregated.csv",
    "recovered": "withRecovery_{stem}-aggregated.csv",
    "stream": "kafka-{stem}-aggregated.csv",
}


def report_file_name(report_type: str, stem: str) -> str:
    """Return the file name of a 'clean', 'recovered' or 'stream' report for the input ``stem``."""
    return FILE_NAMES[report_type].format(stem=stem)


def write_report_file(
    report: DataFrame, output_dir: str, name: str, layout: ReportLayout = BATCH_LAYOUT
) -> str:
    """Write an aggregated report as a single sorted CSV file, overwriting any existing file."""
    folder = Folder(report.sparkSession, output_dir)
    lines = (
        report.coalesce(1)
        .sortWithinPartitions("region")
        .select(*layout.columns(report))
    )
    with folder.staging() as staged:
        lines.write.csv(folder.child(staged), header=layout.header, **_CSV_OPTIONS)
        (part_file,) = folder.glob(f"{staged}/part-*")
        folder.replace_file(part_file, name)
    log.info("wrote %s", folder.child(name))
    return folder.child(name)


def write_report_folder(
    report: DataFrame, path: str, layout: ReportLayout = STRICT_LAYOUT
) -> str:
    """Write a report as a new folder of sorted part files. Fails if the folder exists."""
    lines = report.orderBy("region").select(*layout.columns(report))
    lines.write.csv(path, mode="errorifexists", header=layout.header, **_CSV_OPTIONS)
    return path


def write_reports_per_file(
    reports: DataFrame, source_files: DataFrame, output_dir: str
) -> None:
    """Write each report as one CSV file in ``reports/version=N/source_file=<name>/report=<kind>/``.

    ``inputs`` holds the ``source_file`` values of this run, and each gets a clean report, if only a
    header. One rename commits the run, however many files it has, together with the table that
    ``current_reports`` reads.
    """
    spark = reports.sparkSession
    keys = ["source_file", "report"]
    required_reports = (
        reports.select(*keys)
        .union(source_files.select("source_file", F.lit("clean")))
        .distinct()
    )
    headers = required_reports.select(
        *keys, F.lit(False), *map(F.lit, BATCH_LAYOUT.labels.values())
    )
    body = reports.select(
        *keys, F.lit(True).alias("is_body"), *BATCH_LAYOUT.columns(reports)
    )
    # Use a fixed partition count, because the cost depends on file creation rather than data size.
    partitioned = body.union(headers).repartition(
        spark.sparkContext.defaultParallelism, *keys
    )
    lines = partitioned.sortWithinPartitions(
        *keys, "is_body", BATCH_LAYOUT.labels["region"]
    )

    unchanged_reports = get_current_reports(spark, output_dir).join(
        required_reports, "source_file", "left_anti"
    )
    with VersionedTable(spark, f"{output_dir}/reports").draft() as pending:
        lines.drop("is_body").write.partitionBy(*keys).csv(pending.path, **_CSV_OPTIONS)
        index = unchanged_reports.union(
            required_reports.withColumn("version", F.lit(pending.number))
        )
        index.write.parquet(f"{pending.path}/_current")


def get_current_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the current ``version`` for each ``source_file`` and ``report``.

    Only a file's most recent run is indexed, so reports that are no longer required are excluded.
    """
    runs = VersionedTable(spark, f"{output_dir}/reports")
    if (latest_version := runs.newest()) is None:
        return create_empty_table(spark, _INDEX_SCHEMA)
    return spark.read.schema(_INDEX_SCHEMA).parquet(
        f"{runs.path_of(latest_version)}/_current"
    )


def read_report_lines(
    spark: SparkSession, path: str, layout: ReportLayout
) -> DataFrame:
    """Read a report as ``line_no`` and ``line_text``. The header, if any, is line 0."""
    files = spark.read.text(path, wholetext=True).select("_metadata.file_name", "value")
    records = F.regexp_extract_all("value", F.lit(r'((?:[^"\n]++|"[^"]*+")*+)\n'))
    lines = files.select(
        "file_name", F.posexplode(records).alias("position", "line_text")
    )
    line_no = F.row_number().over(Window.orderBy("file_name", "position")) - int(
        layout.header
    )
    return lines.select(line_no.alias("line_no"), "line_text")
