"""Queries that validate returns and store both the clean and the rejected rows."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import tables
from tallyhouse.operators import anomalies
from tallyhouse.plans import inputs
from tallyhouse.schema import FIELDS
from tallyhouse.sources.datasets import read_table
from tallyhouse.workspace import new_scratch_path


def classify_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast every return, and label it with the first validation rule it fails."""
    return inputs.load_classified_returns(spark, data_dir).select(
        "return_id", *FIELDS, "status"
    )


def clean_returns_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the clean returns by region so downstream analyses need not repeat the cleaning."""
    raw_df = inputs.load_raw_returns(spark, data_dir)
    regions = inputs.load_regions(spark, data_dir)
    return tables.store_clean_returns(
        raw_df, regions, output_dir or new_scratch_path(spark)
    )


def quarantine_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the unmodified rejected returns by rejection reason for manual review."""
    return tables.store_quarantine(
        inputs.load_raw_returns(spark, data_dir), output_dir or new_scratch_path(spark)
    )


def strict_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the lines rejected by the strict job, separating format errors from rule violations."""
    lines = read_table(spark, data_dir, "return_lines")
    return tables.store_strict_rejects(lines, output_dir or new_scratch_path(spark))


def missing_count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns with a missing count of electors, male electors or voters."""
    return anomalies.missing_counts(inputs.load_trimmed_returns(spark, data_dir))


def balance_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns whose ballot total differs from voters, indicating a miscount or fraud."""
    return anomalies.unbalanced_returns(inputs.load_classified_returns(spark, data_dir))


def balance_rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the well-formed returns that pass and fail the balance rule."""
    return anomalies.balance_summary(inputs.load_classified_returns(spark, data_dir))


def quality_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation failures by province and rule."""
    return anomalies.quality_summary(
        inputs.load_classified_returns(spark, data_dir), "region", "province"
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the returns rejected by each rule, in evaluation order."""
    return anomalies.validation_funnel(inputs.load_classified_returns(spark, data_dir))
