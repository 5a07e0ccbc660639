"""Loaders for a dataset's tables at each preprocessing stage used by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.regions import get_official_regions
from tallyhouse.operators.towns import extract_town_records
from tallyhouse.operators.validation import (
    classify_returns,
    filter_clean,
    trim_names,
    cast_counts,
)
from tallyhouse.sources.datasets import read_table, stream_table
from tallyhouse.sources.registry import with_records

# Also used to name the reports on this table.
RETURNS_TABLE = "town_returns"


def load_raw_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the returns without any preprocessing."""
    return read_table(spark, data_dir, RETURNS_TABLE)


def load_trimmed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the returns with trimmed names and raw counts."""
    return trim_names(load_raw_returns(spark, data_dir))


def load_typed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the returns with trimmed names and integer counts, without validation."""
    return trim_names(cast_counts(load_raw_returns(spark, data_dir)))


def load_classified_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed returns with their validation status."""
    return classify_returns(load_raw_returns(spark, data_dir))


def load_clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed returns that pass every validation rule."""
    return filter_clean(load_classified_returns(spark, data_dir))


def load_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the official regions."""
    return get_official_regions(read_table(spark, data_dir, "registry_pages"))


def load_registry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the town records from the registry."""
    return extract_town_records(
        with_records(read_table(spark, data_dir, "registry_pages"))
    )


def load_subscription(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the message log as a stream, along with its consumer's partition assignments."""
    messages = stream_table(spark, data_dir, "return_messages")
    return messages, read_table(spark, data_dir, "topic_partitions")
