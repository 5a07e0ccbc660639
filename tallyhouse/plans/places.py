"""Queries for the registry, place name matching, duplicate detection and feed reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import tables
from tallyhouse.operators import consolidation, regions, spelling, towns
from tallyhouse.operators.messages import get_accepted_messages
from tallyhouse.plans import inputs
from tallyhouse.sources.datasets import read_table
from tallyhouse.workspace import broadcast_if_small, new_scratch_path


def registry_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the official regions, including the one missing from the registry."""
    return inputs.load_regions(spark, data_dir)


def registry_towns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the registry as a flat table of towns, and quarantine unparseable pages."""
    pages = read_table(spark, data_dir, "registry_pages")
    return tables.store_registered_towns(pages, output_dir or new_scratch_path(spark))


def region_key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the regions that appear only in the returns or only in the registry."""
    official_regions = inputs.load_regions(spark, data_dir)
    return regions.find_region_mismatches(
        inputs.load_trimmed_returns(spark, data_dir), official_regions
    )


def nearest_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest region for each unknown name, and show where the fallback is wrong."""
    return regions.find_nearest_regions(
        inputs.load_trimmed_returns(spark, data_dir),
        inputs.load_regions(spark, data_dir),
    )


def misplaced_votes(
    spark: SparkSession, data_dir: str, fallback: str = regions.FALLBACK_REGION
) -> DataFrame:
    """Sum the votes assigned to the fallback region by the region their province belongs to."""
    clean_df = inputs.load_clean_returns(spark, data_dir)
    official_regions = inputs.load_regions(spark, data_dir)
    records = inputs.load_registry_records(spark, data_dir)
    return regions.sum_votes_by_home_region(
        clean_df, official_regions, records, fallback
    )


def registry_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per province, how many registered towns have a return and how many a clean one."""
    records = inputs.load_registry_records(spark, data_dir)
    return towns.compute_registry_coverage(
        inputs.load_classified_returns(spark, data_dir), records
    )


def match_misspelt_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a registered town at edit distance 1, if any, for each unregistered name."""
    records = inputs.load_registry_records(spark, data_dir)
    return spelling.propose_registered_names(
        inputs.load_trimmed_returns(spark, data_dir), records
    )


def town_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spellings linked by single edits, to detect duplicate returns without a registry."""
    return spelling.cluster_spellings(inputs.load_trimmed_returns(spark, data_dir))


def repeated_town_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find towns with duplicate returns, and show whether their counts differ."""
    return towns.find_duplicate_towns(inputs.load_trimmed_returns(spark, data_dir))


def double_counted_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, per region, the votes in the clean report from duplicate or superseded returns."""
    official_regions = broadcast_if_small(inputs.load_regions(spark, data_dir))
    return towns.sum_superseded_votes(
        regions.repair_regions(
            inputs.load_clean_returns(spark, data_dir), official_regions
        )
    )


def reconcile_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each town's latest counts in the files with those in the message log."""
    messages = read_table(spark, data_dir, "return_messages")
    decoded_messages = get_accepted_messages(
        messages, read_table(spark, data_dir, "topic_partitions")
    )
    return towns.compare_feeds(
        inputs.load_typed_returns(spark, data_dir), decoded_messages
    )


def consolidate_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    precedence: str = ",".join(consolidation.FEEDS),
) -> DataFrame:
    """Merge all feeds, store one final result per town, and report the towns still missing one."""
    feed_tables = (
        "town_returns",
        "return_lines",
        "return_messages",
        "topic_partitions",
    )
    validated_feeds = consolidation.validate_feeds(
        *(read_table(spark, data_dir, table) for table in feed_tables)
    )
    records = inputs.load_registry_records(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    return tables.store_final_results(
        validated_feeds, records, output_path, precedence.split(",")
    )
