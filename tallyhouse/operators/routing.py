"""Message log routing: one topic per region, with one partition per province."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import aliased
from tallyhouse.functions.text import topic_name
from tallyhouse.operators.regions import FALLBACK_REGION, repair_regions

ROUTE_KEYS = ("region", "province")
ROUTE_SCHEMA = (
    "region string, province string, topic string, partition_no int, row_count bigint"
)
PARTITIONS_PER_TOPIC = 15


def get_first_occurrences(
    trimmed_df: DataFrame,
    regions_df: DataFrame,
    fallback: str | None = FALLBACK_REGION,
    **extra_aggs: Column,
) -> DataFrame:
    """Return ``first_return_id`` and ``row_count`` per repaired region and province.

    ``extra_aggs`` are applied in both aggregation stages, so each must aggregate the column it
    is named after.
    """
    aggs = _merge_aggregates(extra_aggs)
    returns_df = trimmed_df.withColumns(
        {"first_return_id": F.col("return_id"), "row_count": F.lit(1)}
    )
    preaggregated_df = returns_df.groupBy(*ROUTE_KEYS).agg(*aggs)
    return (
        repair_regions(preaggregated_df, regions_df, fallback)
        .groupBy(*ROUTE_KEYS)
        .agg(*aggs)
    )


def _merge_aggregates(extra_aggs: dict[str, Column]) -> list[Column]:
    base_aggs = {
        "first_return_id": F.min("first_return_id"),
        "row_count": F.sum("row_count"),
    }
    return aliased(**base_aggs | extra_aggs)


def list_provinces(
    occurrences_df: DataFrame, num_partitions: int = PARTITIONS_PER_TOPIC
) -> DataFrame:
    """List each region's provinces by first occurrence and check they fit a topic's partitions."""
    sorted_provinces = F.sort_array(
        F.collect_list(F.struct("first_return_id", "province"))
    )
    return occurrences_df.groupBy("region").agg(
        F.count("*").alias("province_count"),
        F.array_join(sorted_provinces["province"], "|").alias("provinces"),
        (F.count("*") <= num_partitions).alias("fits_topic"),
    )


def extend_routes(
    routes_df: DataFrame, occurrences_df: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Merge a batch into the routes, keeping existing partition numbers and appending new ones."""
    merged_df = (
        routes_df.unionByName(occurrences_df, allowMissingColumns=True)
        .groupBy(*ROUTE_KEYS)
        .agg(F.max("partition_no").alias("known_no"), *_merge_aggregates(extra_aggs))
    )
    # The window runs over one row per province, not per return.
    region_window = Window.partitionBy("region").orderBy(
        F.asc_nulls_last("known_no"), "first_return_id"
    )
    return merged_df.select(
        *ROUTE_KEYS,
        topic_name("region").alias("topic"),
        (F.row_number().over(region_window) - 1).alias("partition_no"),
        "row_count",
        *extra_aggs,
    )
