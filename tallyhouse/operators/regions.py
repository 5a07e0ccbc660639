"""Reconciliation of region names in the returns against the registry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import aliased, sums
from tallyhouse.functions.frames import count_rows, create_literal_df
from tallyhouse.sources.registry import with_records
from tallyhouse.workspace import broadcast_if_small, checkpoint_and_measure

# The region missing from the registry, and the commonly misspelled one used as the fallback.
UNLISTED_REGIONS = ("VALLE D'AOSTA",)
FALLBACK_REGION = "SICILIA"


def get_official_regions(
    pages_df: DataFrame, unlisted: Sequence[str] = UNLISTED_REGIONS
) -> DataFrame:
    """Return each uppercased registry region and each unlisted one, with its ``record_count``."""
    names_df = with_records(pages_df, ["Regione"]).select(
        F.explode("records.Regione").alias("name")
    )
    records_df = names_df.dropna().selectExpr(
        "upper(name) AS region", "1 AS record_count"
    )
    if unlisted:
        unlisted_df = create_literal_df(
            pages_df.sparkSession, records_df.columns, [(name, 0) for name in unlisted]
        )
        records_df = records_df.union(unlisted_df)
    return records_df.groupBy("region").agg(*sums("record_count"))


def repair_regions(
    df: DataFrame, regions_df: DataFrame, fallback: str | None = FALLBACK_REGION
) -> DataFrame:
    """Replace unknown regions with ``fallback`` and flag those rows as ``region_repaired``.

    Without a fallback, names are unchanged. Reports aggregate first, so few rows need repairing.
    To repair a large table without shuffling it, wrap ``regions_df`` in ``broadcast_if_small``.
    """
    if not fallback:
        return df.withColumn("region_repaired", F.lit(False))
    official_df = regions_df.selectExpr("region AS official_region")
    joined_df = df.join(
        official_df, F.col("region") == F.col("official_region"), "left"
    )
    repaired_columns = {
        "region": F.coalesce("official_region", F.lit(fallback)),
        "region_repaired": F.isnull("official_region"),
    }
    return joined_df.withColumns(repaired_columns).drop("official_region")


def find_unknown_regions(trimmed_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Find regions in the returns that have no official match, with their ``row_count``."""
    return count_rows(trimmed_df, "region").join(regions_df, "region", "left_anti")


def find_region_mismatches(trimmed_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Find regions that are 'unknown' to the registry or 'missing' from the returns."""
    joined_df = count_rows(trimmed_df, "region").join(regions_df, "region", "full")
    return joined_df.filter("row_count IS NULL OR record_count IS NULL").selectExpr(
        "region",
        "IF(row_count IS NULL, 'missing', 'unknown') AS side",
        "coalesce(row_count, 0) AS row_count",
    )


def find_nearest_regions(
    trimmed_df: DataFrame,
    regions_df: DataFrame,
    fallback: str = FALLBACK_REGION,
    names_per_block: int = 1000,
) -> DataFrame:
    """Match each unknown, nonempty region to the nearest official one by Levenshtein distance.

    Only distinct names are compared. Official names are batched into bounded-size arrays. A real
    registry fits in one, so the join produces a row per unknown name rather than per pair.
    """
    official_regions = checkpoint_and_measure(regions_df.select("region"))
    max_block_id = official_regions.facts.row_count // names_per_block
    block_id = F.pmod(F.hash("region"), F.lit(max_block_id + 1)).alias("block")
    blocks_df = official_regions.rows.groupBy(block_id).agg(
        F.collect_list("region").alias("names")
    )

    def score_candidate(name: Column) -> Column:
        return F.struct(
            *aliased(distance=F.levenshtein(F.upper("region"), name), name=name)
        )

    return (
        find_unknown_regions(trimmed_df.filter("region <> ''"), official_regions.lookup)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max_block_id))))
        .join(broadcast_if_small(blocks_df), "block")
        .groupBy("region", "row_count")
        .agg(F.min(F.array_min(F.transform("names", score_candidate))).alias("best"))
        .select(
            "region",
            "row_count",
            F.col("best.name").alias("nearest_region"),
            "best.distance",
            (F.col("best.name") == fallback).alias("fallback_agrees"),
        )
    )


def sum_votes_by_home_region(
    clean_df: DataFrame,
    regions_df: DataFrame,
    registry_df: DataFrame,
    fallback: str = FALLBACK_REGION,
) -> DataFrame:
    """Sum the votes reassigned to ``fallback`` by their province's registered ``home_region``.

    Votes whose home region is the fallback are correctly assigned, so they are excluded.
    ``home_region`` is null if the registry lists the province (ignoring case) under multiple
    regions or none.
    """
    vote_columns = ("voters", "votes_yes", "votes_no")
    area_totals = clean_df.groupBy("region", F.upper("province").alias("province"))
    area_totals = area_totals.agg(F.count("*").alias("row_count"), *sums(*vote_columns))
    unique_region = F.when(F.min("region") == F.max("region"), F.min("region")).alias(
        "home_region"
    )
    provinces_df = registry_df.filter("region <> '' AND province <> ''").select(
        "region", "province"
    )
    home_regions_df = provinces_df.distinct().groupBy("province").agg(unique_region)
    unmatched_df = area_totals.join(regions_df, "region", "left_anti").join(
        home_regions_df, "province", "left"
    )
    misassigned_df = unmatched_df.filter(~F.col("home_region").eqNullSafe(fallback))
    return misassigned_df.groupBy("home_region").agg(*sums("row_count", *vote_columns))
