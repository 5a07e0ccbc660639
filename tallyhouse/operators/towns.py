"""Town-level registry extraction, coverage, duplicate detection and feed reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sum_columns, aliased, first_match, sums
from tallyhouse.functions.frames import latest_per_key
from tallyhouse.operators.validation import (
    uppercase_names,
    has_unreadable_count,
    filter_named_towns,
)
from tallyhouse.schema import COUNT_COLUMNS, NAME_COLUMNS


def extract_town_records(parsed_pages: DataFrame) -> DataFrame:
    """Extract the upper-cased names and ``registry_id`` of each registry record with a town."""
    records = parsed_pages.select(F.inline("records")).filter("Comune <> ''")
    return records.selectExpr(
        "coalesce(upper(Regione), '') AS region",
        "coalesce(upper(Provincia), '') AS province",
        "upper(Comune) AS town",
        "try_cast(_id AS BIGINT) AS registry_id",
    )


def get_registered_towns(records: DataFrame) -> DataFrame:
    """Return one row per registered town, with its minimum ID and distinct ID count."""
    id_aggregates = aliased(
        registry_id=F.min("registry_id"), id_count=F.count_distinct("registry_id")
    )
    return records.groupBy(*NAME_COLUMNS).agg(*id_aggregates)


def compute_registry_coverage(
    classified_df: DataFrame, records: DataFrame
) -> DataFrame:
    """Compute the reporting coverage of registered towns and count unknown names per province."""
    reported = uppercase_names(filter_named_towns(classified_df)).selectExpr(
        "province", "town", "false AS registered", "status = 'clean' AS clean"
    )
    combined = reported.union(records.selectExpr("province", "town", "true", "false"))
    town_flags = combined.groupBy("province", "town").agg(
        F.bool_or("registered").alias("registered"),
        F.bool_or(~F.col("registered")).alias("reported"),
        F.bool_or("clean").alias("clean"),
    )
    province_counts = town_flags.groupBy("province").agg(
        F.expr("count_if(registered) AS registered_towns"),
        F.expr("count_if(registered AND reported) AS reported_towns"),
        F.expr("count_if(registered AND clean) AS clean_towns"),
        F.expr("count_if(NOT registered) AS unregistered_towns"),
    )
    return province_counts.withColumn(
        "coverage", F.try_divide("clean_towns", "registered_towns")
    )


def find_duplicate_towns(trimmed_df: DataFrame) -> DataFrame:
    """Find towns with multiple returns and count the distinct versions of their raw counts."""
    by_town = filter_named_towns(trimmed_df).groupBy(*NAME_COLUMNS)
    return by_town.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct(*COUNT_COLUMNS)).alias("version_count"),
        F.min("return_id").alias("first_return_id"),
        F.max("return_id").alias("last_return_id"),
    ).filter("row_count > 1")


def get_latest_returns(typed_df: DataFrame) -> DataFrame:
    """Keep the return with the highest ``return_id`` for each named town."""
    return latest_per_key(
        filter_named_towns(typed_df),
        NAME_COLUMNS,
        "return_id",
        ["return_id", *COUNT_COLUMNS],
    )


def sum_superseded_votes(clean_df: DataFrame) -> DataFrame:
    """Sum, per region, the votes in returns superseded by a later return for the same town."""
    vote_columns = ("voters", "votes_yes", "votes_no")
    superseded_sums = (
        (F.sum(column) - F.max_by(column, "return_id")).alias(column)
        for column in vote_columns
    )
    by_town = filter_named_towns(clean_df).groupBy(*NAME_COLUMNS)
    town_totals = by_town.agg(
        (F.count("*") - 1).alias("superseded_rows"), *superseded_sums
    )
    by_region = town_totals.filter("superseded_rows > 0").groupBy("region")
    return by_region.agg(
        F.count("*").alias("repeated_towns"), *sums("superseded_rows", *vote_columns)
    )


def compare_feeds(typed_df: DataFrame, decoded_messages: DataFrame) -> DataFrame:
    """Compare each town's latest parseable return from the files with its latest message."""
    file_returns = get_latest_returns(typed_df.filter(~has_unreadable_count()))
    file_returns = file_returns.select(
        *NAME_COLUMNS, F.struct(*COUNT_COLUMNS).alias("file")
    )
    messages = filter_named_towns(decoded_messages).withColumn(
        "stream", F.struct(*COUNT_COLUMNS)
    )
    sort_key = F.struct("sent_at", "msg_offset", "topic", "partition_no")
    stream_returns = latest_per_key(messages, NAME_COLUMNS, sort_key, ["stream"])

    mismatch_count = sum_columns(
        F.expr(f"int(file.{column} <> stream.{column})") for column in COUNT_COLUMNS
    )
    verdict_conditions = {
        "file_only": F.isnull("stream"),
        "stream_only": F.isnull("file"),
        "equal": mismatch_count == 0,
    }
    return file_returns.join(stream_returns, list(NAME_COLUMNS), "full").select(
        *NAME_COLUMNS,
        first_match(verdict_conditions, otherwise="differs").alias("verdict"),
        F.col("file.voters").alias("file_voters"),
        F.col("stream.voters").alias("stream_voters"),
        mismatch_count.alias("differing_counts"),
    )
