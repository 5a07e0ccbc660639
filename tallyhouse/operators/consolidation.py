"""Merge three feeds into one result per town, resolving duplicates, conflicts and typos."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sums
from tallyhouse.functions.text import trim_name
from tallyhouse.operators.messages import validate_messages
from tallyhouse.operators.spelling import propose_registered_names
from tallyhouse.operators.validation import (
    classify_returns,
    uppercase_names,
    has_status,
)
from tallyhouse.schema import COUNT_COLUMNS, FIELDS, PARTITION_KEYS
from tallyhouse.sources.return_files import parse_returns_from_lines
from tallyhouse.workspace import checkpoint_partitioned

FEEDS = ("returns", "lines", "messages")
_TOWN = ["province", "town"]


def validate_feeds(
    returns_df: DataFrame,
    lines_df: DataFrame,
    messages_df: DataFrame,
    assignments_df: DataFrame,
) -> DataFrame:
    """Union and validate the feeds, returning ``feed``, ``row_id``, typed fields and ``status``.

    The status is a batch status, 'nameless' or a message rejection reason.
    The ``raw`` and ``payload`` columns are null for clean rows.
    """

    def normalize_feed(
        df: DataFrame, feed_name: str, id_col: str, *extra_columns: str
    ) -> DataFrame:
        fields = (f"string({field}) AS {field}" for field in FIELDS)
        return df.selectExpr(
            f"'{feed_name}' AS feed", f"{id_col} AS row_id", *fields, *extra_columns
        )

    file_feeds_df = normalize_feed(returns_df, "returns", "return_id").union(
        normalize_feed(parse_returns_from_lines(lines_df), "lines", "line_id")
    )
    message_feed_df = normalize_feed(
        validate_messages(messages_df, assignments_df),
        "messages",
        "msg_offset",
        *PARTITION_KEYS,
        "payload",
        "reason",
    )
    combined_df = file_feeds_df.unionByName(message_feed_df, allowMissingColumns=True)
    validated_df = classify_returns(
        combined_df, extra_rules={"nameless": trim_name("town") == ""}
    )
    validated_df = validated_df.withColumn(
        "status", F.coalesce("reason", "status")
    ).drop("reason")
    is_rejected = ~has_status("clean")
    return validated_df.withColumns(
        {c: F.when(is_rejected, F.col(c)) for c in ("raw", "payload")}
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows of all feeds with their raw values and rejection ``reason``."""
    return validated_df.filter(~has_status("clean")).selectExpr(
        "feed", "row_id", *PARTITION_KEYS, "status AS reason", "raw.*", "payload"
    )


def final_results(
    validated_df: DataFrame, records: DataFrame, precedence: Sequence[str] = FEEDS
) -> DataFrame:
    """Return one deduplicated result for each town that is registered or has a clean row.

    An unregistered name is mapped to a registered name in the same province if exactly one is a
    single typo away. Counts come from the latest row of the highest-precedence feed.
    """
    if sorted(precedence) != sorted(FEEDS):
        raise ValueError(f"the precedence must name each of {', '.join(FEEDS)} once")
    feed_priority = -F.array_position(F.array(*map(F.lit, precedence)), F.col("feed"))
    candidate = F.struct(
        feed_priority.alias("standing"),
        "row_id",
        *PARTITION_KEYS,
        "feed",
        "region",
        *COUNT_COLUMNS,
    )
    # Deduplicate by spelling first so that frequently reported towns do not skew the joins below.
    spellings_df = checkpoint_partitioned(
        uppercase_names(validated_df.filter(has_status("clean")))
        .groupBy(*_TOWN)
        .agg(F.count("*").alias("candidate_count"), F.max(candidate).alias("winner"))
    )
    registry_df = checkpoint_partitioned(
        records.groupBy(*_TOWN).agg(F.expr("min(nullif(region, '')) AS region"))
    )
    # Both are partitioned by town, so only the unregistered spellings are shuffled from here on.
    registered_df = registry_df.withColumn("registered", F.lit(True)).join(
        spellings_df, _TOWN, "left"
    )
    corrected_df = _correct_spellings(
        spellings_df.join(registry_df, _TOWN, "left_anti"), registry_df
    )
    additions_df = corrected_df.withColumnsRenamed(
        {"candidate_count": "added_count", "winner": "rival"}
    )
    towns_df = registered_df.join(additions_df, _TOWN, "full").withColumn(
        "winner", F.greatest("winner", "rival")
    )
    return towns_df.selectExpr(
        *_TOWN,
        "coalesce(region, winner.region, '') AS region",
        "registered IS NOT NULL AS registered",
        "coalesce(candidate_count, 0) + coalesce(added_count, 0) AS candidate_count",
        *(f"winner.{name} AS {name}" for name in ("feed", *COUNT_COLUMNS)),
    )


def _correct_spellings(unmatched_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Merge unregistered spellings under their unique fuzzy match; the others keep their name."""
    proposals_df = propose_registered_names(unmatched_df.select(*_TOWN), registry_df)
    corrected_df = unmatched_df.join(
        proposals_df.filter("candidate_count = 1").select(*_TOWN, "proposed_town"),
        _TOWN,
        "left",
    ).withColumn("town", F.coalesce("proposed_town", "town"))
    return corrected_df.groupBy(*_TOWN).agg(
        *sums("candidate_count"), F.max("winner").alias("winner")
    )
