"""Encode and decode returns as messages: one UTF-8 line of twelve comma-separated fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_match, reused
from tallyhouse.functions.frames import compute_once
from tallyhouse.functions.records import join_record, split_record, unquote_field
from tallyhouse.functions.text import trim_name
from tallyhouse.operators.routing import ROUTE_KEYS
from tallyhouse.operators.validation import has_unreadable_count, cast_counts
from tallyhouse.schema import (
    COUNT_COLUMNS,
    FIELDS,
    MESSAGE_KEYS,
    NAME_COLUMNS,
    PARTITION_KEYS,
)
from tallyhouse.workspace import broadcast_if_small

# Sentinel for a missing value in a message payload.
MISSING_VALUE_TOKEN = "nan"


def encode(returns_df: DataFrame, routes_df: DataFrame) -> DataFrame:
    """Encode each return as a routed message. Expects trimmed names and raw string counts.

    To avoid shuffling the returns, pass the routes through ``broadcast_if_small``.
    """
    routed_df = returns_df.join(
        routes_df.select(*ROUTE_KEYS, *PARTITION_KEYS), list(ROUTE_KEYS)
    )
    filled_df = routed_df.withColumns(
        {
            c: F.expr(f"IF({c} <> '', {c}, '{MISSING_VALUE_TOKEN}')")
            for c in COUNT_COLUMNS
        }
    )
    return compute_once(filled_df, payload=_encode_payload()).select(
        "return_id", *PARTITION_KEYS, "payload"
    )


@reused
def _encode_payload() -> Column:
    return join_record(map(F.col, FIELDS)).cast("binary")


def decode(messages_df: DataFrame) -> DataFrame:
    """Parse each payload into names and typed counts, and add a ``fault`` that is null if valid.

    The faults are 'empty', 'encoding', 'field_count' and 'not_integer'. Each message is validated
    as a whole, and malformed input never raises an error.
    """
    text = F.col("payload").cast("string")
    split_df = compute_once(
        messages_df, fields=F.when(F.is_valid_utf8(text), split_record(text))
    )
    typed_df = cast_counts(split_df.withColumns(_unquoted_fields()))
    faults = {
        "empty": F.expr("payload IS NULL OR octet_length(payload) = 0"),
        "encoding": F.isnull("fields") & ~F.is_valid_utf8(text),
        "field_count": ~F.array_size("fields").eqNullSafe(len(FIELDS)),
        "not_integer": has_unreadable_count(),
    }
    trimmed_df = typed_df.withColumns(
        {"fault": first_match(faults), **{n: trim_name(n) for n in NAME_COLUMNS}}
    )
    return trimmed_df.replace(MISSING_VALUE_TOKEN, "", list(NAME_COLUMNS)).drop(
        "fields"
    )


@reused
def _unquoted_fields() -> dict[str, Column]:
    return {
        name: unquote_field(F.get("fields", index)) for index, name in enumerate(FIELDS)
    }


def flag_assigned(messages_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Add ``is_assigned``: whether the message's partition is assigned to the consumer."""
    partitions_df = assignments_df.select(
        *PARTITION_KEYS, F.lit(True).alias("is_assigned")
    ).distinct()
    flagged_df = messages_df.join(
        broadcast_if_small(partitions_df), list(PARTITION_KEYS), "left"
    )
    return flagged_df.fillna(False, ["is_assigned"])


def filter_assigned(messages_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Filter messages to the consumer's assigned partitions."""
    partitions_df = broadcast_if_small(assignments_df.select(*PARTITION_KEYS))
    return messages_df.join(partitions_df, list(PARTITION_KEYS), "left_semi")


def get_accepted_messages(
    messages_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Decode the valid messages in the assigned partitions into typed returns."""
    decoded_df = decode(filter_assigned(messages_df, assignments_df))
    return decoded_df.filter("fault IS NULL").select(*MESSAGE_KEYS, "sent_at", *FIELDS)


def validate_messages(messages_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Decode each message and add its rejection ``reason``: 'unassigned', a fault or null."""
    reason = F.when(F.col("is_assigned"), F.col("fault")).otherwise("unassigned")
    return decode(flag_assigned(messages_df, assignments_df)).withColumn(
        "reason", reason
    )


def get_rejected_messages(
    messages_df: DataFrame, assignments_df: DataFrame
) -> DataFrame:
    """Return the rejected messages with their original payload and rejection ``reason``."""
    rejected_df = validate_messages(messages_df, assignments_df).filter(
        "reason IS NOT NULL"
    )
    return rejected_df.select(*MESSAGE_KEYS, "sent_at", "reason", "payload")


def repair_payloads(messages_df: DataFrame) -> DataFrame:
    """Fix common producer formatting errors in each ``payload``. No values are imputed.

    Invalid UTF-8 is decoded as Latin-1. Extra fields are treated as a town name with unquoted
    commas, unless one contains a digit and could be a count. Counts lose any trailing ``.0``.
    """
    as_utf8 = F.col("payload").cast("string")
    text = F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(
        F.decode("payload", "ISO-8859-1")
    )
    raw_fields = split_record(F.regexp_replace("text", r"\r\n\z", "\n"))
    parsed_df = compute_once(
        compute_once(messages_df, text=text),
        parts=F.transform(raw_fields, unquote_field),
    )

    num_extra_fields = F.array_size("parts") - len(FIELDS)
    town = F.array_join(
        F.slice("parts", len(NAME_COLUMNS), F.greatest(num_extra_fields, F.lit(0)) + 1),
        ",",
    )
    counts = F.slice("parts", -len(COUNT_COLUMNS), len(COUNT_COLUMNS))
    counts = F.transform(counts, lambda value: F.regexp_replace(value, r"\.0\z", ""))
    fields = F.concat(F.slice("parts", 1, len(NAME_COLUMNS) - 1), F.array(town), counts)
    is_repairable = (num_extra_fields == 0) | (
        (num_extra_fields > 0) & ~town.rlike("[0-9]")
    )
    record = join_record(F.get("mended", index) for index in range(len(FIELDS)))
    payload = (
        F.when(F.isnotnull("mended"), record).otherwise(F.col("text")).cast("binary")
    )
    repaired_df = compute_once(
        compute_once(parsed_df, mended=F.when(is_repairable, fields)), repaired=payload
    )
    return repaired_df.withColumn("payload", F.col("repaired")).select(
        *messages_df.columns
    )
