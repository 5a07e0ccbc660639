"""Strict validation, which parses plain text lines and rejects any that fail a check."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_match
from tallyhouse.functions.text import trim_controls
from tallyhouse.operators.validation import (
    FORMAT_ERRORS,
    RULE_VIOLATIONS,
    has_status,
    validate_counts,
)
from tallyhouse.schema import FIELDS, NAME_COLUMNS

# A token that identifies header lines, and a known misspelling of a region name.
HEADER_MARKER = "ELETTORI"
MISSPELT_REGION = "SICLIA"


def drop_header_lines(lines: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Drop every line containing the marker, including headers repeated mid-file."""
    return lines.filter(~F.col("line_text").contains(marker))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add the twelve fields by splitting on every semicolon, even in quotes; null if missing."""
    tokenized = lines.withColumn("fields", F.split("line_text", ";", len(FIELDS) + 1))
    parsed = tokenized.withColumns(
        {name: F.get("fields", index) for index, name in enumerate(FIELDS)}
    )
    return parsed.withColumns(
        {name: trim_controls(name) for name in NAME_COLUMNS}
    ).drop("fields")


def has_invalid_name() -> Column:
    """Check whether a trimmed row has a misspelt region or an empty town name."""
    return F.col("region").contains(MISSPELT_REGION) | (F.col("town") == "")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line and add its rejection ``reason``: 'format', 'rule' or null if valid."""
    typed_df = validate_counts(
        split_lines(drop_header_lines(lines)), allow_padding=True
    )
    reasons = {
        "format": has_status(*FORMAT_ERRORS) | has_invalid_name(),
        "rule": has_status(*RULE_VIOLATIONS),
    }
    return typed_df.withColumn("reason", first_match(reasons)).drop("raw", "status")


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the typed rows that pass strict validation."""
    return validate_lines(lines).filter("reason IS NULL").select(*FIELDS)


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that fail strict validation, unchanged, with the rejection reason."""
    rejected = validate_lines(lines).filter("reason IS NOT NULL")
    return rejected.select("source_file", "line_text", "reason")
