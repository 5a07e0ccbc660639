"""String trimming and name normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

BYTE_ORDER_MARK = chr(0xFEFF)


def trim_name(name: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace. Null becomes an empty string."""
    return F.coalesce(_trim(as_column(name), r"(?U:\s)"), F.lit(""))


def trim_controls(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and ASCII control characters."""
    return _trim(as_column(text), r"[\x00-\x20]")


def _trim(text: Column, padding: str) -> Column:
    # Fast path: nearly all padding is trailing spaces. If rtrim leaves visible ASCII at both
    # ends, no padding remains and the much slower regex can be skipped.
    right_trimmed = F.rtrim(text)
    is_fully_trimmed = text.between("!", "~") & F.substring(
        right_trimmed, -1, 1
    ).between("!", "~")
    regex_trimmed = F.regexp_replace(
        text, rf"\A{padding}++|(?<!{padding}){padding}++\z", ""
    )
    return F.when(is_fully_trimmed, right_trimmed).otherwise(regex_trimmed)


def is_blank(line: ColumnOrName) -> Column:
    """Check whether a line is empty or contains only ASCII whitespace."""
    return as_column(line).rlike(r"\A\s*+\z")


def topic_name(region: ColumnOrName) -> Column:
    """Convert a region to a topic name: replace spaces with underscores and drop apostrophes."""
    return F.translate(region, " '", "_")
