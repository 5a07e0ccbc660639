"""Parsing of counts from strings, and overflow-safe arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, sum_columns, as_column, reused

# Regex patterns for the padding allowed around a number.
NO_PADDING = ""
WHITE_SPACE_PADDING = r"\s*+"
CONTROL_PADDING = r"[\x00-\x20]*+"

# Strings treated as missing values.
MISSING_TOKENS = ("", "NaN", "nan")


def is_missing(cell: ColumnOrName) -> Column:
    """Check whether a cell is null, empty or a NaN string."""
    return F.isnull(cell) | as_column(cell).isin(*MISSING_TOKENS)


def is_digits(cell: ColumnOrName, padding: str = NO_PADDING) -> Column:
    """Check whether a cell is one or more ASCII digits, ignoring ``padding``. Never null."""
    return F.isnotnull(cell) & as_column(cell).rlike(rf"\A{padding}[0-9]+{padding}\z")


def is_decimal(cell: ColumnOrName) -> Column:
    """Check whether a cell is a number of any length, with an optional sign and fraction."""
    return as_column(cell).rlike(r"\A\s*+[+-]?[0-9]++(?:\.[0-9]++)?\s*+\z")


def parse_integer(cell: ColumnOrName, padding: str = WHITE_SPACE_PADDING) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null if invalid or out of range."""
    cell = as_column(cell)
    # Validate first: the cast alone accepts any padding and is slow on invalid input.
    return F.when(
        cell.rlike(rf"\A{padding}[+-]?[0-9]+{padding}\z"), cell.try_cast("bigint")
    )


def salvage_digits(cell: ColumnOrName) -> Column:
    """Strip non-digits and parse the rest (``12a00`` gives 1200); 0 if empty or on overflow."""
    digits = F.concat(F.lit("0"), F.regexp_replace(cell, "[^0-9]+", ""))
    return F.coalesce(digits.try_cast("bigint"), F.lit(0))


def wide(count: ColumnOrName) -> Column:
    """Widen a count to decimal so that sums and products can use up to 38 digits."""
    return as_column(count).cast("decimal(19, 0)")


@reused
def wide_sum(*counts: str) -> Column:
    """Return the exact row-wise sum of the count columns as a decimal."""
    return sum_columns(wide(count) for count in counts)


def to_count(value: Column) -> Column:
    """Truncate a number toward zero to a bigint, returning null on overflow."""
    return value.try_cast("bigint")


def quotient(dividend: Column, divisor: Column) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", dividend, divisor)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def logit(proportion: Column, margin: float) -> Column:
    """Return the log-odds of a proportion after clamping it to ``[margin, 1 - margin]``."""
    return -F.log(1 / clamp(proportion, margin, 1 - margin) - 1)


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a proportion."""
    return 1 / (1 + F.exp(-log_odds))


def doubling_bucket(count: ColumnOrName) -> Column:
    """Round a positive count down to a power of two. Zero maps to 0 and negatives to -1."""
    count = as_column(count)
    power = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(count)) - 1
    )
    return F.when(count > 0, power).when(count == 0, 0).when(count < 0, -1)
