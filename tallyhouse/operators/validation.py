"""Trimming, casting and validation of returns. All functions also support streaming DataFrames."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import all_of, any_of, first_match, reused
from tallyhouse.functions.frames import compute_once
from tallyhouse.functions.numbers import (
    CONTROL_PADDING,
    NO_PADDING,
    WHITE_SPACE_PADDING,
    is_digits,
    parse_integer,
    wide_sum,
)
from tallyhouse.functions.text import trim_name
from tallyhouse.schema import (
    BALLOT_COLUMNS,
    COUNT_COLUMNS,
    FIELDS,
    DIGITS_ONLY_COLUMNS,
    NAME_COLUMNS,
    NONZERO_COLUMNS,
)

FORMAT_ERRORS = ("dirty", "incomplete")
RULE_VIOLATIONS = ("unbalanced", "zero")
REJECTION_STATUSES = (*FORMAT_ERRORS, *RULE_VIOLATIONS)
STATUSES = ("clean", *REJECTION_STATUSES)
RECOVERY_CANDIDATES = ("dirty", "zero")

_cached_trim_name = reused(trim_name)
_cached_parse_integer = reused(parse_integer)


def has_status(*statuses: str) -> Column:
    """Check whether a classified row has one of the given statuses."""
    return F.col("status").isin(*statuses)


@reused
def business_rules() -> Mapping[str, Column]:
    """Return the violation conditions for well-formed counts, in evaluation order."""
    return {
        "unbalanced": wide_sum(*BALLOT_COLUMNS) != F.col("voters"),
        "zero": any_of(F.col(column) == 0 for column in NONZERO_COLUMNS),
    }


@reused
def has_unreadable_count() -> Column:
    """Check whether any count in a typed row could not be parsed as an integer."""
    return any_of(map(F.isnull, COUNT_COLUMNS))


def trim_names(raw_df: DataFrame) -> DataFrame:
    """Trim region, province and town, replacing nulls with empty strings."""
    return raw_df.withColumns({name: _cached_trim_name(name) for name in NAME_COLUMNS})


def filter_named_towns(trimmed_df: DataFrame) -> DataFrame:
    """Keep the returns with a non-empty town name."""
    return (
        compute_once(trimmed_df, is_named=F.col("town") != "")
        .filter("is_named")
        .drop("is_named")
    )


def uppercase_names(df: DataFrame) -> DataFrame:
    """Upper-case province and town for case-insensitive comparison."""
    return df.withColumns({name: F.upper(name) for name in ("province", "town")})


def cast_counts(
    raw_df: DataFrame,
    count_columns: Sequence[str] = COUNT_COLUMNS,
    padding: str = WHITE_SPACE_PADDING,
) -> DataFrame:
    """Cast the given count columns to integers; unparseable values become null."""
    parsed = compute_once(
        raw_df,
        **{
            f"typed_{column}": _cached_parse_integer(column, padding)
            for column in count_columns
        },
    )
    return parsed.selectExpr(
        *(
            f"typed_{name} AS {name}" if name in count_columns else f"`{name}`"
            for name in raw_df.columns
        )
    )


def validate_counts(
    raw_df: DataFrame,
    allow_padding: bool = False,
    extra_rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Cast the counts and add a ``status`` column naming the first rule that the row fails.

    - ``dirty``: electors, electors_m or voters is not a digits-only string.
    - ``incomplete``: at least one count is not an integer.
    - ``unbalanced``: the five ballot counts do not sum to voters.
    - ``zero``: voters, voters_m, votes_yes or votes_no is 0.
    - the label of one of ``extra_rules``, which are conditions on the typed counts.
    - ``clean`` otherwise.

    The original fields are preserved in the ``raw`` struct. With ``allow_padding``, spaces and
    control characters around a count are accepted.
    """
    padding = CONTROL_PADDING if allow_padding else WHITE_SPACE_PADDING
    df = raw_df.withColumn("raw", F.expr(f"struct({', '.join(FIELDS)})"))
    typed_df = cast_counts(
        compute_once(df, is_dirty=_is_dirty(allow_padding)), padding=padding
    )
    rules = {
        "dirty": F.col("is_dirty"),
        "incomplete": has_unreadable_count(),
        **business_rules(),
    }
    status = first_match({**rules, **(extra_rules or {})}, otherwise="clean")
    return typed_df.withColumn("status", status).drop("is_dirty")


def classify_returns(
    raw_df: DataFrame, extra_rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """Trim names, cast counts, and add ``status`` and the ``raw`` struct to every return."""
    return trim_names(validate_counts(raw_df, extra_rules=extra_rules))


def filter_clean(classified_df: DataFrame) -> DataFrame:
    """Keep the returns that pass every validation rule."""
    return classified_df.filter(has_status("clean")).drop("status", "raw")


def filter_rejected(
    classified_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Select the original fields, status and ``passthrough_columns`` of rejected returns."""
    return classified_df.filter(~has_status("clean")).select(
        *passthrough_columns,
        "raw.*",
        "status",
        has_status(*RECOVERY_CANDIDATES).alias("recovery_candidate"),
    )


@reused
def _is_dirty(allow_padding: bool) -> Column:
    padding = CONTROL_PADDING if allow_padding else NO_PADDING
    return ~all_of(is_digits(column, padding) for column in DIGITS_ONLY_COLUMNS)
