"""Detect and summarize returns that fail validation rules or sanity checks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import aliased, all_of, any_of, stack_rows
from tallyhouse.functions.numbers import is_missing, to_count, wide_sum
from tallyhouse.operators.validation import (
    REJECTION_STATUSES,
    FORMAT_ERRORS,
    STATUSES,
    has_status,
    cast_counts,
)
from tallyhouse.schema import (
    BALLOT_COLUMNS,
    COUNT_COLUMNS,
    DIGITS_ONLY_COLUMNS,
    NAME_COLUMNS,
    SPOILT_BALLOT_COLUMNS,
)

# Counts outside these bounds are unusual for this kind of referendum.
UPPER_BOUNDS = {"votes_no": 900_000, "votes_contested": 15}
LOWER_BOUNDS = {"voters_m": 10}

# Maps each fault to a (subtotal, total) column pair. The subtotal must not exceed the total.
_PART_OVER_WHOLE = {
    "voters_over_electors": ("voters", "electors"),
    "male_electors_over_electors": ("electors_m", "electors"),
    "male_voters_over_voters": ("voters_m", "voters"),
}


def has_no_spoilt_ballot() -> Column:
    """True if no ballot is blank, invalid or contested, which suggests they were not checked."""
    return all_of(F.col(column) == 0 for column in SPOILT_BALLOT_COLUMNS)


def missing_counts(trimmed_df: DataFrame) -> DataFrame:
    """Find returns missing any of the three digits-only counts, with a flag for each column."""
    missing_flags = {
        f"{column}_missing": is_missing(column) for column in DIGITS_ONLY_COLUMNS
    }
    return trimmed_df.filter(any_of(missing_flags.values())).select(
        "return_id", *NAME_COLUMNS, *aliased(**missing_flags)
    )


def find_out_of_bounds(
    trimmed_df: DataFrame,
    upper_bounds: Mapping[str, int] = UPPER_BOUNDS,
    lower_bounds: Mapping[str, int] = LOWER_BOUNDS,
) -> DataFrame:
    """Find integer counts strictly outside their bounds, with one row per return and column."""
    checks = [(column, F.col(column) > bound) for column, bound in upper_bounds.items()]
    checks += [
        (column, F.col(column) < bound) for column, bound in lower_bounds.items()
    ]
    violations = {
        column: any_of(check for name, check in checks if name == column)
        for column, _ in checks
    }
    values = {
        column: {"cell_value": F.when(violated, F.col(column))}
        for column, violated in violations.items()
    }
    return (
        cast_counts(trimmed_df, list(violations))
        .filter(any_of(violations.values()))
        .select("return_id", *NAME_COLUMNS, stack_rows("column_name", values))
        .filter("cell_value IS NOT NULL")
        .select("return_id", "column_name", *NAME_COLUMNS, "cell_value")
    )


def unbalanced_returns(classified_df: DataFrame) -> DataFrame:
    """Find returns whose ballots do not sum to their voter count, with the difference."""
    ballot_sum = wide_sum(*BALLOT_COLUMNS)
    balance_columns = aliased(
        ballot_sum=to_count(ballot_sum), excess=to_count(ballot_sum - F.col("voters"))
    )
    unbalanced_df = classified_df.filter(has_status("unbalanced"))
    return unbalanced_df.select("return_id", *NAME_COLUMNS, "voters", *balance_columns)


def impossible_returns(clean_df: DataFrame) -> DataFrame:
    """Find impossible counts, with one row per clean return and fault giving the ``excess``."""
    excesses = {
        fault: F.when(F.col(subtotal) > F.col(total), F.col(subtotal) - F.col(total))
        for fault, (subtotal, total) in _PART_OVER_WHOLE.items()
    }
    excesses["negative_count"] = F.try_subtract(F.lit(0), F.least(*COUNT_COLUMNS))
    faults = stack_rows(
        "fault", {fault: {"excess": excess} for fault, excess in excesses.items()}
    )
    return (
        clean_df.filter(F.greatest(*excesses.values()) > 0)
        .select("return_id", *NAME_COLUMNS, faults)
        .filter("excess > 0")
        .select("return_id", "fault", *NAME_COLUMNS, "excess")
    )


def balance_summary(classified_df: DataFrame) -> DataFrame:
    """Count the well-formed returns that pass and fail the balance rule."""
    failed = F.count_if(has_status("unbalanced"))
    checked = F.count("*")
    return classified_df.filter(~has_status(*FORMAT_ERRORS)).agg(
        *aliased(
            checked=checked,
            passed=checked - failed,
            failed=failed,
            all_pass=failed == 0,
        )
    )


def zero_ballot_summary(clean_df: DataFrame) -> DataFrame:
    """Count returns with zero blank, invalid or contested ballots, by type and for all three."""
    zero_counts = {
        column.replace("votes_", "zero_"): F.count_if(F.col(column) == 0)
        for column in SPOILT_BALLOT_COLUMNS
    }
    return clean_df.agg(
        *aliased(
            clean_rows=F.count("*"),
            **zero_counts,
            zero_all=F.count_if(has_no_spoilt_ballot()),
        )
    )


def spoilt_patterns(clean_df: DataFrame) -> DataFrame:
    """Compute the row count and mean voters for each combination of spoilt ballot types."""
    presence_flags = {
        column.replace("votes_", "has_"): F.col(column) != 0
        for column in SPOILT_BALLOT_COLUMNS
    }
    by_pattern = clean_df.groupBy(*aliased(**presence_flags))
    return by_pattern.agg(
        *aliased(clean_rows=F.count("*"), mean_voters=F.avg("voters"))
    )


def no_spoilt_summary(clean_df: DataFrame) -> DataFrame:
    """Summarize the frequency and mean voters of returns with no spoilt ballots per province."""
    is_suspect = has_no_spoilt_ballot()
    voters = F.col("voters")
    return clean_df.groupBy("province").agg(
        F.count("*").alias("clean_rows"),
        F.count_if(is_suspect).alias("suspect_rows"),
        (F.count_if(is_suspect) / F.count("*")).alias("suspect_share"),
        F.avg(F.when(is_suspect, voters)).alias("mean_voters_suspect"),
        F.avg(F.when(~is_suspect, voters)).alias("mean_voters_other"),
    )


def quality_summary(classified_df: DataFrame, *keys: str) -> DataFrame:
    """Compute row counts by status, the empty town name count and the rejection rate per group."""
    summary_df = classified_df.groupBy(*keys).agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(has_status(status)).alias(f"{status}_rows")
            for status in STATUSES
        ),
        F.count_if(F.col("town") == "").alias("nameless_rows"),
    )
    return summary_df.selectExpr(
        "*", "try_divide(total_rows - clean_rows, total_rows) AS loss_ratio"
    )


def validation_funnel(classified_df: DataFrame) -> DataFrame:
    """Count the rejected and remaining rows for each validation rule, in order."""
    steps, remaining = {}, F.col("total_rows")
    for step, rule in enumerate(REJECTION_STATUSES, 1):
        rejected = F.col(f"{rule}_rows")
        remaining -= rejected
        steps[rule] = {
            "step": F.lit(step),
            "rejected_rows": rejected,
            "remaining_rows": remaining,
        }
    return (
        quality_summary(classified_df)
        .select(stack_rows("rule", steps), "total_rows")
        .withColumn(
            "loss_ratio", F.expr("try_divide(total_rows - remaining_rows, total_rows)")
        )
        .drop("total_rows")
    )
