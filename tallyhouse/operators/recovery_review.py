"""Recovery audits: changed values, remaining rule violations and imputation accuracy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import aliased, first_match, stack_rows
from tallyhouse.functions.frames import unpivot_columns
from tallyhouse.functions.numbers import parse_integer, to_count, wide_sum
from tallyhouse.operators.recovery import ESTIMATED_COUNTS, PROVINCE_RATIOS
from tallyhouse.operators.validation import business_rules
from tallyhouse.schema import BALLOT_COLUMNS, COUNT_COLUMNS
from tallyhouse.workspace import broadcast_if_small


def find_changed_cells(recovered_df: DataFrame) -> DataFrame:
    """Return one row per repaired count, with its raw text, final value and ``repair`` type."""
    audit_columns = {
        column: {
            "raw_value": F.col(f"raw.{column}"),
            "final_value": F.col(column),
            "rebuilt": F.col("voters_rebuilt") if column == "voters" else F.lit(False),
            "estimated": (
                F.col(f"{column}_estimated")
                if column in ESTIMATED_COUNTS
                else F.lit(False)
            ),
        }
        for column in COUNT_COLUMNS
    }
    repair_conditions = {
        "ballot_sum": F.col("rebuilt"),
        "province_ratio": F.col("estimated"),
        "zero_fill": F.col("final_value") == 0,
    }
    return (
        recovered_df.select("return_id", stack_rows("column_name", audit_columns))
        .filter(~parse_integer("raw_value").eqNullSafe(F.col("final_value")))
        .withColumn("repair", first_match(repair_conditions, otherwise="digit_salvage"))
        .drop("rebuilt", "estimated")
    )


def find_remaining_violations(recovered_df: DataFrame) -> DataFrame:
    """Find recovered returns with unbalanced ballots, a zero count or more voters than electors."""
    ballot_excess = wide_sum(*BALLOT_COLUMNS) - F.col("voters")
    has_zero = business_rules()["zero"]
    over_electors = F.col("voters") > F.col("electors")
    return recovered_df.filter((ballot_excess != 0) | has_zero | over_electors).select(
        "return_id",
        "province",
        *aliased(
            ballot_excess=to_count(ballot_excess),
            has_zero=has_zero,
            over_electors=over_electors,
        ),
    )


def backtest_imputation(clean_df: DataFrame) -> DataFrame:
    """Compute leave-one-out imputation errors on clean returns, per province and column.

    Each row is held out by subtracting it from its province's totals, avoiding a pairwise join.
    """

    def leave_one_out_sum(column: str) -> Column:
        return F.col(f"all_{column}") - F.col(column)

    ratios = {
        name: F.try_divide(*map(leave_one_out_sum, operands))
        for name, operands in PROVINCE_RATIOS.items()
    }
    estimates = {
        "electors": F.try_divide("voters", ratios["turnout"]),
        "electors_m": F.col("electors") * ratios["male_elector_share"],
        "voters": F.col("electors") * ratios["turnout"],
        "voters_m": F.col("voters") * ratios["male_voter_share"],
    }
    errors = {
        column: to_count(estimate) - F.col(column)
        for column, estimate in estimates.items()
    }
    province_totals_df = clean_df.groupBy("province").agg(
        *(F.sum(c).alias(f"all_{c}") for c in estimates)
    )
    errors_df = clean_df.join(
        broadcast_if_small(province_totals_df), "province"
    ).select("province", *aliased(**errors))
    return (
        unpivot_columns(errors_df, list(errors), ["province"])
        .groupBy("province", "column_name")
        .agg(
            F.count("value").alias("rows_tested"),
            F.sum("value").alias("total_error"),
            F.avg(F.abs("value")).alias("mean_abs_error"),
        )
        .filter("rows_tested > 0")
    )
