"""Repair and imputation of rejected returns.

Recovery has two stages. ``apply_row_repairs`` applies row-level fixes and records the basis (the
input value) for each count that still needs imputing. ``impute_from_ratios`` then imputes those
counts from the ratios of the province's clean returns.

Rows with the same bases get the same estimates, so ``tally`` can pre-aggregate them between the
stages. The result is small and mergeable: reports need only one scan of the returns, and a
stream can keep it as state and recompute every estimate when the ratios change.

A row's ``outcome`` is 'clean', 'recovered', or the reason it is dropped: 'not_candidate',
'no_votes' or 'no_ratio'.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import any_of, first_match, reused, sums
from tallyhouse.functions.frames import compute_once
from tallyhouse.functions.numbers import salvage_digits, to_count, wide, wide_sum
from tallyhouse.operators.reports import sum_returns
from tallyhouse.operators.validation import (
    RECOVERY_CANDIDATES,
    has_status,
    filter_clean,
)
from tallyhouse.schema import (
    BALLOT_COLUMNS,
    COUNT_COLUMNS,
    DIGITS_ONLY_COLUMNS,
    NONZERO_COLUMNS,
)
from tallyhouse.workspace import broadcast_if_small, checkpoint

# The (numerator, denominator) columns of each province ratio.
PROVINCE_RATIOS = {
    "turnout": ("voters", "electors"),
    "male_voter_share": ("voters_m", "voters"),
    "male_elector_share": ("electors_m", "electors"),
}
ESTIMATED_COUNTS = ("voters_m", "electors", "electors_m")
COUNTED_OUTCOMES = ("clean", "recovered")
_BASIS_COLUMNS = tuple(f"{column}_basis" for column in ESTIMATED_COUNTS)


def has_outcome(*outcomes: str) -> Column:
    """Return a predicate matching rows with any of the given recovery outcomes."""
    return F.col("outcome").isin(*outcomes)


def compute_ratios_from_sums(
    clean_sums_df: DataFrame, keys: Sequence[str] = ("province",)
) -> DataFrame:
    """Compute turnout and male shares from clean returns aggregated to one row per group."""
    ratios = (
        F.try_divide(F.col(numerator).cast("double"), denominator).alias(name)
        for name, (numerator, denominator) in PROVINCE_RATIOS.items()
    )
    return clean_sums_df.select(*keys, F.col("row_count").alias("clean_rows"), *ratios)


def compute_province_ratios(classified_df: DataFrame) -> DataFrame:
    """Compute unrounded turnout and male shares from clean returns, grouped by province name."""
    return compute_ratios_from_sums(
        sum_returns(filter_clean(classified_df), "province")
    )


def get_rejects_and_ratios(classified_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the rejected rows and a ``compute_province_ratios`` lookup from a single scan.

    One aggregation sums the clean returns by province and passes each rejected row through.
    """
    is_clean = has_status("clean")
    # The unique id prevents duplicate rejected rows from collapsing into one group.
    row_struct = F.struct(
        *classified_df.columns, F.monotonically_increasing_id().alias("row_no")
    )
    keyed_df = classified_df.select(
        F.when(is_clean, F.col("province")).alias("province"),
        F.when(~is_clean, row_struct).alias("rejected"),
        *COUNT_COLUMNS,
    )
    aggregated_df = checkpoint(sum_returns(keyed_df, "province", "rejected"))
    rejected_df = (
        aggregated_df.filter("rejected IS NOT NULL").select("rejected.*").drop("row_no")
    )
    return rejected_df, broadcast_if_small(
        compute_ratios_from_sums(aggregated_df.filter("rejected IS NULL"))
    )


def apply_row_repairs(
    classified_df: DataFrame, male_voter_basis: str = "voters"
) -> DataFrame:
    """Apply row-level repairs and assign every row a provisional ``outcome``.

    Non-digits are stripped from digits-only columns, other unparseable counts become 0, and a
    zero voter count is rebuilt from the ballots (``voters_rebuilt``). A count that is still zero
    and can be imputed gets a ``<count>_basis``. Clean rows pass through unchanged.

    The male voter share is a fraction of voters. ``male_voter_basis="electors"`` applies it to
    the electorate instead, for comparison with figures that were produced that way.
    """
    if male_voter_basis not in ("voters", "electors"):
        raise ValueError("male_voter_basis must be 'voters' or 'electors'")
    repaired_df = compute_once(classified_df, **_repaired_count_columns())
    repaired_df = repaired_df.drop(*COUNT_COLUMNS).withColumnsRenamed(
        {f"salvaged_{c}": c for c in COUNT_COLUMNS}
    )
    outcomes_df = compute_once(repaired_df, **_outcome_columns())
    voter_columns = {
        "voters": F.coalesce("ballot_sum", "voters"),
        "voters_rebuilt": F.isnotnull("ballot_sum"),
    }
    return (
        outcomes_df.withColumns(voter_columns)
        .withColumns(_basis_columns(male_voter_basis))
        .drop("ballot_sum")
    )


@reused
def _repaired_count_columns() -> dict[str, Column]:
    def repair_count(column: str) -> Column:
        zero_filled = F.coalesce(column, F.lit(0))
        if column not in DIGITS_ONLY_COLUMNS:
            return zero_filled
        return F.when(has_status("dirty"), salvage_digits(f"raw.{column}")).otherwise(
            zero_filled
        )

    return {f"salvaged_{column}": repair_count(column) for column in COUNT_COLUMNS}


@reused
def _outcome_columns() -> dict[str, Column]:
    outcome_conditions = {
        "clean": has_status("clean"),
        "not_candidate": ~has_status(*RECOVERY_CANDIDATES),
        "no_votes": wide_sum(*NONZERO_COLUMNS) == 0,
    }
    ballot_sum = wide_sum(*BALLOT_COLUMNS)
    return {
        "outcome": first_match(outcome_conditions, otherwise="recovered"),
        "ballot_sum": F.when(
            (F.col("voters") == 0) & (ballot_sum > 0), to_count(ballot_sum)
        ),
    }


@reused
def _basis_columns(male_voter_basis: str) -> dict[str, Column]:
    def needs_imputation(column: str) -> Column:
        return has_outcome("recovered") & (F.col(column) == 0)

    has_voters = F.col("voters") > 0
    return {
        "voters_m_basis": F.when(
            needs_imputation("voters_m") & has_voters, F.col(male_voter_basis)
        ),
        "electors_basis": F.when(
            needs_imputation("electors") & has_voters, F.col("voters")
        ),
        "electors_m_basis": F.when(needs_imputation("electors_m"), F.col("electors")),
    }


def impute_from_ratios(
    repaired_df: DataFrame, ratios_df: DataFrame, keys: Sequence[str] = ("province",)
) -> DataFrame:
    """Impute the remaining counts from the ratios, flagging each as ``<count>_estimated``.

    A row may represent ``row_count`` returns with the same bases. Rows that need a ratio which
    is unavailable for their province get the outcome 'no_ratio'.
    """
    estimate_columns, output_columns = _imputation_columns()
    joined_df = repaired_df.join(
        ratios_df.select(*keys, *PROVINCE_RATIOS), list(keys), "left"
    )
    temp_columns = (f"{column}_estimate" for column in ESTIMATED_COUNTS)
    estimated_df = compute_once(joined_df, **estimate_columns)
    return estimated_df.withColumns(output_columns).drop(
        *PROVINCE_RATIOS, *_BASIS_COLUMNS, *temp_columns
    )


@reused
def _imputation_columns() -> tuple[dict[str, Column], dict[str, Column]]:
    imputed_electors = to_count(F.try_divide("electors_basis", "turnout"))
    # Male electors are derived from the elector count after its own imputation.
    electors = F.col("electors_m_basis") + F.coalesce(imputed_electors, F.lit(0))
    estimate_columns = {
        "voters_m_estimated": F.isnotnull("voters_m_basis"),
        "voters_m_estimate": to_count(
            F.col("voters_m_basis") * F.col("male_voter_share")
        ),
        "electors_estimated": F.isnotnull("electors_basis"),
        "electors_estimate": imputed_electors,
        "electors_m_estimated": F.coalesce(electors > 0, F.lit(False)),
        "electors_m_estimate": to_count(electors * F.col("male_elector_share")),
    }
    imputation_failed = any_of(
        F.expr(f"{c}_estimated AND {c}_estimate IS NULL") for c in ESTIMATED_COUNTS
    )
    # The count being imputed is still zero. Adding it promotes the product to the type of the sums.
    output_columns = {
        column: F.expr(
            f"IF({column}_estimated, ({column} + {column}_estimate) * row_count, {column})"
        )
        for column in ESTIMATED_COUNTS
    }
    output_columns["outcome"] = F.when(imputation_failed, "no_ratio").otherwise(
        F.col("outcome")
    )
    return estimate_columns, output_columns


def attempt_recovery(
    classified_df: DataFrame, male_voter_basis: str = "voters"
) -> DataFrame:
    """Return every rejected row with its final ``outcome`` and its counts after all repairs."""
    rejected_df, ratios_df = get_rejects_and_ratios(classified_df)
    repaired_df = apply_row_repairs(rejected_df, male_voter_basis).withColumn(
        "row_count", F.lit(1)
    )
    return impute_from_ratios(repaired_df, ratios_df).drop("row_count")


def get_recovered_returns(
    classified_df: DataFrame, male_voter_basis: str = "voters"
) -> DataFrame:
    """Return the rejected rows that could be repaired. They are not revalidated."""
    return attempt_recovery(classified_df, male_voter_basis).filter(
        has_outcome("recovered")
    )


def tally(
    classified_df: DataFrame, scope: Sequence[str] = (), wide_sums: bool = False
) -> DataFrame:
    """Pre-aggregate the returns as far as possible before the province ratios are known.

    This is a plain aggregation, so it supports streaming. ``scope`` lists the columns that split
    the returns into independent inputs. ``wide_sums`` uses decimal sums, which are slower but
    cannot overflow.
    """
    is_counted = has_outcome(*COUNTED_OUTCOMES)
    # Dropped rows may hold extreme values. Null them out so their unused sums cannot overflow.
    to_summand = wide if wide_sums else F.col
    repaired_df = apply_row_repairs(classified_df).withColumns(
        {c: F.when(is_counted, to_summand(c)) for c in COUNT_COLUMNS}
    )
    return sum_returns(
        repaired_df, *scope, "region", "province", "status", "outcome", *_BASIS_COLUMNS
    )


def finalize_recovery_totals(
    tally_df: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute totals per region, ``status`` and final ``outcome`` from a stored or cached tally."""
    province_keys = [*scope, "province"]
    aggs = sums("row_count", *COUNT_COLUMNS)
    clean_sums_df = (
        tally_df.filter(has_outcome("clean")).groupBy(*province_keys).agg(*aggs)
    )
    imputed_df = impute_from_ratios(
        tally_df, compute_ratios_from_sums(clean_sums_df, province_keys), province_keys
    )
    return imputed_df.groupBy(*scope, "region", "status", "outcome").agg(*aggs)
