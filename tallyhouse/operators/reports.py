"""Reports of electorate, turnout and vote shares, computed from each area's totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import aliased, any_of, reused, stack_rows, sums
from tallyhouse.functions.frames import compute_once
from tallyhouse.functions.rounding import ROUNDING_MODES, Rounding, half_up, near_tie
from tallyhouse.operators.ordering import rank_descending
from tallyhouse.operators.regions import repair_regions
from tallyhouse.operators.strict import has_invalid_name
from tallyhouse.operators.validation import (
    has_status,
    has_unreadable_count,
    trim_names,
    validate_counts,
)
from tallyhouse.schema import BALLOT_COLUMNS, COUNT_COLUMNS, NAME_COLUMNS

# Each ratio's (numerator, denominator). Shares are fractions of all voters, not of valid votes.
RATIOS = {
    "turnout": ("voters", "electors"),
    **{
        column.replace("votes_", "share_"): (column, "voters")
        for column in BALLOT_COLUMNS
    },
}
MEASURES = ("electors_m", "electors_f", "electors", *RATIOS)


def female_electors() -> Column:
    """Return total electors minus male electors, which can be negative for inconsistent input."""
    return F.col("electors") - F.col("electors_m")


@reused
def _derived_measures(rounding: Rounding) -> dict[str, Column]:
    ratios = {
        name: rounding(F.col(numerator), F.col(denominator))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {"electors_f": female_electors(), **ratios}


def with_measures(counts_df: DataFrame, rounding: Rounding = half_up) -> DataFrame:
    """Add female electors and the six ratios to row-level or aggregated counts."""
    return counts_df.withColumns(_derived_measures(rounding))


def sum_returns(typed_df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``row_count`` and the sums of the nine count columns per group."""
    return typed_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"), *sums(*COUNT_COLUMNS)
    )


def build_report(
    counts_df: DataFrame,
    keys: Sequence[str] = ("region",),
    tallies: Sequence[str] = (),
    rounding: Rounding = half_up,
) -> DataFrame:
    """Aggregate returns or partial sums into a report. ``tallies`` lists extra columns to sum."""
    totals_df = counts_df.groupBy(*keys).agg(*sums(*tallies, *COUNT_COLUMNS))
    return with_measures(totals_df, rounding).select(*keys, *tallies, *MEASURES)


def build_regional_report(
    clean_df: DataFrame, regions_df: DataFrame, rounding: Rounding = half_up
) -> DataFrame:
    """Build the report per official region, pre-aggregating by name before the registry join."""
    return build_report(
        repair_regions(sum_returns(clean_df, "region"), regions_df), rounding=rounding
    )


def build_rollup_report(clean_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Build the report at province, region and country level, identified by ``area_level``."""
    area_keys = ["region", "province"]
    area_level = (
        F.when(F.grouping("region") == 1, "country")
        .when(F.grouping("province") == 1, "region")
        .otherwise("province")
    )
    province_totals_df = repair_regions(sum_returns(clean_df, *area_keys), regions_df)
    rollup_df = province_totals_df.rollup(*area_keys).agg(
        *aliased(area_level=area_level, clean_rows=F.sum("row_count")),
        *sums(*COUNT_COLUMNS)
    )
    return with_measures(rollup_df).select(
        "area_level", *area_keys, "clean_rows", *MEASURES
    )


def build_town_report(clean_df: DataFrame) -> DataFrame:
    """Compute each return's measures and rank it by rounded turnout within its province."""
    towns_df = with_measures(clean_df).select("return_id", *NAME_COLUMNS, *MEASURES)
    return rank_descending(towns_df, ["province"], "turnout", "turnout_rank")


def find_rounding_mismatches(clean_df: DataFrame) -> DataFrame:
    """Find per-return ratios whose value differs between rounding modes."""
    ratio_operands = {
        name: {"part": F.col(numerator), "whole": F.col(denominator)}
        for name, (numerator, denominator) in RATIOS.items()
    }
    numerator = F.col("part")
    denominator = F.col("whole")
    rounded_columns = {
        name: rounding(numerator, denominator)
        for name, rounding in ROUNDING_MODES.items()
    }
    return (
        clean_df.select("return_id", stack_rows("ratio_name", ratio_operands))
        .filter(near_tie(numerator, denominator))
        .transform(compute_once, **rounded_columns)
        .filter(F.least(*rounded_columns) != F.greatest(*rounded_columns))
        .drop("part", "whole")
    )


def compute_totals_by_rule_set(raw_df: DataFrame, regions_df: DataFrame) -> DataFrame:
    """Compute regional totals under the batch, unrepaired, strict and stream rules in one scan."""
    validation_flags = aliased(
        is_clean=has_status("clean"), is_readable=~has_unreadable_count()
    )
    flagged_df = validate_counts(raw_df).select("raw.*", *validation_flags)
    # Allowing padding leaves already parseable counts unchanged, so all four rule sets share them.
    typed_df = trim_names(validate_counts(flagged_df, allow_padding=True))
    typed_df = typed_df.withColumn(
        "is_strict", has_status("clean") & ~has_invalid_name()
    )
    flag_columns = ("is_clean", "is_readable", "is_strict")
    totals_df = sum_returns(
        typed_df.filter(any_of(map(F.col, flag_columns))), "region", *flag_columns
    )
    totals_df = repair_regions(
        totals_df.withColumn("spelling", F.col("region")), regions_df
    )

    rule_sets = {
        "batch": {"region": F.col("region"), "chosen": F.col("is_clean")},
        "unrepaired": {"region": F.col("spelling"), "chosen": F.col("is_clean")},
        "strict": {"region": F.col("spelling"), "chosen": F.col("is_strict")},
        "stream": {"region": F.col("region"), "chosen": F.col("is_readable")},
    }
    report_columns = ("electors", "voters", "votes_yes", "votes_no")
    return (
        totals_df.select(
            stack_rows("rule_set", rule_sets), "row_count", *report_columns
        )
        .filter("chosen")
        .groupBy("rule_set", "region")
        .agg(F.sum("row_count").alias("kept_rows"), *sums(*report_columns))
    )
