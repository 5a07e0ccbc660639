"""Reports and gating based on the regional totals from ``recovery.finalize_recovery_totals``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import aliased
from tallyhouse.functions.rounding import Rounding, half_up
from tallyhouse.operators.recovery import COUNTED_OUTCOMES, has_outcome
from tallyhouse.operators.reports import build_report
from tallyhouse.operators.validation import RECOVERY_CANDIDATES, has_status

# Minimum loss ratio, rounded to four decimals, that justifies a separate 'recovered' report.
MIN_LOSS_RATIO = 0.0001


def _sum_if(condition: Column, column: str = "row_count") -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))


def gate(
    totals_df: DataFrame,
    scope: Sequence[str] = (),
    statuses: Sequence[str] = (),
    min_loss_ratio: float = MIN_LOSS_RATIO,
) -> DataFrame:
    """Compute each input's row loss from cleaning and whether it needs a 'recovered' report.

    Adds a ``<status>_rows`` column for each of ``statuses``.
    """
    row_counts_df = totals_df.groupBy(*scope).agg(
        _sum_if(F.lit(True)).alias("total_rows"),
        _sum_if(has_outcome("clean")).alias("clean_rows"),
        *(_sum_if(has_status(status)).alias(f"{status}_rows") for status in statuses),
        _sum_if(has_status(*RECOVERY_CANDIDATES)).alias("candidate_rows"),
        _sum_if(has_outcome("recovered")).alias("recovered_rows"),
    )
    total_rows = F.col("total_rows")
    rejected_rows = total_rows - F.col("clean_rows")
    needs_report = (F.col("recovered_rows") > 0) & (
        half_up(rejected_rows, total_rows) >= min_loss_ratio
    )
    return row_counts_df.withColumns(
        {
            "loss_ratio": F.try_divide(rejected_rows, total_rows),
            "gate_open": needs_report,
        }
    )


def build_clean_and_recovered_reports(
    totals_df: DataFrame, scope: Sequence[str] = (), rounding: Rounding = half_up
) -> DataFrame:
    """Build the 'clean' report and the 'recovered' report, which also includes repaired returns."""
    report_names = F.expr(
        "IF(outcome = 'clean', array('clean', 'recovered'), array('recovered'))"
    )
    exploded_df = totals_df.filter(has_outcome(*COUNTED_OUTCOMES)).withColumn(
        "report", F.explode(report_names)
    )
    return build_report(exploded_df, [*scope, "report", "region"], rounding=rounding)


def build_gated_reports(totals_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Build both reports for each input, omitting 'recovered' reports that do not pass ``gate``."""
    reports_df = build_clean_and_recovered_reports(totals_df, scope)
    gated_df = reports_df.join(gate(totals_df, scope), list(scope))
    return gated_df.filter("report = 'clean' OR gate_open").select(*reports_df.columns)


def build_recovered_report(totals_df: DataFrame) -> DataFrame:
    """Build the ungated report over clean and recovered returns, with a row count for each."""
    outcome_counts = {
        f"{outcome}_rows": F.when(has_outcome(outcome), F.col("row_count")).otherwise(0)
        for outcome in COUNTED_OUTCOMES
    }
    included_df = totals_df.filter(has_outcome(*COUNTED_OUTCOMES))
    return build_report(
        included_df.withColumns(outcome_counts), tallies=list(outcome_counts)
    )


def compute_recovery_impact(totals_df: DataFrame) -> DataFrame:
    """Compute what recovery adds per region and its effect on turnout, yes share and the winner."""

    def sum_clean(column: str) -> Column:
        return _sum_if(has_outcome("clean"), column)

    def sum_recovered(column: str) -> Column:
        return _sum_if(has_outcome("recovered"), column)

    included_df = totals_df.filter(has_outcome(*COUNTED_OUTCOMES))
    by_region = included_df.withColumn("lead", F.expr("votes_yes - votes_no")).groupBy(
        "region"
    )
    return by_region.agg(
        *aliased(
            clean_rows=sum_clean("row_count"),
            recovered_rows=sum_recovered("row_count"),
            added_electors=sum_recovered("electors"),
            added_voters=sum_recovered("voters"),
            turnout_before=F.try_divide(sum_clean("voters"), sum_clean("electors")),
            turnout_after=F.try_divide(F.sum("voters"), F.sum("electors")),
            share_yes_before=F.try_divide(sum_clean("votes_yes"), sum_clean("voters")),
            share_yes_after=F.try_divide(F.sum("votes_yes"), F.sum("voters")),
            winner_changed=F.signum(sum_clean("lead")) != F.signum(F.sum("lead")),
        )
    )
