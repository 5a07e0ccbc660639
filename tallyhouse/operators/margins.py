"""Compute vote margins and check whether doubtful returns could overturn the lead."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import aliased, any_of, first_match, sums
from tallyhouse.functions.frames import compute_once, create_literal_df
from tallyhouse.operators.regions import repair_regions
from tallyhouse.operators.validation import has_status


def compute_margins_and_votes_at_risk(
    classified_df: DataFrame,
    regions_df: DataFrame,
    upper_bounds: Mapping[str, int],
    lower_bounds: Mapping[str, int],
    fallback: str | None,
) -> DataFrame:
    """Compare the margin in trusted returns with the votes at risk, per region and nationally.

    A return is doubtful if it is not clean or has a count outside the given bounds. Its votes at
    risk are its voters, falling back to its electors, and are unknown if neither is positive.
    """
    violations = [F.col(column) > bound for column, bound in upper_bounds.items()]
    violations += [F.col(column) < bound for column, bound in lower_bounds.items()]
    flagged_df = compute_once(
        classified_df,
        doubtful=any_of([~has_status("clean"), *violations]),
        stake=F.expr(
            "CASE WHEN voters > 0 THEN voters WHEN electors > 0 THEN electors END"
        ),
    )
    aggregates = {
        "trusted_rows": F.expr("count_if(NOT doubtful)"),
        "doubtful_rows": F.expr("count_if(doubtful)"),
        "unknown_stakes": F.expr("count_if(doubtful AND stake IS NULL)"),
        "margin": F.expr("sum(IF(doubtful, 0, votes_yes - votes_no))"),
        "votes_at_stake": F.expr("sum(IF(doubtful, coalesce(stake, 0), 0))"),
    }
    subtotals_df = repair_regions(
        flagged_df.groupBy("region").agg(*aliased(**aggregates)), regions_df, fallback
    )
    areas_df = subtotals_df.selectExpr(
        "stack(2, 'region', region, 'country', NULL) AS (area_level, region)",
        *aggregates
    )
    # Ensure the country row exists even when the input is empty.
    default_rows = [("country", None, *[0] * len(aggregates))]
    areas_df = areas_df.union(
        create_literal_df(classified_df.sparkSession, areas_df.columns, default_rows)
    )
    totals_df = areas_df.groupBy("area_level", "region").agg(*sums(*aggregates))
    margin = F.col("margin")
    return totals_df.withColumns(
        {
            "leader": first_match(
                {"yes": margin > 0, "no": margin < 0}, otherwise="tie"
            ),
            "lead_exceeds_stake": F.abs(margin) > F.col("votes_at_stake"),
        }
    )
