"""Impute missing vote counts. The estimates are for review only and are never reported."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import quotient, to_count, wide
from tallyhouse.operators.ordering import add_running_totals
from tallyhouse.operators.recovery import (
    has_outcome,
    get_rejects_and_ratios,
    apply_row_repairs,
)
from tallyhouse.operators.validation import has_status
from tallyhouse.workspace import broadcast_if_small, checkpoint


def lacks_vote_split() -> Column:
    """True for a typed return that has voters but null yes and no votes."""
    return F.expr("voters > 0 AND votes_yes IS NULL AND votes_no IS NULL")


def estimate_voters_from_turnout(classified_df: DataFrame) -> DataFrame:
    """Estimate voters from the province's turnout for returns with electors but no votes."""
    rejected_df, ratios_df = get_rejects_and_ratios(classified_df)
    no_votes_df = apply_row_repairs(rejected_df).filter(
        has_outcome("no_votes") & (F.col("electors") > 0)
    )
    estimate = to_count(F.col("electors") * F.col("turnout")).alias("estimated_voters")
    joined_df = no_votes_df.join(ratios_df, "province", "left")
    return joined_df.select("return_id", "province", "electors", "turnout", estimate)


def estimate_votes_from_similar_towns(
    classified_df: DataFrame, num_donors: int = 5
) -> DataFrame:
    """Impute missing yes and no votes from the vote shares of ``num_donors`` nearest neighbours.

    Donors are the clean returns in the same province with the closest voter counts. Ties are
    broken by the lowest ``return_id``.
    """
    keys = ["province", "voters"]
    flagged_df = classified_df.withColumn("is_donor", has_status("clean"))
    eligible_df = flagged_df.filter(F.col("is_donor") | lacks_vote_split())
    eligible_df = checkpoint(
        eligible_df.select("return_id", *keys, "votes_yes", "votes_no", "is_donor")
    )
    targets_df = eligible_df.filter("NOT is_donor").select("return_id", *keys)
    nearest_df = _nearest_donors(
        targets_df.select(*keys).distinct(), eligible_df.filter("is_donor"), num_donors
    )

    def estimate_votes(column: str) -> Column:
        numerator = F.try_multiply(wide("voters"), F.sum(wide(f"donor.{column}")))
        return quotient(numerator, F.sum(wide("donor.voters")))

    estimates_df = nearest_df.groupBy(*keys).agg(
        F.count("*").cast("int").alias("donor_count"),
        estimate_votes("votes_yes").alias("estimated_yes"),
        estimate_votes("votes_no").alias("estimated_no"),
    )
    imputed_df = targets_df.join(broadcast_if_small(estimates_df), keys, "left").fillna(
        0, ["donor_count"]
    )
    return imputed_df.select("return_id", *estimates_df.columns)


def _nearest_donors(targets_df: DataFrame, clean_df: DataFrame, k: int) -> DataFrame:
    """Find the ``k`` nearest clean returns per target province and voter count, as ``donor`` rows.

    Only the first ``k`` returns per voter count can be selected, and only from the ``k`` nearest
    counts on either side. Indexing the distinct counts turns the search into an exact equi-join
    with at most ``2 * k`` matches per target, however many returns a province has.
    """
    keys = ["province", "voters"]

    def take_top_k(df: DataFrame, *order: Column) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order, "donor.return_id")
        return df.withColumn("place", F.row_number().over(window)).filter(
            F.col("place") <= k
        )

    donor = F.struct("return_id", "voters", "votes_yes", "votes_no").alias("donor")
    donor_groups = take_top_k(clean_df.select(*keys, donor)).groupBy(*keys)
    donor_groups = donor_groups.agg(
        F.collect_list("donor").alias("donors"), F.lit(1).alias("offers")
    )
    combined_df = donor_groups.unionByName(
        targets_df.withColumn("offers", F.lit(0)), allowMissingColumns=True
    )
    indexed_df = add_running_totals(
        combined_df, ["province"], ["voters", "offers"], ["offers"]
    )

    position = F.col("offers_before")
    donor_index_df = indexed_df.filter("offers = 1").select(
        "province", position.alias("position"), "donors"
    )
    nearby_positions = F.explode(F.sequence(position - k, position + k - 1)).alias(
        "position"
    )
    probe_df = indexed_df.filter("offers = 0").select(*keys, nearby_positions)
    candidates_df = probe_df.join(donor_index_df, ["province", "position"])
    candidates_df = candidates_df.select(*keys, F.explode("donors").alias("donor"))
    return take_top_k(candidates_df, F.abs(F.col("voters") - F.col("donor.voters")))
