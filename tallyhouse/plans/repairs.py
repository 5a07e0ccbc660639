"""Plans for recovering rejected returns and evaluating the results."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs.batch import validate_and_aggregate_returns
from tallyhouse.operators import estimation, recovery, recovery_reports, recovery_review
from tallyhouse.operators.regions import repair_regions
from tallyhouse.plans import inputs
from tallyhouse.schema import FIELDS, NAME_COLUMNS


def province_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-province turnout and male shares used for recovery."""
    return recovery.compute_province_ratios(
        inputs.load_classified_returns(spark, data_dir)
    )


def recover_returns(
    spark: SparkSession, data_dir: str, male_voter_basis: str = "voters"
) -> DataFrame:
    """Repair dirty and zero-count returns using their digits, ballot counts and province ratios."""
    recovered = recovery.get_recovered_returns(
        inputs.load_classified_returns(spark, data_dir), male_voter_basis
    )
    return recovered.select("return_id", *FIELDS)


def unrecoverable_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unrecoverable returns with the failure reason, so they can be requested again."""
    attempted = recovery.attempt_recovery(
        inputs.load_classified_returns(spark, data_dir)
    )
    unrecoverable = attempted.filter(~recovery.has_outcome("recovered"))
    return unrecoverable.selectExpr(
        "return_id", *NAME_COLUMNS, "status", "outcome AS reason"
    )


def recovery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data dropped by cleaning and decide whether a recovered report is required."""
    return recovery_reports.gate(
        validate_and_aggregate_returns(
            inputs.load_raw_returns(spark, data_dir), wide_sums=True
        )
    )


def recovery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what recovery adds to each region and whether it changes the winner."""
    aggregated = validate_and_aggregate_returns(
        inputs.load_raw_returns(spark, data_dir)
    )
    return recovery_reports.compute_recovery_impact(
        repair_regions(aggregated, inputs.load_regions(spark, data_dir))
    )


def recovery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of every cell changed by recovery."""
    return recovery_review.find_changed_cells(
        recovery.get_recovered_returns(inputs.load_classified_returns(spark, data_dir))
    )


def revalidate_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rule violations that remain in recovered returns."""
    return recovery_review.find_remaining_violations(
        recovery.get_recovered_returns(inputs.load_classified_returns(spark, data_dir))
    )


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest province-ratio imputation, using clean returns as ground truth."""
    return recovery_review.backtest_imputation(
        inputs.load_clean_returns(spark, data_dir)
    )


def estimate_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate voter counts for returns that report an electorate but no votes."""
    return estimation.estimate_voters_from_turnout(
        inputs.load_classified_returns(spark, data_dir)
    )


def similar_town_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing yes and no votes from the five towns in the province closest in size."""
    return estimation.estimate_votes_from_similar_towns(
        inputs.load_classified_returns(spark, data_dir)
    )
