"""Plausibility checks and outlier detection for returns, whether or not they pass validation."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import anomalies, margins, outliers
from tallyhouse.operators.anomalies import LOWER_BOUNDS, UPPER_BOUNDS
from tallyhouse.operators.regions import FALLBACK_REGION
from tallyhouse.plans import inputs
from tallyhouse.schema import NAME_COLUMNS


def threshold_outliers(
    spark: SparkSession,
    data_dir: str,
    max_votes_no: int = UPPER_BOUNDS["votes_no"],
    min_voters_m: int = LOWER_BOUNDS["voters_m"],
    max_contested: int = UPPER_BOUNDS["votes_contested"],
) -> DataFrame:
    """Find returns with too many "no" votes, too few male voters or too many contested ballots."""
    upper_bounds = {"votes_no": max_votes_no, "votes_contested": max_contested}
    lower_bounds = {"voters_m": min_voters_m}
    return anomalies.find_out_of_bounds(
        inputs.load_trimmed_returns(spark, data_dir), upper_bounds, lower_bounds
    )


def outcome_margins(
    spark: SparkSession,
    data_dir: str,
    max_votes_no: int = UPPER_BOUNDS["votes_no"],
    min_voters_m: int = LOWER_BOUNDS["voters_m"],
    max_contested: int = UPPER_BOUNDS["votes_contested"],
    fallback: str | None = FALLBACK_REGION,
) -> DataFrame:
    """Compute each area's lead, and whether rejected returns and outliers could overturn it."""
    classified_df = inputs.load_classified_returns(spark, data_dir)
    regions = inputs.load_regions(spark, data_dir)
    upper_bounds = {"votes_no": max_votes_no, "votes_contested": max_contested}
    lower_bounds = {"voters_m": min_voters_m}
    return margins.compute_margins_and_votes_at_risk(
        classified_df, regions, upper_bounds, lower_bounds, fallback
    )


def impossible_clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean returns with impossible counts, such as more voters than electors."""
    return anomalies.impossible_returns(inputs.load_clean_returns(spark, data_dir))


def no_spoilt_ballot_towns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clean returns with no spoilt ballots, which may mean the ballots were not checked."""
    no_spoilt_df = inputs.load_clean_returns(spark, data_dir).filter(
        anomalies.has_no_spoilt_ballot()
    )
    return no_spoilt_df.select("return_id", *NAME_COLUMNS, "electors", "voters")


def zero_ballot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean returns with zero spoilt ballots in each category, and in all three."""
    return anomalies.zero_ballot_summary(inputs.load_clean_returns(spark, data_dir))


def spoilt_ballot_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether zero counts tend to co-occur across the spoilt ballot categories."""
    return anomalies.spoilt_patterns(inputs.load_clean_returns(spark, data_dir))


def no_spoilt_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show whether returns without spoilt ballots concentrate in some provinces or small towns."""
    return anomalies.no_spoilt_summary(inputs.load_clean_returns(spark, data_dir))


def province_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find turnout and yes-vote share outliers using each province's interquartile range."""
    return outliers.find_iqr_outliers(inputs.load_clean_returns(spark, data_dir))


def iterative_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove each province's turnout outliers until its statistics converge."""
    return outliers.trim_outliers_iteratively(
        inputs.load_typed_returns(spark, data_dir)
    )
