"""Data profiling queries for assessing the quality of an incoming dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import tables
from tallyhouse.operators import ordering, profiling, sketches
from tallyhouse.operators.validation import trim_names
from tallyhouse.plans import inputs
from tallyhouse.sources.datasets import read_table
from tallyhouse.workspace import new_scratch_path


def file_structure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header and line structure, since columns are mapped by position."""
    return profiling.audit_files(read_table(spark, data_dir, "return_lines"))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each count column of the raw returns, with exact quartiles."""
    return profiling.describe_counts(inputs.load_raw_returns(spark, data_dir))


def cleaning_stage_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each count column after each cleaning stage, to show what the stage removes."""
    return profiling.describe_cleaning_stages(
        inputs.load_classified_returns(spark, data_dir)
    )


def profile_contested_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the clean returns, segmented by whether they have contested ballots."""
    has_contested = F.col("votes_contested") != 0
    segments = {"contested": has_contested, "uncontested": ~has_contested}
    return profiling.describe_segments(
        inputs.load_clean_returns(spark, data_dir), segments
    )


def profile_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field as text: completeness, cardinality and most frequent value."""
    return profiling.describe_text(inputs.load_raw_returns(spark, data_dir))


def profile_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each field per file."""
    return profiling.infer_types(inputs.load_raw_returns(spark, data_dir))


def type_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, digits-only and other values in each count column."""
    return profiling.count_cell_kinds(inputs.load_raw_returns(spark, data_dir))


def dirty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid tokens in the electors, male electors and voters columns."""
    return profiling.summarize_tokens(
        profiling.find_dirty_cells(inputs.load_raw_returns(spark, data_dir))
    )


def junk_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List invalid cells with their token frequency, to separate systematic and one-off errors."""
    return profiling.with_token_counts(
        profiling.find_dirty_cells(inputs.load_raw_returns(spark, data_dir))
    )


def name_padding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare name lengths before and after trimming to detect padding."""
    return profiling.count_name_lengths(inputs.load_raw_returns(spark, data_dir))


def count_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each count column by powers of two to reveal spikes and unexpected zeros."""
    return profiling.compute_histograms(inputs.load_raw_returns(spark, data_dir))


def count_traces(spark: SparkSession, data_dir: str, stretches: int = 200) -> DataFrame:
    """Downsample each count column in input order, for plotting and locating spikes."""
    return profiling.downsample_counts(
        inputs.load_raw_returns(spark, data_dir), stretches
    )


def slice_returns(
    spark: SparkSession, data_dir: str, offset: int = 200, length: int = 20
) -> DataFrame:
    """Show a page of the raw returns in arrival order."""
    raw_df = inputs.load_raw_returns(spark, data_dir).drop("source_file")
    return ordering.page(raw_df, "return_id", offset, length)


def lookup_town(spark: SparkSession, data_dir: str, town: str = "ROMA") -> DataFrame:
    """Find all returns for a town, ignoring padding around its name."""
    # The substring filter can be pushed down to the scan, leaving few rows to trim.
    candidates = inputs.load_raw_returns(spark, data_dir).filter(
        F.col("town").contains(town) | F.lit(not town)
    )
    return trim_names(candidates).filter(F.col("town") == town)


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each count column per region in a single pass."""
    return sketches.sketch_quartiles(inputs.load_typed_returns(spark, data_dir))


def approx_distinct_towns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the distinct count of reporting towns from stored sketches updated by each batch."""
    raw_df = inputs.load_raw_returns(spark, data_dir)
    town_sketches = tables.extend_town_sketches(
        raw_df, output_dir or new_scratch_path(spark)
    )
    return sketches.estimate_distinct_towns(town_sketches)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values with a frequency of at least 1% in each field, using bounded memory."""
    return sketches.find_frequent_values(inputs.load_raw_returns(spark, data_dir))
