"""Detect returns that are statistical outliers within their province."""

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import aliased, any_of
from tallyhouse.functions.frames import count_rows
from tallyhouse.functions.numbers import clamp
from tallyhouse.operators.statistics import (
    QUARTILES,
    describe_frequencies,
    count_frequencies,
)
from tallyhouse.workspace import broadcast_if_small, checkpoint, checkpoint_and_measure

# Compact the working set once unconverged provinces hold less than this fraction of its rows.
_COMPACTION_THRESHOLD = 0.25
# A power of two, so that the bin edges are exactly representable as doubles.
_RATIO_BINS = 512


def find_iqr_outliers(clean_df: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Find turnouts and yes shares over ``iqr_multiplier`` IQRs outside the province quartiles."""
    keys = ["province", "ratio_name"]
    ratios_df = clean_df.filter("electors > 0").selectExpr(
        "return_id",
        "province",
        "voters / electors AS turnout",
        "votes_yes / voters AS share_yes",
    )
    values_df = checkpoint(ratios_df).unpivot(
        ["return_id", "province"], None, "ratio_name", "value"
    )
    frequencies_df = _compute_quantile_frequencies(
        values_df, keys, [QUARTILES["q1"], QUARTILES["q3"]]
    )
    quartiles_df = describe_frequencies(frequencies_df, keys).select(*keys, "q1", "q3")
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    tolerance = iqr_multiplier * (q3 - q1)
    return (
        values_df.join(broadcast_if_small(quartiles_df), keys)
        .filter((value < q1 - tolerance) | (value > q3 + tolerance))
        .select(
            "return_id", "ratio_name", "province", value.alias("ratio_value"), q1, q3
        )
    )


def trim_outliers_iteratively(
    typed_df: DataFrame, z_threshold: float = 3.0
) -> DataFrame:
    """Sigma-clip turnouts at ``z_threshold`` until convergence and summarize each province.

    The retained values always form an interval, so an iteration needs only one row of bounds per
    province and shuffles only partial aggregates. Converged provinces skip later iterations.
    """
    valid_df = typed_df.filter("electors > 0 AND voters IS NOT NULL")
    inliers_df = working_df = checkpoint(
        valid_df.selectExpr("province", "voters / electors AS turnout")
    )
    working_row_count = None

    def is_outlier(column: str) -> Column:
        return F.abs(F.col(column) - F.col("mean")) > z_threshold * F.col("stddev")

    has_outliers = (F.col("lowest") < F.col("highest")) & (
        is_outlier("lowest") | is_outlier("highest")
    )
    iteration_dfs = []
    for iteration in itertools.count():
        stats = checkpoint_and_measure(
            _describe_turnouts(inliers_df),
            all_rows=F.sum("kept_rows"),
            unstable_rows=F.sum(F.when(has_outliers, F.col("kept_rows"))),
        )
        iteration_dfs.append(stats.rows.withColumn("number", F.lit(iteration)))
        if not stats.facts.unstable_rows:
            break
        inliers_df = (
            working_df.join(stats.lookup.filter(has_outliers), "province")
            .filter(
                F.expr("turnout BETWEEN lowest AND highest") & ~is_outlier("turnout")
            )
            .select("province", "turnout")
        )
        working_row_count = working_row_count or stats.facts.all_rows
        if stats.facts.unstable_rows < _COMPACTION_THRESHOLD * working_row_count:
            inliers_df = working_df = checkpoint(inliers_df)
            working_row_count = stats.facts.unstable_rows

    history_df = reduce(DataFrame.union, iteration_dfs)
    return history_df.groupBy("province").agg(
        F.max("number").alias("rounds"),
        F.min("kept_rows").alias("kept_rows"),
        (F.max("kept_rows") - F.min("kept_rows")).alias("removed_rows"),
        F.max_by("mean", "number").alias("mean_turnout"),
        F.max_by("stddev", "number").alias("stddev_turnout"),
    )


def _compute_quantile_frequencies(
    values_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Build a compact frequency table that preserves the exact quantiles at ``probabilities``.

    Ratios rarely repeat, so they are binned first, with values outside [0, 1] in the outer bins.
    A quantile lies between two adjacent values, so only their bins are expanded into individual
    values. Every other bin is counted at its lower edge, which does not shift any rank.
    """
    lower_edge = F.floor(clamp(F.col("value"), 0, 1) * _RATIO_BINS) / _RATIO_BINS
    binned_df = values_df.filter("value IS NOT NULL").withColumn("bin", lower_edge)

    group_window = Window.partitionBy(*keys)
    stop = F.sum("frequency").over(group_window.orderBy("bin"))
    start = stop - F.col("frequency")
    positions = ((F.sum("frequency").over(group_window) - 1) * p for p in probabilities)
    contains_quantile = any_of(
        (start <= F.ceil(pos)) & (stop > F.floor(pos)) for pos in positions
    )
    bins_df = count_rows(binned_df, *keys, "bin", name="frequency")
    bins_df = checkpoint(bins_df.withColumn("decides", contains_quantile))

    quantile_bins_df = broadcast_if_small(
        bins_df.filter("decides").select(*keys, "bin")
    )
    exact_values_df = binned_df.join(quantile_bins_df, [*keys, "bin"], "left_semi")
    other_bins_df = bins_df.filter("NOT decides").selectExpr(
        *keys, "bin AS value", "frequency"
    )
    return count_frequencies(exact_values_df, keys).unionByName(other_bins_df)


def _describe_turnouts(turnouts_df: DataFrame) -> DataFrame:
    return turnouts_df.groupBy("province").agg(
        *aliased(
            kept_rows=F.count("*"),
            mean=F.avg("turnout"),
            stddev=F.stddev_samp("turnout"),
            lowest=F.min("turnout"),
            highest=F.max("turnout"),
        )
    )
