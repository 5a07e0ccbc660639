"""Exact descriptive statistics for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in a single task's memory. These
functions instead count each value and derive the quartiles from cumulative frequencies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import aliased, reused
from tallyhouse.functions.frames import count_rows
from tallyhouse.operators.ordering import add_running_totals

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def count_frequencies(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``frequency`` of each distinct non-null ``value`` per group."""
    return count_rows(df.filter("value IS NOT NULL"), *keys, "value", name="frequency")


def describe_frequencies(frequencies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and quartiles per group.

    Expects the output of ``count_frequencies``.
    """
    weighted = frequencies.withColumn("mass", F.expr("double(value) * frequency"))
    cumulative = add_running_totals(weighted, keys, ["value"], ["frequency", "mass"])
    return cumulative.groupBy(*keys).agg(*_summary_aggregates())


@reused
def _summary_aggregates() -> Sequence[Column]:
    count = F.sum("frequency")
    mean = F.expr("mass_total / frequency_total")
    sum_of_squares = F.sum(F.col("frequency") * (F.col("value") - mean) ** 2)
    return aliased(
        value_count=count,
        mean=F.max(mean),
        stddev=F.sqrt(F.try_divide(sum_of_squares, count - 1)),
        min_value=F.min("value"),
        **{name: _quantile(probability) for name, probability in QUARTILES.items()},
        max_value=F.max("value"),
    )


def _quantile(probability: float) -> Column:
    """Interpolate linearly at the zero-based position ``probability * (n - 1)``."""
    position = (F.col("frequency_total") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("frequency_before") <= index, F.col("value"))).cast(
            "double"
        )

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * (F.max(position) % 1)
