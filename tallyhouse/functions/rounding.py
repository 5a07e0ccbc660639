"""Ratios of counts, either unrounded or rounded to four decimal places.

Tools break ties differently: in the three modes below, 1/160 rounds to 0.0063, 0.0062 and 0.0063,
and 3/160 rounds to 0.0188, 0.0188 and 0.0187. Reports use ``half_up`` by default.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import wide

Rounding = Callable[[Column, Column], Column]

DECIMALS = 4
SCALE = 10**DECIMALS


def unrounded(part: Column, whole: Column) -> Column:
    """Return ``part / whole`` as a double. Division by zero gives null, as in every mode."""
    return F.try_divide(part, whole)


def half_up(part: Column, whole: Column) -> Column:
    """Round the exact ratio, with ties away from zero."""
    return F.round(F.try_divide(wide(part), wide(whole)), DECIMALS).cast("double")


def scaled_even(part: Column, whole: Column) -> Column:
    """Scale the ratio by 10,000, round half to even and scale back, matching NumPy and pandas."""
    return F.rint(unrounded(part, whole) * SCALE) / SCALE


def binary_even(part: Column, whole: Column) -> Column:
    """Round the double's exact binary value half to even, matching Python's ``round``."""
    ratio = unrounded(part, whole)
    scaled = ratio * SCALE
    # Dekker's error-free product (1971) determines which side of an apparent tie the value is on.
    split_product = ratio * (2**27 + 1)
    ratio_high = split_product - (split_product - ratio)
    error = (ratio_high * SCALE - scaled) + (ratio - ratio_high) * SCALE
    tie_break = F.when(
        F.abs(scaled - F.rint(scaled)) == 0.5, F.signum(error) / 2
    ).otherwise(0)
    return F.when(
        F.abs(scaled) < 2**53, F.rint(scaled + tie_break) / SCALE
    ).otherwise(ratio)


def near_tie(part: Column, whole: Column) -> Column:
    """Cheaply flag every ratio close enough to a tie that the three modes could disagree."""
    scaled = unrounded(part, whole) * SCALE
    return 0.5 - F.abs(scaled - F.rint(scaled)) <= 1e-12 * F.abs(scaled)


ROUNDING_MODES: dict[str, Rounding] = {
    "half_up": half_up,
    "scaled_even": scaled_even,
    "binary_even": binary_even,
}
