"""Helpers for composing column expressions."""

import functools
import operator
from collections.abc import Callable, Iterable, Mapping
from typing import ParamSpec, TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

_Arguments = ParamSpec("_Arguments")
_Built = TypeVar("_Built")


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def reused(build: Callable[_Arguments, _Built]) -> Callable[_Arguments, _Built]:
    """Memoize an expression builder per Spark application. Arguments must be hashable.

    Every column operation is a JVM call, and the rules shared by all jobs need hundreds of them.
    """

    @functools.lru_cache(maxsize=256)
    def build_cached(_context: SparkContext, *args, **kwargs) -> _Built:
        return build(*args, **kwargs)

    @functools.wraps(build)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Built:
        return build_cached(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return functools.reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return functools.reduce(operator.or_, conditions)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return functools.reduce(operator.add, columns)


def first_match(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none matches."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def aliased(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``agg`` or ``struct``."""
    return [column.alias(name) for name, column in columns.items()]


@reused
def sums(*names: str) -> tuple[Column, ...]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return tuple(F.sum(name).alias(name) for name in names)


def stack_rows(label_col: str, rows: Mapping[str, Mapping[str, Column]]) -> Column:
    """Explode each row into one per ``rows`` entry: its key as ``label_col``, then its columns."""
    structs = (
        F.struct(F.lit(key).alias(label_col), *aliased(**row))
        for key, row in rows.items()
    )
    return F.inline(F.array(*structs))
