"""DataFrame helpers shared by sources and operators."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that downstream filters do not recompute them.

    Catalyst inlines a column's expression into every pushed-down filter, which would parse
    each cell several times. A generator blocks predicate pushdown for its output columns.
    Filters on other columns are still pushed down to the scan.
    """
    return df.select(
        "*", F.inline(F.array(F.struct(*columns.values()))).alias(*columns)
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, keeping the ``ids`` columns."""
    return df.unpivot(list(ids), list(columns), "column_name", "value")


def count_rows(
    df: DataFrame, *keys: ColumnOrName, name: str = "row_count"
) -> DataFrame:
    """Count the rows for each distinct key."""
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: ColumnOrName, value_cols: Sequence[str]
) -> DataFrame:
    """Return ``value_cols`` from each key's row with the highest ``order``, which must be unique.

    Uses an aggregate rather than a window, so each task reduces a hot key to a single row
    before the shuffle.
    """
    return df.groupBy(*keys).agg(
        *(F.max_by(name, order).alias(name) for name in value_cols)
    )


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike ``createDataFrame``, starts no Python worker."""
    structs = (F.struct(*map(F.lit, row)) for row in rows)
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs))).toDF(*columns)
