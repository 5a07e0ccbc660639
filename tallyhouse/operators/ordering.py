"""Running totals, ranking and pagination that scale to groups of any size.

A plain window would sort a whole province, or the whole table, in one task. Instead, rows are
split into evenly sized range partitions, and only their subtotals are combined in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sums
from tallyhouse.functions.frames import count_rows
from tallyhouse.workspace import broadcast_if_small, checkpoint

# Pages that end within this many rows use a top-k scan, which avoids a full sort.
TOP_K_ROWS = 10_000


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_before`` and ``<weight>_total`` for each weight column.

    These sum the weight over the group's preceding rows in ascending ``order``, and over the whole
    group. Keys and weights must not be null. Pre-aggregate rows that tie on ``order``, since they
    would all land in the same partition.
    """
    # Checkpoint so that both downstream reads see the same partition ID for each row.
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        "slice", F.spark_partition_id()
    )
    partitioned_df = checkpoint(partitioned_df)
    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy("slice")
    local_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    subtotals_df = partitioned_df.groupBy(*keys, "slice").agg(*sums(*weights))
    subtotals_df = subtotals_df.select(
        *keys,
        "slice",
        *(
            (F.sum(name).over(offset_window) - F.col(name)).alias(f"{name}_before")
            for name in weights
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in weights),
    )
    running_totals = {
        f"{name}_before": F.col(f"{name}_before")
        + F.sum(name).over(local_window)
        - F.col(name)
        for name in weights
    }
    return partitioned_df.join(subtotals_df, [*keys, "slice"]).withColumns(
        running_totals
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add ``rank_col``: 1 plus the number of rows in the group with a higher value.

    Null values get a null rank. Only the distinct values are sorted, and if there are few enough
    to broadcast, the input rows are not shuffled.
    """
    counts_df = count_rows(
        df.filter(F.isnotnull(value_col)), *keys, value_col, name="ties"
    )
    ranks_df = add_running_totals(counts_df, keys, [value_col], ["ties"]).select(
        *keys, value_col, F.expr("ties_total - ties_before - ties + 1").alias(rank_col)
    )
    return df.join(broadcast_if_small(ranks_df), [*keys, value_col], "left").select(
        *df.columns, rank_col
    )


def page(df: DataFrame, order: str, offset: int, length: int) -> DataFrame:
    """Return up to ``length`` rows, starting at the zero-based ``row_position`` ``offset``.

    Rows are sorted by ``order``, which must be unique. The page bounds are computed from that
    column alone and pushed down as a filter, so the scan skips most of the other columns' data.
    """
    if offset < 0 or length < 0:
        raise ValueError("offset and length must not be negative")
    ids_df = df.select(order)
    if offset + length <= TOP_K_ROWS:
        page_ids_df = ids_df.orderBy(order).offset(offset).limit(length)
    else:
        indexed_df = add_running_totals(
            ids_df.withColumn("rows", F.lit(1)), [], [order], ["rows"]
        )
        page_ids_df = indexed_df.filter(
            F.col("rows_before").between(offset, offset + length - 1)
        )
    first_id, last_id = page_ids_df.agg(F.min(order), F.max(order)).first()
    position = F.row_number().over(Window.orderBy(order)).cast("bigint") + (offset - 1)
    page_df = (
        df.filter(F.col(order).between(first_id, last_id)).orderBy(order).limit(length)
    )
    return page_df.select(position.alias("row_position"), "*")
