"""Single-pass approximate profiling that shuffles bounded-size sketches instead of raw values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import aliased, sums
from tallyhouse.functions.frames import unpivot_columns
from tallyhouse.operators.statistics import QUARTILES
from tallyhouse.operators.validation import filter_named_towns
from tallyhouse.schema import COUNT_COLUMNS, FIELDS

# A KLL sketch of this size has a rank error of about 0.03%.
_QUANTILE_SKETCH_SIZE = 8192
# The theta sketch is exact up to 2**14 distinct values, with an error of about 0.8% beyond that.
_DISTINCT_SKETCH_LOG_SIZE = 14
_FREQUENT_VALUE_SHARDS = 1024

TOWN_SKETCH_SCHEMA = "region string, row_count bigint, sketch binary"


def sketch_quartiles(typed_df: DataFrame) -> DataFrame:
    """Compute the exact value count and approximate quartiles per region and count column."""
    sketches_df = typed_df.groupBy("region").agg(
        *(
            F.kll_sketch_agg_bigint(column, _QUANTILE_SKETCH_SIZE).alias(column)
            for column in COUNT_COLUMNS
        )
    )
    unpivoted_df = unpivot_columns(sketches_df, COUNT_COLUMNS, ["region"])
    with_counts_df = unpivoted_df.withColumn(
        "value_count", F.kll_sketch_get_n_bigint("value")
    )
    quartiles = {
        name: F.kll_sketch_get_quantile_bigint("value", F.lit(probability))
        for name, probability in QUARTILES.items()
    }
    return with_counts_df.filter("value_count > 0").withColumns(quartiles).drop("value")


def build_town_sketches(trimmed_df: DataFrame) -> DataFrame:
    """Count the returns with a town name and build a mergeable sketch of their towns, per region.

    Unlike HyperLogLog, a theta sketch depends only on the set of towns, so estimates are
    independent of row order and of how the rows are batched.
    """
    sketch = F.theta_sketch_agg(
        F.xxhash64("province", "town"), _DISTINCT_SKETCH_LOG_SIZE
    )
    by_region = filter_named_towns(trimmed_df).groupBy("region")
    return by_region.agg(*aliased(row_count=F.count("*"), sketch=sketch))


def merge_town_sketches(sketches_df: DataFrame, *keys: str) -> DataFrame:
    """Merge sketches by ``keys``, or globally if no keys are given."""
    merged_sketch = F.theta_union_agg("sketch", _DISTINCT_SKETCH_LOG_SIZE).alias(
        "sketch"
    )
    return sketches_df.groupBy(*keys).agg(*sums("row_count"), merged_sketch)


def estimate_distinct_towns(sketches_df: DataFrame) -> DataFrame:
    """Estimate the number of distinct towns per region and for the whole country."""
    estimate_exprs = (
        "coalesce(row_count, 0) row_count",
        "theta_sketch_estimate(sketch) distinct_towns",
    )
    regional_df = sketches_df.selectExpr(
        "'region' AS area_level", "region", *estimate_exprs
    )
    return regional_df.union(
        merge_town_sketches(sketches_df).selectExpr(
            "'country'", "NULL", *estimate_exprs
        )
    )


def find_frequent_values(raw_df: DataFrame, support: float = 0.01) -> DataFrame:
    """Find all values of each field with frequency >= ``support``, and none below half of it.

    Each input shard builds a frequent-items sketch per field and emits its top-k values. A top-k
    count is off by at most ``support / 10`` of the shard, and any other value makes up at most
    ``support / 4`` of it, so the same bounds hold after summing across shards.
    """
    total_rows = raw_df.count()
    top_k = round(8 / support)
    max_items_tracked = round(30 / support)
    shard = F.spark_partition_id() % _FREQUENT_VALUE_SHARDS
    top_k_aggs = (
        F.expr(f"approx_top_k({name}, {top_k}, {max_items_tracked}) AS {name}")
        for name in FIELDS
    )
    shard_top_k_df = raw_df.withColumn("shard", shard).groupBy("shard").agg(*top_k_aggs)
    return (
        unpivot_columns(shard_top_k_df, FIELDS)
        .select("column_name", F.inline("value").alias("raw_value", "estimated_count"))
        .dropna()
        .groupBy("column_name", "raw_value")
        .agg(*sums("estimated_count"))
        .filter(F.col("estimated_count") >= 0.7 * support * total_rows)
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
    )
