"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, the row key and each child's name are hashed to an exponential variate whose rate is
the child's weight, and the child with the smallest value is selected (Weil et al., "CRUSH", 2006).
A child's value is independent of its siblings, so rows only move to or from a branch whose weight
changed. Only built-in Spark expressions are used.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import unique_column_name
from tallyhouse.operators.ordering import add_running_totals

_NODE = "name: string, weight: double"
_SHARDS = f"array<struct<{_NODE}, number: int>>"
_RACKS = f"array<struct<{_NODE}, children: {_SHARDS}>>"
_REGIONS = f"array<struct<{_NODE}, children: {_RACKS}>>"


@dataclass(frozen=True)
class Shard:
    """A leaf node that receives rows in proportion to its weight.

    Shards added later have a higher ``generation``. Each generation of a region is hashed as a
    separate node, so rebalancing moves rows only to the new shards, never to existing ones.
    """

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0


@dataclass(frozen=True)
class ShardTree:
    """Shards grouped into racks, and racks into regions."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
            raise ValueError("weights must be finite, not negative and not all zero")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("shard numbers must differ")

    @classmethod
    def regular(
        cls, count: int, rack_size: int = 2, region_size: int = 4
    ) -> "ShardTree":
        """Build a tree of ``count`` equal-weight shards. Rack and region sizes are in shards."""
        locations = (
            (n, f"region-{n // region_size}", f"rack-{n // rack_size}")
            for n in range(count)
        )
        return cls(tuple(Shard(*location) for location in locations))

    def grown(self, region: str, rack: str, weight: float = 1.0) -> "ShardTree":
        """Return a copy with a shard added to a new or existing rack. Only it gains rows."""
        number = max(shard.number for shard in self.shards) + 1
        generation = max(shard.generation for shard in self.shards) + 1
        return ShardTree(
            (*self.shards, Shard(number, region, rack, weight, generation))
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Keys are hashed as strings; null is a valid key."""
        active_shards = [shard for shard in self.shards if shard.weight]
        regions = F.from_json(
            F.lit(json.dumps(_build_branches(active_shards, depth=1))), _REGIONS
        )
        key = key.cast("string")
        region = _select_node(regions, key)
        rack = _select_node(region["children"], key)
        return _select_node(rack["children"], key)["number"]


def _build_branches(shards: Sequence[Shard], depth: int) -> list[dict]:
    shards_by_node: dict[str, list[Shard]] = {}
    for shard in shards:
        path = [[shard.region, shard.generation], shard.rack, shard.number]
        shards_by_node.setdefault(json.dumps(path[:depth]), []).append(shard)
    return [
        {"name": name, "weight": math.fsum(shard.weight for shard in group)}
        | (
            {"children": _build_branches(group, depth + 1)}
            if depth < 3
            else {"number": group[0].number}
        )
        for name, group in shards_by_node.items()
    ]


def _select_node(nodes: Column, key: Column) -> Column:
    def score_node(node: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(node["name"], key), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (-F.ln(uniform) / node["weight"]).alias("wait"), node.alias("node")
        )

    return F.array_min(F.transform(nodes, score_node))["node"]


def assign_shards(
    df: DataFrame, tree: ShardTree, key_column: str = "doc_id"
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the zero-based row number per shard in key order.

    All rows are kept. Rows with equal or null keys share a shard but get distinct slots, nulls
    first. Slots are computed from key range subtotals, so no task holds an entire shard.
    """
    row_column = unique_column_name(df, "row")
    sharded = df.select(
        F.struct("*").alias(row_column),
        tree.shard_of(F.col(key_column)).alias("shard"),
        F.col(key_column).alias("key"),
        # Salt with the partition id so a skewed key can span several ranges.
        F.spark_partition_id().alias("split"),
        F.lit(1).alias("rows"),
    )
    numbered = add_running_totals(sharded, ["shard"], ["key", "split"], ["rows"])
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return numbered.select(
        *(F.col(row_column)[name].alias(name) for name in passthrough_columns),
        "shard",
        F.col("rows_before").alias("slot"),
    )


def moved_rows(
    df: DataFrame, old_tree: ShardTree, new_tree: ShardTree, key_column: str = "doc_id"
) -> DataFrame:
    """Return rows whose shard differs between the trees, with ``from_shard`` and ``to_shard``."""
    key = F.col(key_column)
    sharded = df.withColumns(
        {"from_shard": old_tree.shard_of(key), "to_shard": new_tree.shard_of(key)}
    )
    return sharded.filter("from_shard <> to_shard")


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key_column: str = "doc_id"
) -> None:
    """Write a new Parquet table partitioned by ``shard``, with files in slot order."""
    sharded = df.withColumn("shard", tree.shard_of(F.col(key_column)))
    sharded.orderBy("shard", key_column).write.partitionBy("shard").parquet(path)
