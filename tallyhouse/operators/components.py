"""Compute the connected components of a graph from its edge list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.workspace import MeasuredCheckpoint, checkpoint_and_measure


def connected_components(edges_df: DataFrame, broadcast: bool = True) -> DataFrame:
    """Label each ``vertex`` of the bigint edges ``(a, b)`` with its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each vertex merges into the
    vertex with the lowest hash in its neighbourhood. This shrinks the graph by a constant factor
    per iteration, so even a long chain needs only O(log n) iterations. If ``broadcast`` is false,
    the vertex-to-leader mappings are not broadcast, even when they are small enough.
    """

    def maybe_broadcast(mapping: MeasuredCheckpoint) -> DataFrame:
        return mapping.lookup if broadcast else mapping.rows

    mappings: list[MeasuredCheckpoint] = []
    while True:
        symmetric_edges_df = edges_df.select(
            F.expr("stack(2, a, b, b, a) AS (vertex, neighbour)")
        )
        mapping = checkpoint_and_measure(
            _choose_leaders(symmetric_edges_df, seed=len(mappings))
        )
        mappings.append(mapping)
        contracted = checkpoint_and_measure(
            _contract(edges_df, maybe_broadcast(mapping))
        )
        if contracted.facts.row_count == 0:
            break
        edges_df = contracted.rows

    labels_df = mappings[0].rows
    for mapping in mappings[1:]:
        next_leaders_df = maybe_broadcast(mapping).toDF("leader", "next_leader")
        labels_df = labels_df.join(next_leaders_df, "leader", "left")
        labels_df = labels_df.selectExpr(
            "vertex", "coalesce(next_leader, leader) AS leader"
        )
    return labels_df.withColumnRenamed("leader", "component")


def _choose_leaders(symmetric_edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_vertex(vertex: Column) -> Column:
        return F.xxhash64(F.lit(seed), vertex)

    vertex = F.col("vertex")
    neighbour = F.col("neighbour")
    candidate = F.when(
        hash_vertex(neighbour) < hash_vertex(vertex), neighbour
    ).otherwise(vertex)
    return symmetric_edges_df.groupBy(vertex).agg(
        F.min_by(candidate, hash_vertex(candidate)).alias("leader")
    )


def _contract(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    return (
        edges_df.join(leaders_df.toDF("a", "leader_a"), "a")
        .join(leaders_df.toDF("b", "leader_b"), "b")
        .filter("leader_a <> leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
