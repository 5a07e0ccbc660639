"""Tests for weighted hash tree sharding: row distribution, rebalancing, slots and output files."""

import zlib
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.sharding import (
    Shard,
    ShardTree,
    assign_shards,
    moved_rows,
    write_shards,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, read_table_rows

ROWS = 30_000


@pytest.fixture
def ids(spark):
    return spark.range(ROWS).toDF("doc_id")


def assert_contiguous_slots(rows):
    sizes = Counter(row["shard"] for row in rows)
    expected_slots = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected_slots


def test_row_distribution_matches_weights_in_unbalanced_tree(ids):
    shard_specs = [
        ("n", "a", 1),
        ("n", "a", 3),
        ("n", "b", 2),
        ("s", "a", 4),
        ("w", "c", 0),
    ]
    tree = ShardTree(
        tuple(Shard(shard_id, *spec) for shard_id, spec in enumerate(shard_specs))
    )
    counts = dict(ids.groupBy(tree.shard_of(F.col("doc_id"))).count().collect())
    assert counts == pytest.approx(
        {n: ROWS * shard_specs[n][2] / 10 for n in range(4)}, rel=0.06
    )


@pytest.mark.parametrize(
    ("count", "region", "rack"), [(8, "region-1", "rack-3"), (5, "x", "y")]
)
def test_adding_shard_moves_proportional_rows_only_to_new_shard(
    ids, count, region, rack
):
    tree = ShardTree.regular(count)
    move_counts_df = (
        moved_rows(ids, tree, tree.grown(region, rack)).groupBy("to_shard").count()
    )
    assert dict(move_counts_df.collect()) == pytest.approx(
        {count: ROWS / (count + 1)}, rel=0.06
    )


def test_reweighting_within_region_does_not_affect_other_regions(ids):
    tree = ShardTree.regular(8)
    weights = {0: 0.5, 2: 1.5}
    reweighted = ShardTree(
        tuple(replace(s, weight=weights.get(s.number, 1)) for s in tree.shards)
    )
    moves = (
        moved_rows(ids, tree, reweighted)
        .select("from_shard", "to_shard")
        .distinct()
        .collect()
    )
    assert {shard for move in moves for shard in move} == {0, 1, 2, 3}


def test_handles_edge_case_rows_and_conflicting_columns(spark, as_if_large):
    column_names = ("row", "key", "slice", "rows", "split")
    docs_df = make_df(spark, DOCS_SCHEMA, make_edge_case_rows() + [(9, "hot")] * 50)
    rows = collect_rows(
        assign_shards(
            with_conflicting_columns(docs_df, "Slot", *column_names),
            ShardTree.regular(3),
        )
    )
    assert len(rows) == docs_df.count()
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == len(
        {r["doc_id"] for r in rows}
    )
    assert_contiguous_slots(rows)
    assert_columns_preserved(rows, *column_names)
    assert (
        assign_shards(make_df(spark, DOCS_SCHEMA, []), ShardTree.regular(3)).collect()
        == []
    )


def test_writes_shard_rows_in_slot_order(spark, tmp_path, as_if_large):
    ids_df = spark.range(300).toDF("doc_id")
    tree = ShardTree.regular(2)
    write_shards(ids_df, tree, str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    expected_rows = assign_shards(ids_df, tree).orderBy("shard", "slot").collect()
    assert written_ids == [row.doc_id for row in expected_rows]


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, "a", "a", -1),), (Shard(0, "a", "a"),) * 2]
)
def test_rejects_invalid_trees(shards):
    with pytest.raises(ValueError):
        ShardTree(shards)


def test_builds_sample_manifest_without_python_udfs(spark, sample_data, capsys):
    manifest_df = queries.hash_tree_shards(spark, sample_data)
    rows = collect_rows(manifest_df)
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(sample_data, "documents")
    }
    metadata = {row["doc_id"]: (row["size"], row["text_crc32"]) for row in rows}
    assert metadata == {
        doc_id: (len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
    assert {
        row["grown_shard"] for row in rows if row["grown_shard"] != row["shard"]
    } == {8}
    assert_contiguous_slots(rows)
    manifest_df.explain()
    assert "Python" not in capsys.readouterr().out
