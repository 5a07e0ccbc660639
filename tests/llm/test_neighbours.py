"""Test approximate nearest neighbour search against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.centroid_graph import CentroidGraph, l2_normalize
from tallyhouse.llm.neighbours import IndexSettings, build_index, nearest_neighbours
from tests.llm.support import with_conflicting_columns
from tests.support import read_table_rows


def make_vectors_df(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def compute_recall(results, vectors, query_ids):
    """Check ranks and scores, then return recall@5 against exact cosine search."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query_id in query_ids:
        cosines = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        cosines[query_id] = -2
        top_k = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in top_k] == [1, 2, 3, 4, 5]
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        assert all(abs(row.score - cosines[row.vec_id]) < 1e-12 for row in top_k)
        hits += len(
            {row.vec_id for row in top_k} & set(np.argsort(-cosines, kind="stable")[:5])
        )
    return hits / (5 * len(query_ids))


def make_clustered_vectors(count, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(30, 16))[rng.integers(30, size=count)] + rng.normal(
        0, 0.4, (count, 16)
    )


def test_recall_on_sample_embeddings(spark, sample_data):
    rows = sorted(
        read_table_rows(sample_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    results = queries.embedding_neighbours(spark, sample_data).collect()
    assert compute_recall(results, vectors, range(0, len(rows), 50)) >= 0.9


def test_splits_skewed_posting_list_and_breaks_ties_by_smallest_id(spark):
    vectors = make_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    corpus_df = make_vectors_df(spark, list(enumerate(vectors.tolist())))
    index = build_index(corpus_df, IndexSettings(segment_rows=100, sample_rows=1000))
    assert index.segments.max() >= 10
    assert index.measured_recall >= 0.98
    assert index.selector.home_rows.sum() == 3000
    probe_counts = [
        len(index.selector.select(query, 6)) for query in l2_normalize(vectors[1::30])
    ]
    assert np.mean(probe_counts) < 0.1 * len(index.segments)

    results = index.search(corpus_df.filter("vec_id % 20 = 0"), 5).collect()
    assert compute_recall(results, vectors, range(0, 3000, 20)) >= 0.9
    assert [row.vec_id for row in sorted(results) if row.query_id == 60] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_balances_posting_lists_and_replicates_boundary_vectors():
    points = l2_normalize(np.random.default_rng(1).normal(size=(4000, 16)) + 1)
    graph = CentroidGraph.fit(points, 40)
    assignments = graph.lists_of(points, ratio=1.25, replicas=4)
    list_sizes = np.bincount(assignments[:, 0])
    assert 50 <= list_sizes.min() and list_sizes.max() <= 200
    assert set((assignments >= 0).sum(axis=1)) >= {1, 2}


def test_graph_search_finds_nearest_centroid_without_full_scan():
    points = l2_normalize(make_clustered_vectors(8000))
    graph = CentroidGraph.fit(points, 1000)
    visited_per_query = [graph.search(query, 1.1)[0] for query in points[:200]]
    nearest = (points[:200] @ graph.centroids.T).argmax(axis=1)
    assert np.mean([visited[0] for visited in visited_per_query] == nearest) >= 0.97
    assert np.mean([len(visited) for visited in visited_per_query]) < 500


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [1e300, 1e300]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0]),
        (2, [0, 3]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 2, 3],
    ]
    rows = [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)]
    corpus_df = with_conflicting_columns(
        make_vectors_df(spark, rows), "id", "vector", "score", "rank"
    )
    results = sorted(
        nearest_neighbours(corpus_df, corpus_df.filter("vec_id <> 2")).collect()
    )
    assert [row[:3] for row in results] == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2)]
    assert [row.score for row in results] == pytest.approx(
        [0.5**0.5, 0, 0.5**0.5, 0.5**0.5]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_empty_result_without_candidates(spark, rows):
    corpus_df = make_vectors_df(spark, rows)
    result_df = nearest_neighbours(corpus_df, corpus_df)
    assert (result_df.columns, result_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
