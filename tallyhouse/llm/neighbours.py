"""Approximate nearest neighbours over balanced posting lists (Chen et al., "SPANN", 2021).

Each vector is assigned to its nearest centroid's posting list, and boundary vectors are replicated
to several lists. A query searches an in-memory centroid graph and probes the lists of all centroids
within a ratio of the nearest centroid's distance. The ratio is calibrated by increasing it until
the index reaches a target recall against an exact search of the full table.

Skewed lists, such as those of a heavily duplicated vector, are split into segments. Each task keeps
one segment in memory at a time and streams the queries against it.
"""

import itertools
import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import lengths_to_offsets, run_starts
from tallyhouse.llm.centroid_graph import CentroidGraph, l2_normalize
from tallyhouse.llm.cosine_ranking import top_k_matches, to_scaled_matrix, top_per_query
from tallyhouse.llm.sampling import sample_by_id
from tallyhouse.workspace import checkpoint

_MIN_SAMPLE_ROWS_PER_LIST = 8
_BUFFERED_MATCHES = 2**20
_MATCHES = "query bigint, id bigint, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building a vector index.

    Centroids are fitted on at most ``sample_rows`` vectors. Another ``calibration_queries`` vectors
    are searched exactly to find the distance ratio that achieves ``target_recall`` on their top
    ``neighbours`` matches. A vector is assigned to at most ``replicas`` lists within
    ``boundary_ratio``. ``segment_rows`` bounds per-task memory without affecting results.
    """

    neighbours: int = 5
    target_recall: float = 0.98
    sample_rows: int = 32_768
    calibration_queries: int = 512
    replicas: int = 6
    boundary_ratio: float = 1.25
    segment_rows: int = 4_096


@dataclass(frozen=True)
class ListSelector:
    """Selects the posting lists to probe. ``home_rows`` is each list's size excluding replicas."""

    graph: CentroidGraph
    home_rows: np.ndarray
    ratio: float = 1.0

    def select(self, query: np.ndarray, least_rows: int) -> np.ndarray:
        """Return the lists within the distance ratio, plus enough to cover ``least_rows`` rows."""
        list_ids, distances = self.graph.search(query, self.ratio)
        min_lists = np.searchsorted(np.cumsum(self.home_rows[list_ids]), least_rows) + 1
        if min_lists > len(list_ids):
            return np.arange(len(self.home_rows))
        return list_ids[
            : max(min_lists, np.count_nonzero(distances <= self.ratio * distances[0]))
        ]


@dataclass(frozen=True)
class VectorIndex:
    """A checkpointed DataFrame of ``id``, ``vector`` and ``lists``, with its search metadata."""

    posted: DataFrame
    selector: ListSelector
    segments: np.ndarray
    measured_recall: float

    def search(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each query's top ``k`` matches in this index. See ``nearest_neighbours``."""
        dimensions = self.selector.graph.centroids.shape[1]
        valid_df = _select_valid_vectors(queries, id_column, vector_column).filter(
            F.size("vector") == dimensions
        )
        valid_df = checkpoint(valid_df.distinct())
        # Search each distinct vector once. Fetch k + 1 matches, since one may be a self-match.
        distinct_df = valid_df.select("vector").distinct()
        distinct_df = checkpoint(
            distinct_df.withColumn("query", F.monotonically_increasing_id())
        )
        select_lists = partial(_select_lists, selector=self.selector, least_rows=k + 1)
        query_lists_df = _with_lists(
            distinct_df.select(F.col("query").alias("id"), "vector"), select_lists
        )

        matches_df = (
            self._meet_in_segments(query_lists_df)
            .mapInArrow(partial(_search_segments, count=k + 1), _MATCHES)
            .groupBy("query", "id")
            .agg(F.max("score").alias("score"))
        )
        top_matches_df = checkpoint(
            _rank_top_k(matches_df, k + 1, "query")
            .join(distinct_df, "query")
            .drop("rank")
        )
        results_df = valid_df.withColumnRenamed("id", "query_id").join(
            top_matches_df, "vector"
        )
        results_df = _rank_top_k(
            results_df.filter("id <> query_id"), k, "query_id", "query"
        )
        return results_df.select(
            "query_id", "rank", F.col("id").alias(id_column), "score"
        )

    def _meet_in_segments(self, query_lists_df: DataFrame) -> DataFrame:
        """Co-partition postings and queries by segment, sorting each segment's postings first."""
        segment_counts = F.from_json(
            F.lit(json.dumps(self.segments.tolist())), "array<bigint>"
        )
        num_segments = segment_counts[F.col("list")]
        columns = ["id", "vector", F.explode("lists").alias("list")]
        postings_df = self.posted.select(*columns).withColumns(
            {
                "segment": F.pmod(F.xxhash64("id"), num_segments),
                "is_query": F.lit(False),
            }
        )
        probes_df = query_lists_df.select(*columns).withColumns(
            {
                "segment": F.explode(F.sequence(F.lit(0), num_segments - 1)),
                "is_query": F.lit(True),
            }
        )
        combined_df = postings_df.unionByName(probes_df).repartition("list", "segment")
        return combined_df.sortWithinPartitions("list", "segment", "is_query")


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find each query's approximate nearest neighbours by cosine similarity.

    Returns ``query_id``, a 1-based ``rank``, the id column and an exact double-precision ``score``.
    Matches with the query's own integer id are excluded, and ties are broken by the smaller id.
    Rows are skipped if the id is null, or the vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension in the corpus. Duplicate rows
    count once, and an id with multiple vectors is scored by its nearest one.
    """
    index = build_index(corpus, settings, id_column, vector_column)
    if index is None:
        schema = f"query_id bigint, rank int, `{id_column}` bigint, score double"
        return corpus.sparkSession.createDataFrame([], schema)
    return index.search(queries, settings.neighbours, id_column, vector_column)


def build_index(
    corpus: DataFrame,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex | None:
    """Build an index over the valid rows of the corpus, or return ``None`` if there are none."""
    if settings.neighbours < 1 or not 0 < settings.target_recall <= 1:
        raise ValueError(
            "ask for at least one neighbour, and a recall above 0 and up to 1"
        )
    valid_df = _select_valid_vectors(corpus, id_column, vector_column)
    dim_counts = valid_df.groupBy(F.size("vector").alias("length"))
    dim_counts = dim_counts.agg(
        F.count("*").alias("rows"), F.approx_count_distinct("id").alias("ids")
    )
    modal_dim = dim_counts.orderBy(F.desc("rows"), "length").first()
    if modal_dim is None:
        return None
    valid_df = valid_df.filter(F.size("vector") == modal_dim["length"])

    _, sample = _as_arrays(
        sample_by_id(valid_df, settings.sample_rows, modal_dim["ids"], "fit")
    )
    sample = np.unique(l2_normalize(sample), axis=0)
    num_lists = min(
        2 * math.isqrt(modal_dim["rows"]),
        math.ceil(len(sample) / _MIN_SAMPLE_ROWS_PER_LIST),
    )
    graph = CentroidGraph.fit(sample, num_lists)
    indexed_df = checkpoint(
        _with_lists(
            valid_df, partial(_assign_posting_lists, graph=graph, settings=settings)
        )
    )

    by_list = indexed_df.select(F.posexplode("lists")).groupBy("col")
    list_sizes = np.ones(num_lists, np.int64)
    primary_counts = np.zeros(num_lists, np.int64)
    for list_id, total, num_primary in by_list.agg(
        F.count("*"), F.count_if(F.col("pos") == 0)
    ).collect():
        list_sizes[list_id], primary_counts[list_id] = total, num_primary
    calibration_df = sample_by_id(
        indexed_df, settings.calibration_queries, modal_dim["ids"], "calibrate"
    )
    selector, recall = _calibrate(
        indexed_df, calibration_df, ListSelector(graph, primary_counts), settings
    )
    return VectorIndex(
        indexed_df, selector, -(-list_sizes // settings.segment_rows), recall
    )


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    is_float32 = df.schema[vector_column].dataType.simpleString() == "array<float>"
    vector = F.col(vector_column).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    is_finite = F.forall("vector", lambda x: F.isnotnull(x) & (F.abs(x) < math.inf))
    return df.select(
        F.col(id_column).cast("bigint").alias("id"), vector.alias("vector")
    ).filter(F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0))


def _as_arrays(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = sample_df.select("id", "vector").toArrow()
    return table["id"].to_numpy(), to_scaled_matrix(table["vector"].combine_chunks())


def _rank_top_k(matches_df: DataFrame, k: int, *keys: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "id"))
    return matches_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _with_lists(
    df: DataFrame, select_lists: Callable[[np.ndarray], tuple]
) -> DataFrame:
    def assign_lists(vectors: pa.Array) -> pa.Array:
        list_ids, counts = select_lists(l2_normalize(to_scaled_matrix(vectors)))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), list_ids.astype(np.int32)
        )

    return df.withColumn(
        "lists", F.arrow_udf(assign_lists, "array<int>").asNondeterministic()("vector")
    )


def _assign_posting_lists(
    vectors: np.ndarray, graph: CentroidGraph, settings: IndexSettings
) -> tuple[np.ndarray, np.ndarray]:
    list_ids = graph.lists_of(vectors, settings.boundary_ratio, settings.replicas)
    return list_ids[list_ids >= 0], (list_ids >= 0).sum(axis=1)


def _select_lists(
    queries: np.ndarray, selector: ListSelector, least_rows: int
) -> tuple[np.ndarray, list[int]]:
    query_lists = [selector.select(query, least_rows) for query in queries]
    return np.concatenate(query_lists), [len(list_ids) for list_ids in query_lists]


def _calibrate(
    indexed_df: DataFrame,
    calibration_df: DataFrame,
    selector: ListSelector,
    settings: IndexSettings,
) -> tuple[ListSelector, float]:
    """Increase the distance ratio until the calibration queries reach the target recall."""
    k = settings.neighbours
    query_ids, vectors = _as_arrays(calibration_df)
    _, unique_indices = np.unique(vectors, axis=0, return_index=True)
    query_ids, vectors = query_ids[unique_indices], vectors[unique_indices]

    def search_exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_ids = batch["id"].to_numpy()
            query, row, score = top_k_matches(
                vectors, to_scaled_matrix(batch["vector"]), batch_ids, k + 1
            )
            columns = {"query": query, "id": batch_ids[row], "score": score}
            matches = pa.record_batch(columns | {"lists": batch["lists"].take(row)})
            yield matches.filter(batch_ids[row] != query_ids[query])

    ground_truth_df = _rank_top_k(
        indexed_df.mapInArrow(search_exact, f"{_MATCHES}, lists array<int>"), k, "query"
    )
    missed = ground_truth_df.select("query", "lists").collect()
    total = max(1, len(missed))
    queries = l2_normalize(vectors)
    while True:
        probed = {
            q: set(selector.select(queries[q], k + 1).tolist()) for q in dict(missed)
        }
        missed = [
            (query, list_ids)
            for query, list_ids in missed
            if probed[query].isdisjoint(list_ids)
        ]
        if (recall := 1 - len(missed) / total) >= settings.target_recall:
            return selector, recall
        selector = replace(selector, ratio=1.01 + 1.05 * (selector.ratio - 1))


def _search_segments(
    batches: Iterable[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    """Search a partition's segments, pruning to each query's top matches before the shuffle."""
    buffer, buffered_rows = [], 0
    for matches in _segment_matches(batches, count):
        buffer.append(matches)
        buffered_rows += len(matches[0])
        if buffered_rows >= _BUFFERED_MATCHES:
            yield _merge_top_matches(buffer, count)
            buffer, buffered_rows = [], 0
    if buffer:
        yield _merge_top_matches(buffer, count)


def _merge_top_matches(
    matches: list[tuple[np.ndarray, ...]], count: int
) -> pa.RecordBatch:
    queries, ids, scores = map(np.concatenate, zip(*matches))
    top_indices = top_per_query(queries, ids, scores, count)
    return pa.record_batch(
        {
            "query": queries[top_indices],
            "id": ids[top_indices],
            "score": scores[top_indices],
        }
    )


def _segment_matches(batches: Iterable[pa.RecordBatch], count: int) -> Iterator[tuple]:
    for _, runs in itertools.groupby(_iter_segment_runs(batches), lambda run: run[0]):
        posting_batches: list[pa.RecordBatch] = []
        for _, is_query, batch in runs:
            if not is_query:
                posting_batches.append(batch)
            elif posting_batches:
                segment = pa.concat_batches(posting_batches)
                ids = segment["id"].to_numpy()
                vectors = to_scaled_matrix(segment["vector"])
                query, row, score = top_k_matches(
                    to_scaled_matrix(batch["vector"]), vectors, ids, count
                )
                yield batch["id"].to_numpy()[query], ids[row], score


def _iter_segment_runs(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[tuple, bool, pa.RecordBatch]]:
    for batch in batches:
        list_ids = batch["list"].to_numpy()
        segment_ids = batch["segment"].to_numpy()
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        bounds = [*run_starts(list_ids, segment_ids, is_query).tolist(), len(batch)]
        for start, end in itertools.pairwise(bounds):
            yield (list_ids[start], segment_ids[start]), is_query[start], batch[
                start:end
            ]
