"""Exact top-k cosine similarity search between two bounded-size blocks of vectors."""

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import run_starts

_MAX_BLOCK_CELLS = 2**21
_ROUNDING_MARGIN = 1e-12


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length lists to the rows of a float64 matrix.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    or underflow when computing norms.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def top_k_matches(
    queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, vector indices and cosine scores for each query's top ``count`` ids.

    A matrix product selects the candidates. Its rounding depends on a vector's position in the
    block, so candidates are rescored individually to give equal vectors equal scores in every task.
    """
    query_norms = np.linalg.norm(queries, axis=1)
    vector_norms = np.linalg.norm(vectors, axis=1)
    unit_vectors = (vectors / vector_norms[:, None]).T
    pool_size = min(len(ids), count + len(ids) - len(np.unique(ids)))
    matches = []
    for block in _block_slices(len(queries), len(ids)):
        estimates = (queries[block] / query_norms[block, None]) @ unit_vectors
        cutoff = (
            np.partition(estimates, -pool_size, axis=1)[:, -pool_size, None]
            - _ROUNDING_MARGIN
        )
        rows, columns = np.nonzero(estimates >= cutoff)
        rows, scores = rows + block.start, np.empty(len(rows))
        for chunk in _block_slices(len(rows), vectors.shape[1]):
            scores[chunk] = (queries[rows[chunk]] * vectors[columns[chunk]]).sum(axis=1)
        scores /= query_norms[rows] * vector_norms[columns]
        top_indices = top_per_query(rows, ids[columns], scores, count)
        matches.append((rows[top_indices], columns[top_indices], scores[top_indices]))
    return tuple(map(np.concatenate, zip(*matches)))


def top_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int
) -> np.ndarray:
    """Return indices of each query's top ``count`` distinct ids, breaking ties by smallest id."""
    order = np.lexsort((-scores, ids, query_ids))
    order = order[run_starts(query_ids[order], ids[order])]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    starts = run_starts(query_ids[order])
    ranks = np.arange(len(order)) - np.repeat(
        starts, np.diff(starts, append=len(order))
    )
    return order[ranks < count]


def _block_slices(num_rows: int, cells_per_row: int) -> list[slice]:
    step = max(1, _MAX_BLOCK_CELLS // cells_per_row)
    return [slice(start, start + step) for start in range(0, num_rows, step)]
