"""Balanced centroids and their proximity graph: the part of a vector index sent to every task.

Vectors are L2-normalized, and distances are squared Euclidean, i.e. 2 - 2 * cosine similarity.
"""

import math
from dataclasses import dataclass

import numpy as np

_SPLIT_STEPS = 4
_REFINE_STEPS = 8
_NEAR_LINKS = 24
_FAR_LINKS = 3
_BEAM_WIDTH = 16
_BLOCK_ROWS = 1024
# Keeps distance ratios finite when a vector equals its centroid.
_MIN_DISTANCE = 1e-6


@dataclass(frozen=True)
class CentroidGraph:
    """Centroids, each with ``links`` to its nearest neighbours and a few random centroids."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, count: int) -> "CentroidGraph":
        """Group distinct unit vectors into ``count`` balanced clusters and link the centroids."""
        centroids = _refine_centroids(sample, np.stack(_bisect(sample, count)))
        near_links, _ = _nearest_centroids(centroids, centroids, _NEAR_LINKS + 1)
        far_links = np.random.default_rng(0).integers(count, size=(count, _FAR_LINKS))
        # Ring links keep the graph strongly connected.
        ring_links = (np.arange(count) + 1) % count
        return cls(centroids, np.column_stack([near_links, far_links, ring_links]))

    def lists_of(self, vectors: np.ndarray, ratio: float, replicas: int) -> np.ndarray:
        """Assign each vector to up to ``replicas`` posting lists, nearest first, padded with -1.

        A vector near a cluster boundary is replicated to lists whose centroids are within ``ratio``
        times the nearest distance. A centroid is skipped if it is closer to an already assigned
        centroid than to the vector, because queries tend to probe both lists together.
        """
        list_ids, distances = _nearest_centroids(vectors, self.centroids, replicas)
        assigned = distances <= ratio * distances[:, :1]
        for rank in range(1, list_ids.shape[1]):
            for prev_rank in range(rank):
                pair = (
                    self.centroids[list_ids[:, prev_rank]],
                    self.centroids[list_ids[:, rank]],
                )
                pair_distance = _distance(np.einsum("ij,ij->i", *pair))
                assigned[:, rank] &= ~assigned[:, prev_rank] | (
                    pair_distance >= distances[:, rank]
                )
        return np.where(assigned, list_ids, -1)

    def search(self, query: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search and return the visited centroid ids and distances, nearest first.

        The search expands every centroid in the beam or within ``ratio`` times the best distance
        so far, so there is no fixed limit on how many posting lists a query can probe.
        """
        count = len(self.centroids)
        visited = np.zeros(count, bool)
        expanded = np.zeros(count, bool)
        ids, distances = np.arange(0), np.zeros(0)
        new_ids = np.arange(0, count, math.isqrt(count))
        while len(new_ids):
            visited[new_ids] = True
            ids = np.concatenate([ids, new_ids])
            distances = np.concatenate(
                [distances, _distance(self.centroids[new_ids] @ query)]
            )
            order = np.argsort(distances, kind="stable")
            ids, distances = ids[order], distances[order]
            beam = ids[
                : max(_BEAM_WIDTH, np.count_nonzero(distances <= ratio * distances[0]))
            ]
            frontier = beam[~expanded[beam]]
            expanded[frontier] = True
            neighbours = self.links[frontier].ravel()
            new_ids = np.unique(neighbours[~visited[neighbours]])
        return ids, distances


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length as float32. Zero vectors stay zero."""
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _distance(cosines: np.ndarray) -> np.ndarray:
    return np.maximum(2 - 2 * cosines, _MIN_DISTANCE)


def _nearest_centroids(
    vectors: np.ndarray,
    centroids: np.ndarray,
    count: int,
    penalty: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    count = min(count, len(centroids))
    indices, distances = [], []
    for start in range(0, len(vectors), _BLOCK_ROWS):
        block = _distance(vectors[start : start + _BLOCK_ROWS] @ centroids.T) + penalty
        rows = np.arange(len(block))[:, None]
        nearest = np.argpartition(block, count - 1, axis=1)[:, :count]
        indices.append(nearest[rows, np.argsort(block[rows, nearest], axis=1)])
        distances.append(block[rows, indices[-1]])
    return np.concatenate(indices), np.concatenate(distances)


def _bisect(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Run bisecting k-means, sizing each side of a split in proportion to its cluster count."""
    if count == 1:
        return [l2_normalize(points.sum(axis=0))]
    split_index = len(points) * (count // 2) // count
    direction = points[-1] - points[0]
    for _ in range(_SPLIT_STEPS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect(left, count // 2) + _bisect(right, count - count // 2)


def _refine_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Refine centroids with k-means over all points, penalizing oversized clusters."""
    penalty = np.zeros(len(centroids), np.float32)
    for _ in range(_REFINE_STEPS):
        labels, distances = _nearest_centroids(points, centroids, 1, penalty)
        sizes = np.bincount(labels[:, 0], minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels[:, 0], points)
        centroids = np.where(sizes[:, None] > 0, l2_normalize(sums), centroids)
        penalty += (
            0.25
            * (distances - penalty[labels]).std()
            * np.minimum(sizes / sizes.mean() - 1, 1)
        )
    return centroids
