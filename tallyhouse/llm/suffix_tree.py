"""Build subtrees of a sparse word-level suffix tree, one level at a time, in NumPy."""

import numpy as np

from tallyhouse.llm.batches import run_starts

NO_NODE = -1


def internal_nodes(
    symbols: np.ndarray,
    leaves: np.ndarray,
    doc_ids: np.ndarray,
    depth: int,
    step: int = 1,
) -> np.ndarray:
    """Build the tree of the suffixes starting at ``leaves``, reading in direction ``step``.

    Entry ``[d, i]`` of the result is the node at depth ``d`` on the path to leaf ``i``. A branch is
    pruned once all its leaves belong to one document, since it cannot contain cross-document
    duplicates. The entries for those leaves are ``NO_NODE`` from that depth on.
    """
    nodes = np.full((depth + 1, len(leaves)), NO_NODE, np.int32)
    nodes[0] = 0
    active = np.arange(len(leaves))
    for level in range(depth):
        labels = symbols.take(leaves[active] + step * level, mode="clip")
        edges = (nodes[level, active].astype(np.int64) << 32) | labels
        active, node_ids, starts = _group_by_key(active, edges)
        active_doc_ids = doc_ids[active]
        is_shared = (
            np.minimum.reduceat(active_doc_ids, starts)
            != np.maximum.reduceat(active_doc_ids, starts)
        )[node_ids]
        active = active[is_shared]
        nodes[level + 1, active] = node_ids[is_shared]
    return nodes


def repeated_windows(
    symbols: np.ndarray,
    starts: np.ndarray,
    anchors: np.ndarray,
    doc_ids: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return the sorted indices of windows that also occur in a document with a smaller id.

    A window with anchor offset ``k`` needs a node at depth ``width - k`` on the path of its
    anchor's suffix, and that match must extend ``k`` words to the left. A second tree, built over
    the words preceding the candidate leaves, identifies which of them share that extension.
    """
    if not len(starts):
        return np.arange(0)
    max_anchor = int(anchors.max())
    anchor_runs = run_starts(starts + anchors)
    leaf_ids = np.repeat(
        np.arange(len(anchor_runs)), np.diff(anchor_runs, append=len(starts))
    )
    leaves = (starts + anchors)[anchor_runs]
    leaf_doc_ids = doc_ids[anchor_runs]

    forward = internal_nodes(symbols, leaves, leaf_doc_ids, width)
    candidates = np.flatnonzero(forward[width - max_anchor] != NO_NODE)
    backward = np.full((max_anchor + 1, len(leaves)), NO_NODE, np.int32)
    backward[:, candidates] = internal_nodes(
        symbols, leaves[candidates] - 1, leaf_doc_ids[candidates], max_anchor, step=-1
    )

    right = forward[width - anchors, leaf_ids]
    left = backward[anchors, leaf_ids]
    matches = np.flatnonzero((right != NO_NODE) & (left != NO_NODE))
    match_keys = (right[matches].astype(np.int64) * len(leaves) + left[matches]) * width
    matches, group_ids, group_starts = _group_by_key(
        matches, match_keys + anchors[matches]
    )
    min_doc_ids = np.minimum.reduceat(doc_ids[matches], group_starts)[group_ids]
    return np.sort(matches[min_doc_ids < doc_ids[matches]])


def _group_by_key(
    items: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the items sorted by key, each item's group id and each group's start offset."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    group_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(keys)))
    return items[order], group_ids, starts
