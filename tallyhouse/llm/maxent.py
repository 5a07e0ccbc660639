"""A hashed maximum-entropy model with a class-factored softmax (Goodman, 2001; Mikolov, 2011).

A token is predicted hierarchically (class, subclass, leaf), with one small softmax per level. A
leaf is either a frequent word or all other words with a given suffix, which split its probability
in proportion to their smoothed counts. Each softmax uses the unigram probabilities as a prior.
Each n-gram or skip-gram feature of the history adds one weight row, indexed by hashing the feature
with the softmax's node.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import flatten_binary
from tallyhouse.llm.token_counts import (
    SMOOTHING,
    HeadVocabulary,
    Tokens,
    lookup_token_indices,
)
from tallyhouse.llm.words import extend_hashes

_BRANCH_BITS = 4
BRANCHES = 2**_BRANCH_BITS
# Lookback distances of each feature's context words: a bigram, a trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))
_BATCH_TOKENS = 2048
_MIN_STEPS_PER_CHUNK = 64
_PRIOR_VISITS = 16
_LOGIT_LIMIT = 30
_SUFFIX_COUNT = 256 * 256
_NODE_STRIDE = 40_503


@dataclass(frozen=True)
class ClassTree:
    """The token-to-leaf mapping and the unigram priors at each internal node.

    Nodes are numbered in level order, so the children of ``n`` start at ``n * BRANCHES + 1``.
    ``mass`` is the total smoothed count of all tokens, including one unknown token per suffix leaf.
    """

    depth: int
    words: pa.Array
    word_leaves: np.ndarray
    ending_leaves: np.ndarray
    priors: np.ndarray
    mass: float

    @classmethod
    def build(
        cls, head: HeadVocabulary, suffixes: pa.Array, masses: np.ndarray, depth: int
    ) -> "ClassTree":
        """Build the tree from the top words in ``head`` and the smoothed token counts per suffix.

        Leaves are sorted by reversed spelling, so words of the same language and inflection are
        grouped into one class and share its weights.
        """
        num_leaves = BRANCHES**depth
        words = pa.array(head.tokens[: num_leaves * 3 // 4].to_pylist(), pa.binary())
        word_mass = head.counts[: len(words)] + SMOOTHING
        tail_mass = np.bincount(_token_suffixes(suffixes), masses, _SUFFIX_COUNT)
        tail_mass = np.maximum(
            tail_mass - np.bincount(_token_suffixes(words), word_mass, _SUFFIX_COUNT), 0
        )
        top_suffixes = np.argsort(-tail_mass.round(1), kind="stable")[
            : num_leaves // 4 - 1
        ]
        top_suffixes = top_suffixes[tail_mass[top_suffixes] >= 1]
        suffix_mass = (
            np.append(tail_mass[top_suffixes], np.delete(tail_mass, top_suffixes).sum())
            + SMOOTHING
        )

        sort_keys = [word[::-1] for word in words.to_pylist()]
        sort_keys += [
            suffix.to_bytes(2, "little") for suffix in top_suffixes.tolist()
        ] + [b""]
        order = sorted(range(len(sort_keys)), key=sort_keys.__getitem__)
        leaf_ids = np.argsort(order) * num_leaves // len(order)
        suffix_leaves = np.full(_SUFFIX_COUNT, leaf_ids[-1], np.int32)
        suffix_leaves[top_suffixes] = leaf_ids[len(words) : -1]

        mass = np.bincount(leaf_ids, np.append(word_mass, suffix_mass), num_leaves)
        priors = []
        for _ in range(depth):
            child_mass = mass.reshape(-1, BRANCHES)
            mass = child_mass.sum(axis=1)
            priors.insert(0, child_mass / np.where(mass > 0, mass, 1)[:, None])
        priors = np.concatenate(priors).astype(np.float32)
        return cls(
            depth, words, leaf_ids[: len(words)], suffix_leaves, priors, float(mass[0])
        )

    def leaves_of(self, tokens: pa.Array) -> np.ndarray:
        """Return the leaf id of each token."""
        leaves = self.ending_leaves[_token_suffixes(tokens)]
        word_indices = lookup_token_indices(tokens, self.words)
        leaves[word_indices >= 0] = self.word_leaves[word_indices[word_indices >= 0]]
        return leaves

    def descend(self, leaves: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the nodes and branches along each root-to-leaf path, one level at a time."""
        nodes = np.zeros_like(leaves)
        for levels_below in reversed(range(self.depth)):
            branches = (leaves >> levels_below * _BRANCH_BITS) & (BRANCHES - 1)
            yield nodes, branches
            nodes = nodes * BRANCHES + branches + 1


def _token_suffixes(tokens: pa.Array) -> np.ndarray:
    data, offsets = flatten_binary(tokens)
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    lengths = np.diff(offsets)
    last_byte = padded[offsets[1:] + 1] * (lengths > 0)
    prev_byte = padded[offsets[1:]] * (lengths > 1)
    return prev_byte.astype(np.intp) << 8 | last_byte


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model with hashed ``weights`` and per-row update counts (``visits``)."""

    classes: ClassTree
    weights: np.ndarray
    visits: np.ndarray

    @classmethod
    def untrained(cls, classes: ClassTree, hash_bits: int) -> "MaxEnt":
        """Create a model with all-zero weights, equivalent to the unigram model."""
        num_rows = 2**hash_bits
        return cls(
            classes,
            np.zeros((num_rows, BRANCHES), np.float32),
            np.zeros(num_rows, np.float32),
        )

    def log_gains(self, tokens: Tokens) -> np.ndarray:
        """Return the log10 ratio of each token's conditional to unigram probability."""
        leaves, features = self._examples(tokens)
        gains = np.zeros(len(leaves), np.float32)
        for nodes, branches in self.classes.descend(leaves):
            for start in range(0, len(leaves), _BATCH_TOKENS):
                batch = slice(start, start + _BATCH_TOKENS)
                logits = self._logits(self._rows(features[:, batch], nodes[batch]))
                gains[batch] += logits.take(_flat_logit_indices(branches[batch]))
                gains[batch] -= np.log(self._odds(logits, nodes[batch])[1])
        return gains / math.log(10)

    def learn(self, tokens: Tokens, rate: float) -> None:
        """Run one pass of stochastic gradient ascent, updating the model in place.

        A row's step size decays with the square root of its update count, so rare features learn
        quickly while frequent ones stay stable.
        """
        leaves, features = self._examples(tokens)
        permutation = np.random.default_rng(len(leaves)).permutation(len(leaves))
        leaves = leaves[permutation]
        features = features.take(permutation, axis=1)
        batch_size = min(_BATCH_TOKENS, math.ceil(len(leaves) / _MIN_STEPS_PER_CHUNK))
        # The levels' softmaxes are independent; training one at a time keeps its rows in cache.
        for nodes, branches in self.classes.descend(leaves):
            for hashes in features:
                self.visits[:] += np.bincount(
                    self._rows(hashes, nodes), minlength=len(self.visits)
                )
            step_sizes = rate / np.sqrt(self.visits + _PRIOR_VISITS)
            for start in range(0, len(leaves), batch_size):
                batch = slice(start, start + batch_size)
                rows = self._rows(features[:, batch], nodes[batch])
                gradients, totals = self._odds(self._logits(rows), nodes[batch])
                gradients.ravel()[_flat_logit_indices(branches[batch])] -= totals
                self._add(rows, gradients, step_sizes.take(rows) / -totals)

    def _examples(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's leaf id and hashed context features, with one row per feature."""
        leaves = self.classes.leaves_of(tokens.distinct)[tokens.codes]
        # Use the id after the last leaf as start-of-text padding.
        padding_id = BRANCHES**self.classes.depth
        lagged_leaves = [leaves]
        for _ in range(max(map(max, FEATURES))):
            lagged_leaves.append(np.roll(lagged_leaves[-1], 1))
            lagged_leaves[-1][tokens.offsets[:-1]] = padding_id

        symbols = np.arange(padding_id + 1, dtype=np.uint64)
        features = np.zeros((len(FEATURES), len(leaves)), np.int32)
        for feature_id, distances in enumerate(FEATURES):
            for distance in distances:
                hashes = extend_hashes(
                    extend_hashes(symbols, feature_id), distance
                ).astype(np.int32)
                features[feature_id] ^= hashes.take(lagged_leaves[distance])
        return leaves, features

    def _rows(self, features: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return ((features + nodes * _NODE_STRIDE) & (len(self.weights) - 1)).astype(
            np.intp
        )

    def _logits(self, rows: np.ndarray) -> np.ndarray:
        """Compute clipped logits by summing the weight rows of each token's features."""
        logits = self.weights.take(rows[0], axis=0)
        for feature_rows in rows[1:]:
            logits += self.weights.take(feature_rows, axis=0)
        return logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits)

    def _odds(
        self, logits: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert logits to unnormalised probabilities in place; return them and their row sums."""
        probs = np.exp(logits, out=logits)
        probs *= self.classes.priors.take(nodes, axis=0)
        return probs, np.einsum("ij->i", probs)

    def _add(self, rows: np.ndarray, gradients: np.ndarray, scales: np.ndarray) -> None:
        """Scatter-add each token's scaled gradient to the weight rows of its features."""
        # Adding two weights at a time, as one complex number, halves the scattered writes.
        weights = self.weights.view(np.complex64)
        rows = rows.ravel()
        scales = scales.astype(np.complex64)
        for column, gradient in enumerate(gradients.view(np.complex64).T.copy()):
            np.add.at(weights[:, column], rows, (scales * gradient).ravel())


def _flat_logit_indices(branches: np.ndarray) -> np.ndarray:
    """Return the index of each token's target branch in the flattened logit matrix."""
    return np.arange(0, len(branches) * BRANCHES, BRANCHES) + branches
