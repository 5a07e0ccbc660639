"""Split a chunk of texts into words without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyhouse.llm.batches import binary_array, flatten_binary

SPACE = 0x20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. A word is a run of bytes other than ASCII whitespace.

    Word ``i`` is ``data[offsets[i]:offsets[i + 1]]``, including one trailing space.
    Text ``t`` contains the words from ``first[t]`` to ``first[t + 1]`` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> "Words":
        """Split binary texts into words, lowercasing ASCII letters if ``lower`` is set."""
        raw, text_offsets = flatten_with_separators(texts)
        is_whitespace = is_blank(raw)
        is_word_end = np.zeros(len(raw), bool)
        is_word_end[1:] = is_whitespace[1:] & ~is_whitespace[:-1]
        word_ends = np.flatnonzero(is_word_end)
        keep_mask = is_word_end | ~is_whitespace
        data = raw[keep_mask]
        offsets = np.concatenate([[0], np.flatnonzero(is_word_end[keep_mask]) + 1])
        data[offsets[1:] - 1] = SPACE
        if lower:
            data |= (data - np.uint8(ord("A")) < 26).view(np.uint8) << 5
        return cls(data, offsets, np.searchsorted(word_ends, text_offsets))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning their codes and the array of distinct words."""
        dict_array = binary_array(self.data, self.offsets).dictionary_encode()
        data, offsets = flatten_binary(dict_array.dictionary)
        distinct = binary_array(data[data != SPACE], offsets - np.arange(len(offsets)))
        return dict_array.indices.to_numpy(), distinct.cast(pa.binary())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        codes, distinct = self.encoded()
        distinct_hashes = map(
            xxhash.xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(distinct_hashes, np.uint64, len(distinct))[codes]


def flatten_with_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_binary``, but append a space to each text so that no word spans two texts."""
    empty = pa.scalar(b"", texts.type)
    space = pa.scalar(b" ", texts.type)
    return flatten_binary(pc.binary_join_element_wise(texts, empty, space))


def is_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == SPACE) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def extend_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each sequence hash with one more element."""
    mixed = (hashes * _MULTIPLIER + next_values) * _MULTIPLIER
    return mixed ^ (mixed >> 32)
