"""Split texts into passages and extract a fixed-length feature vector for each."""

import string

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.words import Words, extend_hashes

PASSAGE_WORDS = 64

# ASCII character classes. Two extra classes cover the remaining ASCII and all non-ASCII bytes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    ".,;:'\"-()",
    "!?",
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 2
_BYTE_BINS = 128
_WORD_BINS = 128
_LENGTH_BINS = 16
FEATURE_COUNT = _CHAR_CLASS_COUNT**2 + _BYTE_BINS + _WORD_BINS + _LENGTH_BINS + 4


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and the row offsets of each binary text.

    Each text is split evenly into passages of up to ``PASSAGE_WORDS`` words; a text with no words
    yields one all-zero row. Features are normalised histograms (character class bigrams, bytes,
    word hashes, word lengths), repetition rates (consecutive words, words within the passage,
    trigrams within the text) and, last, the relative passage size. All are square-root scaled.
    """
    words = Words.of(texts)
    text_ids = words.text_numbers
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(passage_counts)
    positions = np.arange(len(words)) - words.first[text_ids]
    word_passage_ids = (
        offsets[text_ids]
        + positions * passage_counts[text_ids] // words.counts[text_ids]
    )
    lengths = np.diff(words.offsets)
    byte_passage_ids = np.repeat(word_passage_ids, lengths)

    def compute_frequencies(
        passage_ids: np.ndarray, values: np.ndarray, bins: int
    ) -> np.ndarray:
        counts = np.bincount(passage_ids * bins + values, minlength=offsets[-1] * bins)
        counts = counts.reshape(-1, bins).astype(np.float32)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    char_classes = _build_char_class_table()[words.data]
    hashes = words.hashes()
    lag1_hashes, lag2_hashes = (
        np.where(positions >= n, np.roll(hashes, n), 0) for n in (1, 2)
    )
    trigram_hashes = extend_hashes(
        extend_hashes(
            extend_hashes(text_ids.view(np.uint64), lag2_hashes), lag1_hashes
        ),
        hashes,
    )
    repeat_masks = (
        hashes == lag1_hashes,
        _duplicate_mask(extend_hashes(word_passage_ids.view(np.uint64), hashes)),
        _duplicate_mask(trigram_hashes),
    )
    relative_sizes = (
        np.bincount(word_passage_ids, minlength=offsets[-1]).astype(np.float32)
        / PASSAGE_WORDS
    )
    features = [
        compute_frequencies(
            byte_passage_ids,
            np.roll(char_classes, 1) * _CHAR_CLASS_COUNT + char_classes,
            _CHAR_CLASS_COUNT**2,
        ),
        compute_frequencies(
            byte_passage_ids, np.minimum(words.data, _BYTE_BINS - 1), _BYTE_BINS
        ),
        compute_frequencies(
            word_passage_ids, (hashes % _WORD_BINS).view(np.int64), _WORD_BINS
        ),
        compute_frequencies(
            word_passage_ids, np.minimum(lengths - 2, _LENGTH_BINS - 1), _LENGTH_BINS
        ),
        *(
            compute_frequencies(word_passage_ids, mask, 2)[:, 1]
            for mask in repeat_masks
        ),
        relative_sizes,
    ]
    return np.sqrt(np.column_stack(features)), offsets


def _build_char_class_table() -> np.ndarray:
    table = np.full(256, len(_CHAR_CLASSES), np.uint8)
    table[128:] = len(_CHAR_CLASSES) + 1
    for class_id, characters in enumerate(_CHAR_CLASSES):
        table[list(characters.encode())] = class_id
    return table


def _duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Flag values seen earlier. Relies on Arrow assigning dictionary codes in first-seen order."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
