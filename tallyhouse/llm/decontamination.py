"""Detect benchmark test items in a corpus using approximate string matching.

An item allowed ``k`` word edits is split into ``k + 1`` pieces. By the pigeonhole principle, every
occurrence contains at least one unchanged piece. Exact piece hits give the candidate positions,
and Myers' bit-parallel algorithm (1999) computes the edit distance at each. The items are sent to
every task, so the corpus is never shuffled.
"""

import re
import string
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    unique_column_name,
    make_text_udf,
    utf8,
)
from tallyhouse.llm.words import Words, extend_hashes
from tallyhouse.operators.ordering import add_running_totals
from tallyhouse.workspace import checkpoint, checkpoint_and_measure

ERROR_RATE = 0.25
MIN_WORDS = 6
BENCHMARK_BYTES = 32 * 1024**2

_MATCHES = "array<struct<item_id: bigint, distance: bigint>>"
# Longer pieces are keyed on a prefix of this many words, which can add hits but never lose any.
_KEY_WORDS = 8
# With up to this many pieces per key, verifying directly is faster than prefiltering.
_FEW_PIECES = 2
_ASCII_SEPARATORS = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# Matches non-ASCII non-word characters, or captures kana and CJK ideographs.
_OTHER_SEPARATORS = re.compile(r"[^\x00-\x7f\w]|([぀-ヿ㐀-鿿])")


def normalize_words(texts: pa.Array) -> Words:
    """Tokenize binary texts after NFKC normalization, case folding and punctuation removal.

    Kana and CJK ideographs are written without spaces, so each character counts as a word.
    """

    def normalize(text: bytes) -> bytes:
        if not text.isascii():
            normalized = unicodedata.normalize(
                "NFKC", text.decode(errors="replace")
            ).casefold()
            text = _OTHER_SEPARATORS.sub(r" \1 ", normalized).encode()
        return text.translate(_ASCII_SEPARATORS)

    return Words.of(
        pa.array(map(normalize, texts.to_pylist()), pa.large_binary()), lower=True
    )


def myers_distance(pattern: Sequence, text: Sequence) -> int:
    """Return the minimum edit distance from a non-empty ``pattern`` to any substring of ``text``.

    Each column of the edit matrix is stored as two bit vectors marking its positive and negative
    vertical deltas (``vp`` and ``vn``). ``hp`` and ``hn`` mark the horizontal deltas.
    """
    symbol_masks = defaultdict(int)
    for bit, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << bit
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vp, vn = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(diag_zero | vp), vp & diag_zero
        distance += bool(hp & last_bit) - bool(hn & last_bit)
        vp = (hn << 1 | ~(diag_zero | hp << 1)) & full_mask
        vn = (hp << 1) & diag_zero & full_mask
        min_distance = min(min_distance, distance)
    return min_distance


@dataclass(frozen=True)
class PieceIndex:
    """An index of benchmark items as word hashes, with their pieces sorted by lookup key.

    Item ``i`` is ``symbols[first[i]:first[i + 1]]`` and allows up to ``budgets[i]`` edits. Piece
    ``p`` starts ``piece_offsets[p]`` words into item ``piece_items[p]``. ``sieve`` is a single-hash
    Bloom filter over the piece keys, indexed by their low bits.
    """

    item_ids: pa.Array
    symbols: np.ndarray
    first: np.ndarray
    budgets: np.ndarray
    min_words: int
    piece_keys: np.ndarray
    piece_items: np.ndarray
    piece_offsets: np.ndarray
    key_lengths: frozenset[int]
    sieve: np.ndarray

    @classmethod
    def build(cls, items: pa.Table, error_rate: float, min_words: int) -> "PieceIndex":
        """Index a table of ``item_id`` and binary ``text``."""
        words = normalize_words(items["text"].combine_chunks())
        symbols, sizes = words.hashes(), words.counts
        max_edits = np.where(sizes >= min_words, sizes * error_rate, 0).astype(np.int64)
        num_pieces = np.where(sizes > 0, max_edits + 1, 0)
        item = np.repeat(np.arange(len(sizes)), num_pieces)
        piece = concat_ranges(0, num_pieces)
        starts, ends = (
            (piece + step) * sizes[item] // num_pieces[item] for step in (0, 1)
        )
        lengths = np.minimum(ends - starts, _KEY_WORDS)

        key_lengths = frozenset(np.unique(lengths).tolist())
        keys = np.zeros(len(item), np.uint64)
        for length, ngram_keys in _phrase_keys(symbols, key_lengths):
            keys[lengths == length] = ngram_keys[
                (words.first[item] + starts)[lengths == length]
            ]
        bloom_filter = np.zeros(2 ** (8 * len(keys) + 2**16).bit_length(), bool)
        bloom_filter[keys % len(bloom_filter)] = True
        order = np.argsort(keys)
        item_fields = (
            items["item_id"].combine_chunks(),
            symbols,
            words.first,
            max_edits,
            min_words,
        )
        return cls(
            *item_fields,
            keys[order],
            item[order],
            starts[order],
            key_lengths,
            bloom_filter,
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return the matching items and their minimum edit distances for each binary text."""
        words = normalize_words(texts)
        symbols = words.hashes()
        matches_by_row = [[] for _ in range(len(texts))]
        for row, hits in self._hits(words, symbols).items():
            text = symbols[words.first[row] : words.first[row + 1]]
            for item, starts in self._alignments(text, hits).items():
                distance = self._verify(item, text, starts)
                if distance <= self.budgets[item]:
                    matches_by_row[row].append((self.item_ids[item].as_py(), distance))
        match_type = pa.struct({"item_id": pa.int64(), "distance": pa.int64()})
        return pa.array(matches_by_row, pa.list_(match_type))

    def _hits(
        self, words: Words, symbols: np.ndarray
    ) -> dict[int, list[tuple[int, slice]]]:
        """Return (word position, slice of matching pieces) pairs, grouped by text."""
        hits = defaultdict(list)
        for _, ngram_keys in _phrase_keys(symbols, self.key_lengths):
            indices = np.flatnonzero(
                self.sieve[ngram_keys.view(np.int64) & (len(self.sieve) - 1)]
            )
            low = np.searchsorted(self.piece_keys, ngram_keys[indices])
            high = np.searchsorted(self.piece_keys, ngram_keys[indices], side="right")
            rows = np.searchsorted(words.first, indices, side="right") - 1
            candidates = np.column_stack([rows, indices - words.first[rows], low, high])
            for row, position, start, end in candidates[high > low].tolist():
                hits[row].append((position, slice(start, end)))
        return hits

    def _alignments(
        self, text: np.ndarray, hits: list[tuple[int, slice]]
    ) -> dict[int, set[int]]:
        """Return each item's candidate start positions, assuming no edits before the hit."""
        starts = defaultdict(set)
        for position, pieces in hits:
            if pieces.stop - pieces.start > _FEW_PIECES:
                pieces = self._screen(pieces, text, position)
            items = self.piece_items[pieces].tolist()
            offsets = self.piece_offsets[pieces].tolist()
            for item, offset in zip(items, offsets):
                starts[item].add(position - offset)
        return starts

    def _screen(self, pieces: slice, text: np.ndarray, position: int) -> np.ndarray:
        """Prefilter pieces, keeping those whose item has enough of its words near the hit.

        Thousands of templated items can share one piece. Each item word missing from the window
        around the hit costs an edit. This lower bound prunes most items without false negatives.
        """
        items = self.piece_items[pieces]
        sizes = self.first[items + 1] - self.first[items]
        max_edits = self.budgets[items]
        radius = int((sizes + max_edits).max())
        is_missing = np.ones(2**16, bool)
        is_missing[
            text[max(0, position - radius) : position + radius].astype(np.uint16)
        ] = False
        item_symbols = self.symbols[concat_ranges(self.first[items], sizes)].astype(
            np.uint16
        )
        min_edits = segment_sums(is_missing[item_symbols], lengths_to_offsets(sizes))
        return pieces.start + np.flatnonzero(min_edits <= max_edits)

    def _verify(self, item: int, text: np.ndarray, starts: set[int]) -> int:
        """Return the item's minimum edit distance near ``starts``, scanning no word twice."""
        pattern = self.symbols[self.first[item] : self.first[item + 1]].tolist()
        if len(pattern) < self.min_words and len(text) > len(pattern):
            return len(pattern)
        max_edits, windows = int(self.budgets[item]), []
        for position in sorted(starts):
            start, end = (
                max(0, position - max_edits),
                position + len(pattern) + max_edits,
            )
            if windows and start <= windows[-1][1]:
                start = windows.pop()[0]
            windows.append((start, end))
        return min(
            myers_distance(pattern, text[start:end].tolist()) for start, end in windows
        )


def _phrase_keys(
    symbols: np.ndarray, lengths: frozenset[int]
) -> Iterator[tuple[int, np.ndarray]]:
    ngram_keys = symbols
    for length in range(1, max(lengths, default=0) + 1):
        if length > 1:
            ngram_keys = extend_hashes(ngram_keys[:-1], symbols[length - 1 :])
        if length in lengths:
            yield length, ngram_keys


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    benchmark_bytes: int = BENCHMARK_BYTES,
    text_column: str = "text",
    output_column: str = "matches",
) -> DataFrame:
    """Add ``output_column``, listing the ``item_id`` and ``distance`` of each row's matches.

    ``benchmark`` has an integer ``item_id`` and a ``text``. A document matches an item if any span
    of it is within ``error_rate`` edits per item word, ignoring case and punctuation. Items shorter
    than ``min_words`` words would match by chance, so they must match the whole text. Texts and
    items that are null or have no words never match. Items are deduplicated, a null ``item_id``
    is reported as null, and the list is sorted.

    Items are loaded in chunks of ``benchmark_bytes``, plus at most one item. Each chunk after the
    first costs another pass over a checkpoint of the documents.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("the error rate must be at least 0 and below 1")
    temp_name = unique_column_name(docs, f"{output_column.lower()}_so_far")
    result_df = docs.withColumn(temp_name, F.array().cast(_MATCHES))
    for chunk_index, items in enumerate(_benchmark_parts(benchmark, benchmark_bytes)):
        result_df = checkpoint(result_df) if chunk_index else result_df
        match_udf = make_text_udf(
            PieceIndex.build(items, error_rate, min_words).matches, _MATCHES
        )
        result_df = result_df.withColumn(
            temp_name, F.concat(temp_name, match_udf(utf8(text_column)))
        )
    return result_df.withColumn(output_column, F.sort_array(temp_name)).drop(temp_name)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """Drop rows that match a benchmark item. ``settings`` are passed to ``find_contamination``."""
    matches_column = unique_column_name(docs, "matches")
    annotated_df = find_contamination(
        docs, benchmark, output_column=matches_column, **settings
    )
    return annotated_df.filter(F.size(matches_column) == 0).drop(matches_column)


def _benchmark_parts(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    items = checkpoint_and_measure(
        benchmark.select(
            F.col("item_id").cast("bigint"), utf8("text").alias("text")
        ).distinct()
    )
    if items.facts.byte_count <= part_bytes:
        yield items.rows.toArrow()
        return
    sized_df = items.rows.withColumn("size", F.octet_length("text") + 16)
    offsets_df = add_running_totals(sized_df, [], ["item_id", "text"], ["size"])
    parts_df = checkpoint(
        offsets_df.withColumn("part", F.floor(F.col("size_before") / part_bytes))
    )
    for (part,) in sorted(parts_df.select("part").distinct().collect()):
        yield parts_df.filter(F.col("part") == part).select("item_id", "text").toArrow()
