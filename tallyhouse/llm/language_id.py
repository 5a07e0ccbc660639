"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984).

Each language has a byte-level context tree. A byte is encoded in the longest context in which it
was observed, and each backoff to a shorter context costs an escape. Escapes use method C with full
exclusion (Moffat, 1990). Counts are not updated during scoring, so a text's code length is a sum
over its byte n-grams. The predicted language is the one with the shortest code length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    CHUNK_BYTES,
    iter_chunks,
    flatten_binary,
    run_starts,
    segment_sums,
    unique_column_name,
    struct_array,
    make_text_udf,
    utf8,
    with_fields,
)
from tallyhouse.llm.sampling import bounded_sample

UNDETERMINED = "und"
TRAINING_BYTES = 16 * 1024**2
MAX_GRAMS = 4_000_000
_BYTE_VALUES = 256
# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
_START_PADDING_BYTE = 0xFF


@dataclass(frozen=True)
class ContextLevel:
    """Statistics for one context length. An n-gram packs a context and its next byte in an integer.

    ``totals`` and ``kinds`` are the total and distinct counts of the bytes following each context.
    ``excluded`` is the total count of those same bytes in the next lower-order context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """The PPM model for one language, with levels from order 0 to the maximum order."""

    levels: tuple[ContextLevel, ...]

    @classmethod
    def from_counts(
        cls, max_order_grams: np.ndarray, counts: np.ndarray, order: int
    ) -> "ContextTree":
        """Build all levels from the highest-order n-gram counts."""
        levels: list[ContextLevel] = []
        for length in range(order + 1):
            grams, inverse = np.unique(
                _last_bytes(max_order_grams, length + 1), return_inverse=True
            )
            gram_counts = np.bincount(inverse, counts)
            starts = run_starts(grams >> 8)
            backoff_counts = np.zeros(len(grams))
            if levels:
                backoff_counts = levels[-1].counts[
                    _find(levels[-1].grams, _last_bytes(grams, length))[0]
                ]
            levels.append(
                ContextLevel(
                    grams,
                    gram_counts,
                    contexts=grams[starts] >> 8,
                    totals=np.add.reduceat(gram_counts, starts),
                    kinds=np.diff(starts, append=len(grams)),
                    excluded=np.add.reduceat(backoff_counts, starts),
                )
            )
        return cls(tuple(levels))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(grams))
        excluded = np.zeros(len(grams))
        is_pending = np.ones(len(grams), bool)
        for length, level in reversed(list(enumerate(self.levels))):
            rows = np.flatnonzero(is_pending)
            suffixes = _last_bytes(grams[rows], length + 1)
            node, has_context = _find(level.contexts, suffixes >> 8)
            rows = rows[has_context]
            suffixes = suffixes[has_context]
            node = node[has_context]
            edge, has_gram = _find(level.grams, suffixes)
            mass = level.totals[node] - excluded[rows] + level.kinds[node]
            bits[rows] += np.log2(
                mass / np.where(has_gram, level.counts[edge], level.kinds[node])
            )
            excluded[rows] = level.excluded[node]
            is_pending[rows[has_gram]] = False
        bits[is_pending] += np.log2(max(1, _BYTE_VALUES - len(self.levels[0].grams)))
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    def code_lengths(
        self, texts: pa.Array, step_bytes: int = 2 * CHUNK_BYTES
    ) -> np.ndarray:
        """Return the code length in bits of each binary text (rows) for each language (columns).

        Processes ``step_bytes`` at a time, which bounds memory use without affecting the result.
        """
        data, offsets = flatten_binary(texts)
        lengths = np.zeros((len(texts), len(self.trees)))
        for start in range(0, len(data), step_bytes):
            ctx_start = max(0, start - self.order)
            end = start + step_bytes
            grams = byte_grams(
                data[ctx_start:end],
                offsets.clip(ctx_start, end) - ctx_start,
                self.order,
            )
            lengths += self._gram_bits(
                grams[start - ctx_start :], offsets.clip(start, end) - start
            )
        return lengths

    def _gram_bits(self, grams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        encoded = pa.array(grams).dictionary_encode()
        unique_grams = encoded.dictionary.to_numpy()
        inverse = encoded.indices.to_numpy().astype(np.intp)
        # Sorted lookups access the trees' arrays sequentially, which is much faster.
        sort_order = np.argsort(unique_grams)
        lengths = np.empty((len(offsets) - 1, len(self.trees)))
        bits = np.empty(len(unique_grams))
        for column, tree in enumerate(self.trees.values()):
            bits[sort_order] = tree.code_lengths(unique_grams[sort_order])
            lengths[:, column] = segment_sums(bits[inverse], offsets)
        return lengths

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred``, ``score`` and ``bits_per_byte`` for each binary text."""
        sizes = pc.binary_length(texts).to_numpy()
        undetermined = (sizes == 0) | (not self.trees)
        lengths = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        min_bits = lengths.min(axis=1)
        labels = pa.array([*self.trees, UNDETERMINED])
        return struct_array(
            lang_pred=labels.take(
                np.where(undetermined, len(self.trees), lengths.argmin(axis=1))
            ),
            score=np.where(
                undetermined, 0, 1 / np.exp2(min_bits[:, None] - lengths).sum(axis=1)
            ),
            bits_per_byte=pa.array(min_bits / np.maximum(sizes, 1), mask=undetermined),
        )


def byte_grams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Pack each byte and the ``order`` bytes preceding it into a big-endian integer."""
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    windows = np.ndarray(len(data), ">i8", padded, strides=(1,))
    grams = _last_bytes(windows.astype(np.int64), order + 1)
    for position in range(order):
        padding = int.from_bytes(
            bytes([_START_PADDING_BYTE]) * (order - position), "big"
        )
        grams[offsets[:-1][np.diff(offsets) > position] + position] |= padding << 8 * (
            position + 1
        )
    return grams


def _last_bytes(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & (_BYTE_VALUES**count - 1)


def _find(
    sorted_keys: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, targets), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == targets


def fit_language_identifier(
    labelled_df: DataFrame,
    order: int = 4,
    training_bytes: int = TRAINING_BYTES,
    max_grams: int = MAX_GRAMS,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageIdentifier:
    """Fit contexts of up to ``order`` bytes on labelled rows whose text contains a letter.

    Each language is trained on a deduplicated sample of whole texts, capped at ``training_bytes``.
    The model is sent to every task, so it keeps only the ``max_grams`` most frequent n-grams across
    all languages. Pruned n-grams are encoded with escapes, like unseen ones.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must lie between 0 and 6")
    training_df = labelled_df.filter(
        F.isnotnull(label_column) & _has_letter(text_column)
    ).select(
        F.col(label_column).cast("string").alias("lang"),
        utf8(text_column).alias("text"),
    )
    counts = (
        bounded_sample(training_df, training_bytes, stratum=F.col("lang"))
        .distinct()
        .mapInArrow(
            partial(_count_grams, order=order), "lang string, gram bigint, count bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "lang", "gram")
        .limit(max_grams)
        .toArrow()
    )
    trees = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        language_counts = counts.filter(pc.equal(counts["lang"], language))
        trees[language] = ContextTree.from_counts(
            language_counts["gram"].to_numpy(),
            language_counts["count"].to_numpy(),
            order,
        )
    return LanguageIdentifier(order, trees)


def _count_grams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        for language in chunk["lang"].unique():
            texts = chunk["text"].filter(pc.equal(chunk["lang"], language))
            grams, counts = np.unique(
                byte_grams(*flatten_binary(texts), order), return_counts=True
            )
            labels = pa.repeat(language, len(grams))
            yield pa.record_batch({"lang": labels, "gram": grams, "count": counts})


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``bits_per_byte`` columns, keeping all rows.

    The full text is scored. ``score`` is the predicted language's posterior probability under a
    uniform prior, and ties are broken by language name. Null texts and texts without letters get
    ``und``, score 0 and null ``bits_per_byte``, as do all texts if the model has no languages.
    """
    return with_fields(docs, _predict_language(model, text_column))


def filter_known_languages(
    docs: DataFrame,
    model: LanguageIdentifier,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows whose text is in one of the model's languages, leaving columns unchanged.

    A row is dropped if its text has no letters, no language reaches ``min_score``, or the best
    language exceeds ``max_bits_per_byte`` (the default corresponds to no compression).
    If the model has no languages, only the letter check applies.
    """
    if not model.trees:
        return docs.filter(_has_letter(text_column))
    temp_column = unique_column_name(docs, "language")
    prediction = F.col(temp_column)
    is_known = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] <= max_bits_per_byte
    )
    return (
        docs.withColumn(temp_column, _predict_language(model, text_column))
        .filter(is_known)
        .drop(temp_column)
    )


def _predict_language(model: LanguageIdentifier, text_column: str) -> Column:
    identify_udf = make_text_udf(
        model.identify, "lang_pred string, score double, bits_per_byte double"
    )
    return identify_udf(utf8(F.when(_has_letter(text_column), F.col(text_column))))


def _has_letter(text_column: str) -> Column:
    return F.col(text_column).cast("string").rlike(r"\p{L}")
