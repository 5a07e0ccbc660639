"""Exact corpus token counts and smoothed unigram scoring.

The vocabulary grows with the corpus, so it stays in a DataFrame. Only a bounded head of frequent
tokens is sent to the tasks. These hot keys are resolved map-side, while the counts of rare tokens
are looked up with a join.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import iter_chunks, document_key, segment_sums, utf8
from tallyhouse.llm.words import Words
from tallyhouse.workspace import checkpoint

# Words are never empty, so the empty token is a safe end-of-text marker.
END_TOKEN = b""
SMOOTHING = 0.1
HEAD_TOKENS = 2**21
_HEAD_TOKEN_BYTES = 32


@dataclass(frozen=True)
class Tokens:
    """A chunk's tokens, encoded as ``codes`` into ``distinct``; ``offsets`` delimit the texts.

    A text's tokens are its ASCII-lowercased words followed by ``END_TOKEN``.
    """

    codes: np.ndarray
    distinct: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize binary texts."""
        words = Words.of(texts, lower=True)
        codes, distinct = words.encoded()
        return cls(
            np.insert(codes.astype(np.intp), words.first[1:], len(distinct)),
            pa.concat_arrays([distinct, pa.array([END_TOKEN])]),
            words.first + np.arange(len(words.first)),
        )


def lookup_token_indices(tokens: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each token in ``vocabulary``, or -1 if it is missing."""
    return pc.index_in(tokens, value_set=vocabulary).fill_null(-1).to_numpy()


@dataclass(frozen=True)
class HeadVocabulary:
    """The most frequent tokens and their counts, in descending order of frequency."""

    tokens: pa.Array
    counts: np.ndarray

    def tally(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sum of log10 smoothed head-token counts and its rare-token count."""
        indices = lookup_token_indices(tokens.distinct, self.tokens)
        log_counts = np.zeros(len(indices))
        log_counts[indices >= 0] = np.log10(
            self.counts[indices[indices >= 0]] + SMOOTHING
        )
        rare_counts = segment_sums((indices < 0)[tokens.codes], tokens.offsets)
        return segment_sums(
            log_counts[tokens.codes], tokens.offsets
        ), rare_counts.astype(np.int64)


@dataclass(frozen=True)
class TokenCounts:
    """A checkpointed ``table`` of each binary ``token`` and its ``count``, plus corpus totals."""

    table: DataFrame
    total: int
    distinct: int
    head: HeadVocabulary

    @property
    def log_mass(self) -> float:
        """The log10 of the total smoothed count, including one unknown token."""
        return math.log10(self.total + SMOOTHING * (self.distinct + 1))

    def rare_tallies(
        self, docs: DataFrame, id_column: str, text_column: str
    ) -> DataFrame:
        """Aggregate the tokens outside the head vocabulary by ``document`` key.

        ``tokens`` counts them, ``known`` counts those found in the corpus, and ``log_counts`` sums
        the log10 of their smoothed counts. Rows with the same key are summed.
        """
        key = document_key(id_column, text_column)
        texts = docs.select(
            key["id"].alias("id"),
            key["checksum"].alias("checksum"),
            utf8(text_column).alias("text"),
        )
        rare_tokens = texts.mapInArrow(
            partial(_rare_tokens, head=self.head.tokens),
            "id bigint, checksum bigint, token binary, repeats bigint",
        )
        term_frequency = F.col("repeats")
        corpus_count = F.coalesce("count", F.lit(0))
        by_document = rare_tokens.join(self.table, "token", "left").groupBy(
            "id", "checksum"
        )
        return by_document.agg(
            F.sum(term_frequency).alias("tokens"),
            F.sum(F.when(corpus_count > 0, term_frequency).otherwise(0)).alias("known"),
            F.sum(term_frequency * F.log10(corpus_count + SMOOTHING)).alias(
                "log_counts"
            ),
        ).select(
            F.struct("id", "checksum").alias("document"),
            "tokens",
            "known",
            "log_counts",
        )


def count_tokens(
    docs: DataFrame, head_tokens: int = HEAD_TOKENS, text_column: str = "text"
) -> TokenCounts:
    """Count all tokens. ``head_tokens`` caps the head vocabulary without affecting the counts."""
    texts = docs.select(utf8(text_column).alias("text"))
    partial_counts = texts.mapInArrow(_count_chunks, "token binary, count bigint")
    table = checkpoint(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    total, distinct = table.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    # This bounds the head size: fewer than n tokens can each exceed 1/n of all occurrences.
    is_frequent = F.col("count") > total / head_tokens
    head = table.filter(
        is_frequent & (F.length("token") <= _HEAD_TOKEN_BYTES)
    ).toArrow()
    head = head.sort_by([("count", "descending"), ("token", "ascending")])
    return TokenCounts(
        table,
        total,
        distinct,
        HeadVocabulary(head["token"].combine_chunks(), head["count"].to_numpy()),
    )


def _count_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens = Tokens.of(chunk["text"])
        yield pa.record_batch(
            {"token": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _rare_tokens(
    batches: Iterable[pa.RecordBatch], head: pa.Array
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        tokens = Tokens.of(chunk["text"])
        rare_indices = np.flatnonzero(
            (lookup_token_indices(tokens.distinct, head) < 0)[tokens.codes]
        )
        rows = np.searchsorted(tokens.offsets, rare_indices, side="right") - 1
        row_token_keys, counts = np.unique(
            rows << 32 | tokens.codes[rare_indices], return_counts=True
        )
        yield pa.record_batch(
            {
                "id": chunk["id"].take(row_token_keys >> 32),
                "checksum": chunk["checksum"].take(row_token_keys >> 32),
                "token": tokens.distinct.take(row_token_keys.astype(np.uint32)),
                "repeats": counts,
            }
        )
