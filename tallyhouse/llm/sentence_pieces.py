"""SentencePiece encoding with unigram Viterbi segmentation (Kudo, 2018), and decoding.

Each text is encoded as the piece sequence with the highest total log score. Pieces are looked up
in a double-array trie, with byte fallback for out-of-vocabulary characters. The ``sentencepiece``
library is only used to read the vocabulary. Texts are not normalised, so decoding is lossless.
"""

import os
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    binary_array,
    flatten_binary,
    lengths_to_offsets,
    make_text_udf,
    utf8,
)
from tallyhouse.llm.double_array import DoubleArrayTrie

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# SentencePiece conventions: the whitespace marker, the surface form of an unknown id, and the
# penalty for an out-of-vocabulary character relative to the lowest-scoring piece.
SPACE_MARKER = "▁"
UNKNOWN_SURFACE = " ⁇ "
_FALLBACK_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with lookup tables for encoding and decoding.

    The trie and ``surfaces`` store the whitespace marker as a space, so a literal marker in the
    input matches no piece and uses byte fallback. ``joins`` records whether each byte bigram
    occurs in any piece.
    """

    trie: DoubleArrayTrie
    log_scores: np.ndarray
    byte_ids: np.ndarray
    surfaces: pa.Array
    joins: np.ndarray
    unknown_id: int

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a model file that has byte pieces, by default from ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        surfaces, pieces, byte_ids = [], {}, {}
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surface = bytes.fromhex(piece[3:5])
                byte_ids[surface[0]] = piece_id
            elif processor.is_unknown(piece_id):
                surface = UNKNOWN_SURFACE.encode()
            elif processor.is_control(piece_id) or processor.is_unused(piece_id):
                surface = b""
            else:
                surface = piece.replace(SPACE_MARKER, " ").encode()
                pieces[surface] = piece_id
            surfaces.append(surface)
        if len(byte_ids) < 256:
            raise ValueError(f"{path} lacks the byte pieces that the fallback needs")

        normal_ids = list(pieces.values())
        log_scores = np.zeros(len(surfaces))
        log_scores[normal_ids] = _as_log_scores(
            np.array(processor.get_score(normal_ids))
        )
        # Apply the fallback penalty once per character, on its UTF-8 lead byte.
        lead_byte_ids = [
            piece_id for byte, piece_id in byte_ids.items() if not 0x80 <= byte < 0xC0
        ]
        log_scores[lead_byte_ids] = log_scores.min() - _FALLBACK_PENALTY
        bigram_mask = np.zeros(256 * 256, bool)
        bigram_mask[
            [left << 8 | right for piece in pieces for left, right in pairwise(piece)]
        ] = True
        return cls(
            DoubleArrayTrie.build(pieces),
            log_scores,
            np.array([byte_ids[byte] for byte in range(256)], np.int32),
            pa.array(surfaces, pa.large_binary()),
            bigram_mask,
            processor.unk_id(),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode binary texts as piece ids, prepending a space to each non-empty text.

        A byte bigram that occurs in no piece is always a token boundary. Texts are split at these
        boundaries into chunks (mostly words), and each distinct chunk is segmented only once.
        """
        data, offsets = flatten_binary(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joins[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        chunks = binary_array(data, boundaries).dictionary_encode()
        segmented = self._viterbi(*flatten_binary(chunks.dictionary)).take(
            chunks.indices
        )
        token_offsets = segmented.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(token_offsets, segmented.values)

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode lists of ids to bytes, stripping the leading space added by ``encode``."""
        ids = token_ids.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, offsets = flatten_binary(self.surfaces.take(ids))
        counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        texts = binary_array(data, offsets[lengths_to_offsets(counts)])
        trimmed = pc.binary_replace_slice(texts, 0, 1, b"")
        return pc.if_else(pc.starts_with(texts, " "), trimmed, texts).cast(pa.binary())

    def _lattice(self, data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, length and id of every matching piece, including byte fallbacks."""
        matches = list(self.trie.matches(data, limits))
        needs_fallback = np.ones(len(data), bool)
        for _, starts, _ in matches[:1]:
            needs_fallback[starts] = False
        matches.append(
            (1, np.flatnonzero(needs_fallback), self.byte_ids[data[needs_fallback]])
        )
        lengths, starts, ids = zip(*matches)
        return (
            np.concatenate(starts),
            np.repeat(lengths, list(map(len, ids))),
            np.concatenate(ids),
        )

    def _viterbi(self, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Find each chunk's best segmentation, vectorised across chunks at each byte position."""
        chunk_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        starts, lengths, ids = self._lattice(data, offsets[1:][chunk_ids])
        depths = starts - offsets[chunk_ids[starts]]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        # A chunk of n bytes has n + 1 nodes, so a node id is the byte position plus the chunk id.
        sources = (starts + chunk_ids[starts])[order]
        ids = ids[order]
        targets = sources + lengths[order]
        edge_scores = self.log_scores[ids]
        node_offsets = offsets + np.arange(len(offsets))

        best_scores = np.full(node_offsets[-1], -np.inf)
        backpointers = np.full(node_offsets[-1], -1)
        best_scores[node_offsets[:-1]] = 0
        for begin, end in pairwise(lengths_to_offsets(np.bincount(depths)).tolist()):
            scores = best_scores[sources[begin:end]] + edge_scores[begin:end]
            next_nodes = targets[begin:end]
            improved = (scores > best_scores[next_nodes]).nonzero()[0]
            best_scores[next_nodes[improved]], backpointers[next_nodes[improved]] = (
                scores[improved],
                improved + begin,
            )

        on_path = np.zeros(len(best_scores), bool)
        nodes = node_offsets[1:] - 1
        while len(nodes := nodes[backpointers[nodes] >= 0]):
            on_path[nodes] = True
            nodes = sources[backpointers[nodes]]
        nodes = np.flatnonzero(on_path)
        return pa.ListArray.from_arrays(
            np.searchsorted(nodes, node_offsets), ids[backpointers[nodes]]
        )


def _as_log_scores(scores: np.ndarray) -> np.ndarray:
    """Convert BPE ranks to log probabilities, leaving unigram scores unchanged.

    BPE scores are integers that only rank the pieces. Summing them would favour many short pieces
    over one long one, so the ranks are converted to probabilities using Zipf's law.
    """
    if not np.array_equal(scores, np.round(scores)):
        return scores
    weights = 1 / np.searchsorted(np.sort(-scores), -scores, side="right")
    return np.log(weights / weights.sum())


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Tokenise the full text of every row, adding or replacing ``token_ids`` and ``n_tokens``.

    Null and empty texts produce no tokens, and control pieces are never added or matched. Ties
    between segmentations are broken in favour of the longer final piece.
    """
    ids = make_text_udf(model.encode, "array<int>")(utf8(text_column))
    encoded = docs.withColumn("token_ids", ids)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode the token ids of every row, adding or replacing ``decoded``.

    Null lists, empty lists and control pieces decode to an empty string. Null or out-of-vocabulary
    ids decode to U+2047, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    ids = F.coalesce(
        F.col(ids_column).try_cast("array<int>"), F.array().cast("array<int>")
    )
    decoded_bytes = make_text_udf(model.decode, "binary")(ids)
    return df.withColumn("decoded", F.make_valid_utf8(decoded_bytes.cast("string")))
