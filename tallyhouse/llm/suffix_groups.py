"""Partition the suffixes of a corpus by variable-length prefix into groups that fit in memory.

A prefix shared by too many suffixes is extended one word at a time until its subtree fits in
memory (Mansour et al., "ERA", 2011). Each group then holds complete subtrees of the suffix tree.

Shuffling every suffix would transfer the text once per word of a window, so the tree is sparse
(Kärkkäinen and Ukkonen, 1996): each window selects an anchor word based only on its content, and
suffixes start only at anchors. Identical windows select the same anchor, so no duplicate is
missed. Adjacent windows usually share an anchor and are shuffled as a single text fragment.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import iter_chunks, concat_ranges, shuffle_partitions
from tallyhouse.llm.words import Words, extend_hashes
from tallyhouse.workspace import checkpoint

# The plan is sent to every task. Each prefix uses 8 bytes and each witness entry about 160.
MAX_PLAN_BYTES = 256 * 1024**2
_PREFIX_BYTES, _WITNESS_BYTES = 8, 160
_SAMPLES_PER_GROUP = 1024
_PREFIXES_PER_GROUP = 8


@dataclass(frozen=True)
class Windows:
    """Sliding ``width``-word windows, with ``text`` index, ``start`` word and ``anchor`` offset."""

    width: int
    words: Words
    symbols: np.ndarray
    text: np.ndarray
    start: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Windows":
        """Build the windows, anchoring each at the start of its minimizer (lowest-hash n-gram)."""
        words = Words.of(texts)
        symbols = words.hashes()
        counts = np.maximum(words.counts - width + 1, 0)
        start = concat_ranges(words.first[:-1], counts)

        ngram_size = max(1, width // 3)
        ngram_hashes = symbols
        for shift in range(1, ngram_size):
            ngram_hashes = extend_hashes(ngram_hashes[:-1], symbols[shift:])
        # Store the position in the low 32 bits, which also resolves ties to the leftmost n-gram.
        minimizers = (ngram_hashes << 32) | np.arange(
            len(ngram_hashes), dtype=np.uint64
        )
        for _ in range(width - ngram_size):
            minimizers = np.minimum(minimizers[:-1], minimizers[1:])
        anchor = minimizers[start].astype(np.uint32) - start
        return cls(
            width,
            words,
            symbols,
            np.repeat(np.arange(len(texts)), counts),
            start,
            anchor,
        )

    def symbol(self, indices: np.ndarray, depth: int) -> np.ndarray:
        """Return the word hash at ``depth`` in each selected window's suffix.

        A prefix that reaches the end of the window wraps around to the words before the anchor.
        """
        return self.symbols[
            self.start[indices] + (self.anchor[indices] + depth) % self.width
        ]

    def spell(self, first: np.ndarray, last: np.ndarray) -> list[bytes]:
        """Return the text from the start of each ``first`` window to the end of its ``last``."""
        starts = self.words.offsets[self.start[first]].tolist()
        ends = self.words.offsets[self.start[last] + self.width].tolist()
        data = self.words.data.tobytes()
        return [data[start:end] for start, end in zip(starts, ends)]

    def digests(self, indices: np.ndarray) -> list[bytes]:
        """Return a 128-bit hash of each selected window's text."""
        return list(map(xxhash.xxh3_128_digest, self.spell(indices, indices)))

    def positions(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the word offset of each selected window within its own text."""
        return self.start[indices] - self.words.first[self.text[indices]]


@dataclass(frozen=True)
class PrefixPlan:
    """Partitioning plan: extend hot prefixes (``crowded``) and hash the rest into ``groups``.

    Extending a prefix cannot split up a single window frequent enough to overload a group.
    ``witnesses`` maps the digest of each such window to the smallest sampled document id that
    contains it. Occurrences with larger ids are marked as duplicates map-side, so only the few
    up to and including that id need the tree search.
    """

    groups: int
    crowded: np.ndarray
    witnesses: dict[bytes, int]

    def route(
        self, windows: Windows, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's group id and whether ``witnesses`` marks it as a known duplicate."""
        active = np.arange(len(windows.start))
        prefixes = windows.symbols[windows.start + windows.anchor]
        for depth in range(1, windows.width + 1):
            active = active[self._is_crowded(prefixes[active])]
            if depth < windows.width:
                prefixes[active] = extend_hashes(
                    prefixes[active], windows.symbol(active, depth)
                )

        is_known_duplicate = np.zeros(len(prefixes), bool)
        active_doc_ids = doc_ids[windows.text[active]].tolist()
        is_known_duplicate[active] = [
            self.witnesses.get(digest, doc_id) < doc_id
            for digest, doc_id in zip(windows.digests(active), active_doc_ids)
        ]
        return (prefixes % np.uint64(self.groups)).astype(np.int32), is_known_duplicate

    def _is_crowded(self, prefixes: np.ndarray) -> np.ndarray:
        if not len(self.crowded):
            return np.zeros(len(prefixes), bool)
        return (
            self.crowded.take(np.searchsorted(self.crowded, prefixes), mode="clip")
            == prefixes
        )


def plan_prefixes(
    texts: DataFrame, width: int, group_windows: int, max_bytes: int = MAX_PLAN_BYTES
) -> PrefixPlan:
    """Plan groups of about ``group_windows`` windows for rows of ``id`` and binary ``text``.

    As with range partition bounds, prefix frequencies are estimated from a sample across all
    texts. The estimates only affect where a suffix is processed; none is skipped. If the plan would
    exceed ``max_bytes``, only the most frequent prefixes are extended, at the cost of more skew.
    """
    stride = max(1, group_windows // _SAMPLES_PER_GROUP)
    sampler = partial(_sample_windows, width=width, stride=stride)
    samples = checkpoint(
        texts.mapInArrow(sampler, "id bigint, digest binary, path array<bigint>")
    )
    sample_count = samples.count()
    num_groups = max(
        2 * shuffle_partitions(texts), math.ceil(sample_count * stride / group_windows)
    )
    threshold = max(4, sample_count / num_groups / _PREFIXES_PER_GROUP)

    by_prefix = samples.select(F.posexplode("path").alias("depth", "prefix")).groupBy(
        "depth", "prefix"
    )
    hot_prefixes = checkpoint(by_prefix.count().filter(F.col("count") > threshold))
    plan_bytes = F.sum(
        _PREFIX_BYTES + _WITNESS_BYTES * (F.col("depth") == width - 1).cast("int")
    )
    while (
        hot_prefixes.filter(F.col("count") > threshold).agg(plan_bytes).first()[0] or 0
    ) > max_bytes:
        threshold *= 2

    is_hot = F.col("count") > threshold
    prefixes = (
        hot_prefixes.filter(is_hot).select("prefix").toArrow()["prefix"].to_numpy()
    )
    windows = samples.groupBy("digest").agg(
        F.count("*").alias("count"), F.min("id").alias("id")
    )
    witnesses = dict(windows.filter(is_hot).select("digest", "id").collect())
    return PrefixPlan(num_groups, np.sort(prefixes.view(np.uint64)), witnesses)


def _sample_windows(
    batches: Iterable[pa.RecordBatch], width: int, stride: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        windows = Windows.of(chunk["text"], width)
        doc_ids = chunk["id"].to_numpy()[windows.text]
        location_hashes = extend_hashes(
            doc_ids.view(np.uint64), windows.positions(slice(None)).view(np.uint64)
        )
        sampled = np.flatnonzero(location_hashes % np.uint64(stride) == 0)
        path = [windows.symbol(sampled, 0)]
        for depth in range(1, width):
            path.append(extend_hashes(path[-1], windows.symbol(sampled, depth)))
        prefixes = np.column_stack(path).ravel().view(np.int64)
        yield pa.record_batch(
            {
                "id": doc_ids[sampled],
                "digest": pa.array(windows.digests(sampled), pa.binary()),
                "path": pa.ListArray.from_arrays(
                    np.arange(len(sampled) + 1) * width, prefixes
                ),
            }
        )
