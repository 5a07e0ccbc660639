"""Near-duplicate detection using SimHash fingerprints and an exact, tiled Hamming distance search.

Each tile holds fingerprints with the same popcount. The popcounts of two fingerprints within the
Hamming radius differ by at most that radius, so tile pairs further apart are pruned. The remaining
pairs are compared exhaustively with XOR and a bit count.

Tiles are built within lanes: hash buckets that distribute the work without missing any match. When
split into ``radius + k`` blocks, two matching fingerprints agree on at least ``k``, and each
combination of ``k`` blocks assigns a fingerprint to one lane. The lane count scales with the
corpus, and ``k`` exceeds 1 once billions of fingerprints need more lanes than one block has values.
"""

import math
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import document_key, unique_column_name, make_text_udf, utf8
from tallyhouse.operators.components import connected_components
from tallyhouse.workspace import checkpoint

BITS = 64
HASH_SEED = 42
LANE_ROWS = 16_384
TILE_ROWS = 2_048
_STRIP_ROWS = 32
# Long texts are processed in chunks of about this many bytes, split at word boundaries.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed integer.

    Text is ASCII-lowercased and split on ASCII whitespace. Every shingle, including duplicates, is
    hashed with XXH64, and a bit is set if more than half of the hashes have it set. A text shorter
    than a shingle counts as one shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return make_text_udf(hash_batch, "bigint")(utf8(text))


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(BITS, np.int32)
    shingle_count = 0
    for words in _iter_overlapping_chunks(text, shingle_words):
        shifted = (
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        shingle_count += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > shingle_count // 2).tobytes(), "little", signed=True
    )


def _iter_overlapping_chunks(text: bytes, shingle_words: int) -> Iterator[list[bytes]]:
    """Yield lowercased word lists covering each shingle once, or all words if too few for one."""
    words, is_short = [], True
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if len(words) >= shingle_words:
            yield words
            words = words[len(words) - shingle_words + 1 :]
            is_short = False
    if is_short:
        yield words


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, ``fingerprint`` and ``component_id`` of every input row.

    Fingerprints match within Hamming distance ``radius``, and ``component_id`` is the smallest id
    in the connected component. Null texts and texts with no words match on fingerprint 0. Rows with
    a null id are matched normally; ``component_id`` is null only if every id in the group is null.
    """
    grouped = _with_duplicate_groups(
        docs, shingle_words, radius, id_column, text_column
    )
    component = F.col("first.id").alias("component_id")
    return grouped.select(
        F.col("document.id").alias(id_column), "fingerprint", component
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row with the smallest id from each ``near_duplicate_groups`` group."""
    key_column = unique_column_name(docs, "document")
    rank_column = unique_column_name(docs, "copy")
    grouped = _with_duplicate_groups(
        docs, shingle_words, radius, id_column, text_column
    )
    canonical_keys = grouped.filter("document = first").select(
        F.col("document").alias(key_column)
    )
    # Spark also applies this window limit before the shuffle, and the join reuses the partitioning.
    unique_docs = (
        docs.withColumn(key_column, document_key(id_column, text_column))
        .withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(key_column).orderBy(key_column)),
        )
        .filter(F.col(rank_column) == 1)
    )
    return unique_docs.join(canonical_keys, key_column, "left_semi").drop(
        key_column, rank_column
    )


def _with_duplicate_groups(
    docs: DataFrame, shingle_words: int, radius: int, id_column: str, text_column: str
) -> DataFrame:
    fingerprinted = checkpoint(
        docs.select(
            document_key(id_column, text_column).alias("document"),
            fingerprint(F.col(text_column), shingle_words).alias("fingerprint"),
        )
    )
    # Deduplicate fingerprints first so that exact duplicates add no comparisons.
    distinct = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(_min_document_key("document"))
    )
    components = fingerprint_components(distinct.select("fingerprint"), radius)
    members = checkpoint(distinct.join(components, "fingerprint"))
    canonical_keys = checkpoint(
        members.groupBy("component").agg(_min_document_key("first"))
    )
    matched = members.drop("first").join(canonical_keys, "component").drop("component")
    unmatched = distinct.join(members, "fingerprint", "left_anti")
    return fingerprinted.join(matched.unionByName(unmatched), "fingerprint")


def _min_document_key(key_column: str) -> Column:
    sort_key = F.struct(
        F.isnull(f"{key_column}.id").alias("lacks_id"), F.col(key_column).alias("key")
    )
    return F.min(sort_key)["key"].alias("first")


def fingerprint_components(
    fingerprints: DataFrame,
    radius: int,
    lane_rows: int = LANE_ROWS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Assign a ``component`` to each distinct ``fingerprint`` that has a match within ``radius``.

    ``lane_rows`` and ``tile_rows`` size the units of work and do not affect the result.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must lie between 0 and {BITS - 1}")
    count = fingerprints.count()
    masks = lane_masks(count, radius, lane_rows)
    num_lanes = max(1, math.ceil(count * len(masks) / lane_rows))
    bucketed = fingerprints.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(_assign_lanes(F.col("fingerprint"), masks, num_lanes)).alias("lane"),
    )
    pairs = _tile_pairs(bucketed, radius, tile_rows)
    edges = checkpoint(
        pairs.mapInArrow(partial(_link_tiles, radius=radius), "a bigint, b bigint")
    )
    return connected_components(edges, broadcast=False).withColumnRenamed(
        "vertex", "fingerprint"
    )


def lane_masks(count: int, radius: int, lane_rows: int = LANE_ROWS) -> list[int]:
    """Return the bitmasks used to assign lanes. Matching fingerprints agree under at least one.

    More blocks give wider masks and smaller lanes, but replicate each fingerprint to more lanes.
    The block count minimises the estimated comparisons per fingerprint for ``count`` fingerprints.
    """

    def estimate_comparisons(num_blocks: int) -> float:
        cardinality = 2 ** (BITS * (num_blocks - radius) / num_blocks)
        return math.comb(num_blocks, radius) * max(lane_rows, count / cardinality)

    num_blocks = min(range(radius + 1, BITS + 1), key=estimate_comparisons)
    boundaries = (2 ** (BITS * block // num_blocks) for block in range(num_blocks + 1))
    block_masks = [high - low for low, high in pairwise(boundaries)]
    return [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]


def _assign_lanes(value: Column, masks: list[int], num_lanes: int) -> Column:
    signed_masks = map(F.lit, np.array(masks, np.uint64).view(np.int64).tolist())
    hashes = (F.xxhash64(mask, value.bitwiseAND(mask)) for mask in signed_masks)
    return F.array_distinct(
        F.array(*(F.pmod(lane_hash, F.lit(num_lanes)) for lane_hash in hashes))
    )


def _tile_pairs(bucketed: DataFrame, radius: int, tile_rows: int) -> DataFrame:
    """Return the unordered tile pairs in each lane whose popcounts differ by at most ``radius``.

    The join key includes the tile, so a skewed lane is spread across many tasks.
    """
    group_keys = ["lane", "ones"]
    tile_counts = checkpoint(
        bucketed.groupBy(*group_keys).agg(
            F.ceil(F.count("*") / tile_rows).alias("tiles")
        )
    )
    tiles = checkpoint(
        bucketed.join(tile_counts, group_keys)
        .groupBy(*group_keys, F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    probes = (
        tiles.select(
            "lane",
            F.struct("ones", "tile").alias("origin"),
            F.col("members").alias("visitors"),
            F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
        )
        .join(tile_counts, group_keys)
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .filter(F.col("origin") <= F.struct("ones", "tile"))
    )
    return probes.join(tiles, [*group_keys, "tile"]).select("visitors", "members")


def _link_tiles(
    pairs: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        edges = [
            _spanning_links(
                _close_pairs(left.values.to_numpy(), right.values.to_numpy(), radius)
            )
            for left, right in zip(batch["visitors"], batch["members"])
        ]
        a, b = _spanning_links(np.hstack(edges))
        yield pa.record_batch({"a": a, "b": b})


def _close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Compare two tiles in slices that fit the CPU cache, returning one column per match."""
    matches = []
    for start in range(0, len(left), _STRIP_ROWS):
        diff_bits = (left[start : start + _STRIP_ROWS, None] ^ right).view(np.uint64)
        matches.append(
            np.flatnonzero(np.bitwise_count(diff_bits) <= radius) + start * len(right)
        )
    rows, columns = np.divmod(np.concatenate(matches), len(right))
    pairs = np.stack([left[rows], right[columns]])
    return pairs[:, pairs[0] != pairs[1]]


def _spanning_links(edges: np.ndarray) -> np.ndarray:
    """Reduce edges to at most one per source fingerprint, preserving the connected components."""
    if edges.shape[1] < 2:
        return edges
    vertices, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(vertices))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([vertices, vertices[root]])[:, root != np.arange(len(vertices))]
