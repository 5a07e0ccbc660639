"""Deduplicate substrings across documents using prefix-partitioned suffix trees.

Suffixes are partitioned into groups by prefix (``suffix_groups``). Each group builds its subtrees
from the actual words and finds duplicates from the deep internal nodes (``suffix_tree``). Each
document's duplicates are then merged into maximal spans and removed from its text.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    binary_array,
    iter_chunks,
    document_key,
    flatten_binary,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    unique_column_name,
    struct_array,
    make_text_udf,
    utf8,
    with_fields,
)
from tallyhouse.llm.suffix_groups import PrefixPlan, Windows, plan_prefixes
from tallyhouse.llm.suffix_tree import repeated_windows
from tallyhouse.llm.words import SPACE, is_blank, flatten_with_separators
from tallyhouse.workspace import checkpoint_and_release

WINDOW_WORDS = 13
# Building the trees for a group of this many windows uses about 100 MB.
GROUP_WINDOWS = 2**19
_SEND_BUFFER_BYTES = 32 * 1024**2
_LOCATION_FIELDS = ("id", "checksum", "start", "windows")
_BLOCKS = "group int, settled boolean, places binary, anchors binary, words binary"
_SPANS = "id bigint, checksum bigint, start bigint, end bigint"


def find_repeats(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    group_windows: int = GROUP_WINDOWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document id, ``start`` and ``end`` of each maximal span of duplicate words.

    Words are split on ASCII whitespace and indexed from 0, and ``end`` is exclusive. A word is a
    duplicate if it lies in a window of ``window_words`` consecutive words that also occurs in a
    document with a smaller integer id. Repeats within a single id are therefore not reported, and
    rows with a null id are ignored. ``group_windows`` bounds memory without affecting the result.
    """
    spans = _maximal_spans(docs, window_words, group_windows, id_column, text_column)
    return spans.select(F.col("id").alias(id_column), "start", "end")


def remove_repeats(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    group_windows: int = GROUP_WINDOWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from each text, keeping all rows.

    Null texts and whitespace outside the spans are preserved. Adds or replaces ``n_words`` (the
    input word count) and ``n_removed`` (the number of words removed).
    """
    key_column = unique_column_name(docs, "document")
    cuts_column = unique_column_name(docs, "cuts")
    deduped_column = unique_column_name(docs, "kept")
    spans = _maximal_spans(docs, window_words, group_windows, id_column, text_column)
    spans_by_document = spans.groupBy(F.struct("id", "checksum").alias(key_column)).agg(
        F.flatten(F.sort_array(F.collect_list(F.array("start", "end")))).alias(
            cuts_column
        )
    )
    joined = docs.withColumn(key_column, document_key(id_column, text_column)).join(
        spans_by_document, key_column, "left"
    )
    return_schema = f"{deduped_column} binary, n_words bigint, n_removed bigint"
    remove_spans_udf = make_text_udf(
        partial(_remove_spans, field=deduped_column), return_schema
    )
    result = with_fields(joined, remove_spans_udf(utf8(text_column), cuts_column))
    text = F.coalesce(
        F.col(deduped_column).cast("string"), F.col(text_column).cast("string")
    )
    return result.withColumn(text_column, text).drop(
        key_column, cuts_column, deduped_column
    )


def _maximal_spans(
    docs: DataFrame, width: int, group_windows: int, id_column: str, text_column: str
) -> DataFrame:
    if not 1 <= width <= 255:
        raise ValueError("a window must have between 1 and 255 words")
    key = document_key(id_column, text_column)
    texts = docs.select(
        key["id"].alias("id"),
        key["checksum"].alias("checksum"),
        utf8(text_column).alias("text"),
    ).filter(F.isnotnull("id"))
    plan = plan_prefixes(texts, width, group_windows)
    blocks = texts.mapInArrow(
        partial(_emit_suffix_blocks, plan=plan, width=width), _BLOCKS
    )

    def search_group(group: pa.Table) -> pa.Table:
        return _group_spans(group, width)

    spans = blocks.groupBy("group").applyInArrow(search_group, _SPANS)

    window_spec = Window.partitionBy("id", "checksum").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.withColumn("gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("gap").over(window_spec))
        .groupBy("id", "checksum", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    # Free the suffix shuffle files before the texts are shuffled for the join with their spans.
    return checkpoint_and_release(merged.drop("span"))


def _emit_suffix_blocks(
    batches: Iterable[pa.RecordBatch], plan: PrefixPlan, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield blocks of fragments, buffering across chunks because larger blocks compress better."""
    buffer: list[pa.RecordBatch] = []
    for chunk in iter_chunks(batches):
        buffer.append(_build_fragments(chunk, plan, width))
        if sum(fragments.nbytes for fragments in buffer) >= _SEND_BUFFER_BYTES:
            yield _flush(buffer)
    if any(map(len, buffer)):
        yield _flush(buffer)


def _flush(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Drain the buffer into blocks and release memory Arrow's allocator would otherwise retain."""
    fragments = pa.concat_batches(buffer)
    buffer.clear()
    blocks = _pack_fragments(fragments)
    del fragments
    pa.default_memory_pool().release_unused()
    return blocks


def _build_fragments(
    chunk: pa.RecordBatch, plan: PrefixPlan, width: int
) -> pa.RecordBatch:
    """Build one fragment, including its words, per run of consecutive windows in the same group."""
    windows = Windows.of(chunk["text"], width)
    doc_ids = chunk["id"].to_numpy()
    group_ids, is_known_duplicate = plan.route(windows, doc_ids)
    # Known duplicates skip the tree search, so partition them by document id to avoid skew.
    group_ids[is_known_duplicate] = (
        doc_ids[windows.text[is_known_duplicate]] % plan.groups
    )
    fragment_starts = run_starts(windows.text, group_ids, is_known_duplicate)
    offsets = np.append(fragment_starts, len(group_ids))
    return pa.record_batch(
        {
            "group": group_ids[fragment_starts],
            "settled": is_known_duplicate[fragment_starts],
            "id": doc_ids[windows.text[fragment_starts]],
            "checksum": chunk["checksum"].to_numpy()[windows.text[fragment_starts]],
            "start": windows.positions(fragment_starts),
            "windows": np.diff(offsets),
            "anchors": binary_array(windows.anchor.astype(np.uint8), offsets),
            "words": pa.array(
                windows.spell(fragment_starts, offsets[1:] - 1), pa.large_binary()
            ),
        }
    )


def _pack_fragments(fragments: pa.RecordBatch) -> pa.RecordBatch:
    """Pack fragments into one row per ``(group, settled)``, compressing each column separately."""
    compress = zstandard.ZstdCompressor(level=1).compress
    group_ids = fragments["group"].to_numpy()
    is_known_duplicate = fragments["settled"].to_numpy(zero_copy_only=False)
    locations = np.column_stack(
        [fragments[field].to_numpy() for field in _LOCATION_FIELDS]
    )
    order = np.lexsort((is_known_duplicate, group_ids))
    starts = run_starts(group_ids[order], is_known_duplicate[order])

    def pack_column(column: str, rows: np.ndarray) -> bytes:
        return (
            b""
            if is_known_duplicate[rows[0]]
            else compress(flatten_binary(fragments[column].take(rows))[0])
        )

    blocks = np.split(order, starts[1:])
    return pa.record_batch(
        {
            "group": group_ids[order[starts]],
            "settled": is_known_duplicate[order[starts]],
            # Transpose into byte planes so that the integers' leading zeros compress well.
            "places": [
                compress(locations[rows].view(np.uint8).T.tobytes()) for rows in blocks
            ],
            "anchors": [pack_column("anchors", rows) for rows in blocks],
            "words": [pack_column("words", rows) for rows in blocks],
        }
    )


def _unpack_blocks(blocks: pa.ChunkedArray, num_planes: int = 1) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    parts = [b"", *map(decompress, blocks.to_pylist())]
    return np.hstack(
        [np.frombuffer(part, np.uint8).reshape(num_planes, -1) for part in parts]
    )


def _unpack_locations(blocks: pa.Table) -> np.ndarray:
    byte_planes = _unpack_blocks(blocks["places"], 8 * len(_LOCATION_FIELDS))
    return np.ascontiguousarray(byte_planes.T).view(np.int64).T


def _group_spans(blocks: pa.Table, width: int) -> pa.Table:
    """Return a word span for each run of duplicate windows in one group."""
    is_known_duplicate = blocks["settled"].to_numpy()
    matches = _search_fragments(blocks.filter(~is_known_duplicate), width)
    doc_ids, checksums, starts, counts = np.hstack(
        [_unpack_locations(blocks.filter(is_known_duplicate)), matches]
    )
    ends = starts + counts + width - 1
    return pa.table(
        {"id": doc_ids, "checksum": checksums, "start": starts, "end": ends}
    )


def _encode_words(data: np.ndarray) -> np.ndarray:
    """Dictionary-encode space-terminated words as collision-free integer codes."""
    offsets = np.flatnonzero(np.append(True, data == SPACE))
    return binary_array(data, offsets).dictionary_encode().indices.to_numpy()


def _search_fragments(blocks: pa.Table, width: int) -> np.ndarray:
    doc_ids, checksums, positions, counts = _unpack_locations(blocks)
    symbols = _encode_words(_unpack_blocks(blocks["words"])[0])
    pa.default_memory_pool().release_unused()

    word_offsets = lengths_to_offsets(counts + width - 1)[:-1]
    fragment_ids = np.repeat(np.arange(len(counts)), counts)
    starts = concat_ranges(word_offsets, counts)
    anchors = _unpack_blocks(blocks["anchors"])[0].astype(np.int64)
    duplicates = repeated_windows(
        symbols, starts, anchors, doc_ids[fragment_ids], width
    )

    runs = run_starts(fragment_ids[duplicates], duplicates - np.arange(len(duplicates)))
    run_fragments = fragment_ids[duplicates[runs]]
    span_starts = (
        positions[run_fragments]
        + starts[duplicates[runs]]
        - word_offsets[run_fragments]
    )
    return np.stack(
        [
            doc_ids[run_fragments],
            checksums[run_fragments],
            span_starts,
            np.diff(runs, append=len(duplicates)),
        ]
    )


def _remove_spans(texts: pa.Array, cuts: pa.Array, field: str) -> pa.Array:
    """Remove the word spans in ``cuts``, given as flattened start/end pairs, from each text.

    The output text is null where ``cuts`` is null.
    """
    raw, text_offsets = flatten_with_separators(texts)
    word_boundaries = np.flatnonzero(np.diff(is_blank(raw), prepend=True))
    word_starts = word_boundaries[::2]
    word_ends = word_boundaries[1::2]
    first_word = np.searchsorted(word_starts, text_offsets)
    data = raw.tobytes()

    deduped = [None] * len(texts)
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(cuts.is_valid()):
        segments = []
        cursor = text_offsets[row]
        stop = text_offsets[row + 1] - 1
        for start, end in cuts[row].values.to_numpy().reshape(-1, 2) + first_word[row]:
            n_removed[row] += end - start
            if end < first_word[row + 1]:
                segments.append(data[cursor : word_starts[start]])
                cursor = word_starts[end]
            else:
                stop = word_ends[start - 1] if start > first_word[row] else cursor
        deduped[row] = b"".join([*segments, data[cursor:stop]])
    return struct_array(
        **{field: pa.array(deduped, pa.binary())},
        n_words=np.diff(first_word),
        n_removed=n_removed,
    )
