"""Process texts with NumPy in bounded-size chunks and return the results as columns.

Spark's Arrow batches can hold tens of megabytes, and the operators store several numbers per byte
or word. Chunking makes memory scale with the chunk size or the longest text, not the batch size.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, as_column

CHUNK_BYTES = 2 * 1024**2


def utf8(text: ColumnOrName) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(as_column(text).cast("string"), F.lit("")).cast("binary")


def document_key(id_column: str, text_column: str) -> Column:
    """Build a join key that distinguishes texts with duplicate or null ids.

    The checksum is 64-bit because a 32-bit one would likely collide within 100,000 such texts.
    """
    checksum = F.xxhash64(utf8(text_column))
    return F.struct(
        F.col(id_column).cast("bigint").alias("id"), checksum.alias("checksum")
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_name = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_name, struct_column)
    names = struct_df.schema[temp_name].dataType.names
    return struct_df.withColumns({name: F.col(temp_name)[name] for name in names}).drop(
        temp_name
    )


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` on each chunk.

    The texts must be non-null binary values or token lists.
    """

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(c[chunk] for c in columns)) for chunk in _chunk_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    # Mark as nondeterministic so the optimizer cannot copy the call into a filter and run it twice.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the size of their binary ``text`` column."""
    for batch in batches:
        for chunk in _chunk_slices(batch["text"]):
            yield batch[chunk]


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    sizes = length_func(texts).to_numpy().astype(np.int64)
    starts = run_starts((np.cumsum(sizes) - sizes) // CHUNK_BYTES).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def struct_array(**fields) -> pa.StructArray:
    """Combine named, equal-length arrays into a struct array."""
    return pa.record_batch(fields).to_struct_array()


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets that delimit its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``flatten_binary``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run in which all keys are constant."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]))
    sums[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], axis=0, dtype=np.float64
    )
    return sums
