"""Readers for raw return files: semicolon-delimited text with a header line.

A path may be a file, a folder of files or a glob. A delivery too large for one file arrives as a
``source_file=<name>`` subfolder of part files, each with its own header. A path that ends in
``.parquet`` is read as a table of already parsed rows.

The first line of each file is always skipped, as are lines with only ASCII whitespace. All other
lines produce a row: missing and empty fields are null, and fields after the twelfth are ignored.
Lines end in LF, CRLF or CR, unless ``line_end`` sets an explicit line separator.
"""

import re
from collections.abc import Iterator
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.functions.columns import reused
from tallyhouse.functions.frames import compute_once
from tallyhouse.functions.records import split_semicolons, unquote_field
from tallyhouse.functions.text import is_blank
from tallyhouse.schema import FIELDS
from tallyhouse.sources.datasets import (
    TABLE_SCHEMAS,
    create_file_stream_reader,
    is_table,
)
from tallyhouse.sources.filesystem import Folder
from tallyhouse.workspace import broadcast_if_small, checkpoint

_SPLIT_KEYS = ["file_path", "file_block_start"]


def input_stem(path: str) -> str:
    """Return the stem of the last path component before any glob, used to name reports."""
    base_path = re.sub(r"[^/]*[*?\[{].*", "", path)
    return PurePosixPath(base_path.removesuffix(".gz")).stem or "returns"


def read_returns(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read ``source_file`` and the twelve return fields as raw strings."""
    if is_table(path):
        return read_numbered_returns(spark, path).drop("return_id")
    return _scan_returns(spark, spark.read, path, line_end).select(
        "source_file", *FIELDS
    )


def read_numbered_returns(spark: SparkSession, path: str) -> DataFrame:
    """Read returns with a sequential ``return_id``, ordered by file path and then by line."""
    if is_table(path):
        return spark.read.schema(TABLE_SCHEMAS["town_returns"]).parquet(path)
    numbered = _add_row_numbers(_scan_returns(spark, spark.read, path), "return_id")
    return numbered.select("return_id", "source_file", *FIELDS)


def stream_returns(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Stream the same rows as ``read_returns``, picking up files as they land in a folder."""
    return _scan_returns(
        spark, create_file_stream_reader(spark), path, line_end
    ).select("source_file", *FIELDS)


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read ``source_file`` and ``line_text`` for every line, including headers."""
    return _scan_text(spark, spark.read, path, line_end).select(
        "source_file", "line_text"
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines with a ``line_id`` that preserves line order within each file."""
    numbered = _add_row_numbers(_scan_text(spark, spark.read, path), "line_id")
    return numbered.select("line_id", "source_file", "line_text")


def parse_returns_from_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into the same rows as ``read_returns``, keeping ``line_id``."""
    header_ids = broadcast_if_small(
        lines.groupBy("source_file").agg(F.min("line_id").alias("line_id"))
    )
    data_lines = lines.join(header_ids, "line_id", "left_anti")
    return _with_fields(data_lines).select("line_id", "source_file", *FIELDS)


def _scan_text(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    line_end: str | None = None,
) -> DataFrame:
    if Folder(spark, path).glob("source_file=*"):
        schema = "line_text string, source_file string"
        source_file_expr = "coalesce(source_file, '')"
    else:
        schema = "line_text string"
        source_file_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
    scan = reader.schema(schema).text(path, lineSep=line_end)
    split_columns = (f"_metadata.{column}" for column in _SPLIT_KEYS)
    return scan.selectExpr(
        f"{source_file_expr} AS source_file", "line_text", *split_columns
    )


def _scan_returns(
    spark: SparkSession,
    reader: DataFrameReader | DataStreamReader,
    path: str,
    line_end: str | None = None,
) -> DataFrame:
    lines = _scan_text(spark, reader, path, line_end)
    flagged = lines.withColumn(
        "opens_split", _differs_from_previous_row(F.xxhash64(*_SPLIT_KEYS))
    )
    return _with_fields(flagged.filter("NOT opens_split OR file_block_start > 0"))


def _differs_from_previous_row(key: Column) -> Column:
    """Flag the first row of each task and any row whose bigint key differs from the previous one.

    Spark's text source has no line numbers, and a window would shuffle each file to one task.
    Only the key column is sent from the JVM to Python.
    """

    def detect_key_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_key = None
        for batch in batches:
            keys = batch.to_numpy()
            yield pa.array(np.append(keys[:1] != previous_key, keys[1:] != keys[:-1]))
            previous_key = keys[-1]

    # Mark as nondeterministic to block filter pushdown, since the result depends on adjacent rows.
    return F.arrow_udf(detect_key_changes, "boolean").asNondeterministic()(key)


def _with_fields(lines: DataFrame) -> DataFrame:
    fields = split_semicolons(F.col("line_text"), len(FIELDS))
    tokenized = compute_once(lines.filter(~is_blank("line_text")), fields=fields)
    return compute_once(tokenized, **_unquoted_fields()).drop("fields", "line_text")


@reused
def _unquoted_fields() -> dict[str, Column]:
    values = (unquote_field(F.get("fields", index)) for index in range(len(FIELDS)))
    return {name: F.nullif(value, F.lit("")) for name, value in zip(FIELDS, values)}


def _add_row_numbers(scan: DataFrame, id_column: str) -> DataFrame:
    """Number the rows of a file scan from 1, without sorting or shuffling them."""
    # Checkpoint because a rescan could split the files differently if the executor count changes.
    rows = checkpoint(scan.withColumn("row_no", F.monotonically_increasing_id()))
    # One row per input split, so this is no larger than the listing Spark used to plan the scan.
    split_stats = rows.groupBy(*_SPLIT_KEYS).agg(
        F.count("*").alias("rows"), F.max("row_no").alias("last_no")
    )
    shift = F.sum("rows").over(Window.orderBy(*_SPLIT_KEYS)) - F.col("last_no")
    shifts = broadcast_if_small(split_stats.select(*_SPLIT_KEYS, shift.alias("shift")))
    return rows.join(shifts, _SPLIT_KEYS).withColumn(
        id_column, F.col("row_no") + F.col("shift")
    )
