"""A dataset is a folder of Parquet tables, each a file or a folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.schema import RAW_SCHEMA
from tallyhouse.sources.tables import resolve_readable_path

TABLE_SCHEMAS = {
    "town_returns": f"return_id bigint, source_file string, {RAW_SCHEMA}",
    "return_lines": "line_id bigint, source_file string, line_text string",
    "return_messages": (
        "topic string, partition_no int, msg_offset bigint, sent_at timestamp, payload binary"
    ),
    "topic_partitions": "topic string, partition_no int",
    "registry_pages": "page_id bigint, body string",
}

BATCH_BYTES_SETTING = "spark.tallyhouse.maxBytesPerTrigger"
DEFAULT_BATCH_BYTES = 256 * 1024**3


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table within a dataset."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def is_table(path: str) -> bool:
    """Return whether a path refers to a Parquet table rather than raw text files."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table using its declared schema."""
    path = resolve_readable_path(spark, table_path(data_dir, table))
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table as a file stream."""
    # The file stream source rejects a single-file path, but accepts a glob that matches one file.
    pattern = table_path(data_dir, f"{{{table}}}")
    return (
        create_file_stream_reader(spark).schema(TABLE_SCHEMAS[table]).parquet(pattern)
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a reader that processes a file backlog in separately committed micro-batches."""
    return spark.readStream.options(
        maxBytesPerTrigger=spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        ),
        # By default, Spark skips new files whose modification time is over a week old.
        maxFileAge="36500d",
    )
