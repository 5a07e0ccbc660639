"""Streaming query lifecycle management and output sinks."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.tables import VersionedTable, create_empty_table
from tallyhouse.workspace import changed_settings, checkpoint

# Each state store writes files on every micro-batch, so use few partitions for small aggregates.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}
# Use RocksDB to keep state that grows with the input on executor disks instead of the heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class QueryChain:
    """A consumer's active streaming queries, ordered from upstream to downstream."""

    queries: tuple[StreamingQuery, ...]

    def catch_up(self) -> None:
        """Block until all available input is processed, propagating any query failure."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class Consumer:
    """A streaming query that is ready to start, with query-specific Spark ``settings``.

    ``result()`` reads the output written so far. ``feeder`` is an optional upstream consumer that
    runs alongside this one and writes its input files.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)
    feeder: "Consumer | None" = None

    def drain(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        if self.feeder:
            self.feeder.drain()
        self._start(availableNow=True).awaitTermination()
        return self.result()

    def follow(self, interval: str = "1 minute") -> QueryChain:
        """Run in the background on a processing-time trigger until stopped."""
        upstream_queries = self.feeder.follow(interval).queries if self.feeder else ()
        return QueryChain((*upstream_queries, self._start(processingTime=interval)))

    def _start(self, **trigger: bool | str) -> StreamingQuery:
        writer = self.writer.trigger(**trigger)
        # A query copies the session config at startup, so the overrides can be temporary.
        with _QUERY_START_LOCK, changed_settings(self.spark, self.settings):
            return writer.start(checkpointLocation=f"{self.folder}/_checkpoint")


def to_batch_session(spark: SparkSession, batch_df: DataFrame) -> DataFrame:
    """Rebind a micro-batch to ``spark``, since the stream's session disables adaptive execution."""
    return create_empty_table(spark, batch_df.schema).union(batch_df)


def append_stream(df: DataFrame, folder: str, table_name: str) -> Consumer:
    """Append a stream to the Parquet table ``folder/table_name`` with exactly-once semantics."""
    spark = df.sparkSession
    path = f"{folder}/{table_name}"
    writer = df.writeStream.format("parquet").option("path", path)
    return Consumer(
        spark, writer, folder, lambda: spark.read.schema(df.schema).parquet(path)
    )


def materialize_aggregate(
    aggregate_df: DataFrame,
    finalize: Callable[[DataFrame], DataFrame],
    folder: str,
    table_name: str,
    settings: Mapping[str, str] | None = None,
) -> Consumer:
    """Apply ``finalize`` to a streaming aggregate and commit one table version per micro-batch."""
    spark = aggregate_df.sparkSession
    initial_df = finalize(create_empty_table(spark, aggregate_df.schema))
    table = VersionedTable(spark, f"{folder}/{table_name}", initial_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only as the batch is consumed, so read it in full even on a retry.
        table.commit(finalize(checkpoint(to_batch_session(spark, batch_df))), batch_id)

    def read_result() -> DataFrame:
        return initial_df if table.newest() is None else table.latest()

    writer = aggregate_df.writeStream.outputMode("complete").foreachBatch(write_batch)
    return Consumer(spark, writer, folder, read_result, settings or {})
