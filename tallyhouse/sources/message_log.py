"""The message log between producer and consumer, backed by Parquet files or Kafka.

Both backends accept rows of ``return_id``, ``topic``, ``partition_no`` and ``payload``, and add
``sent_at`` and ``msg_offset``. Offsets are ordered by delivery, then by ``return_id``. Appends are
idempotent: a delivery that has already been committed is skipped.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.deliveries import Delivery
from tallyhouse.operators.ordering import add_running_totals
from tallyhouse.schema import PARTITION_KEYS
from tallyhouse.sources.datasets import create_file_stream_reader
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.tables import VersionedTable, create_empty_table
from tallyhouse.workspace import broadcast_if_small

KAFKA_PREFIX = "kafka://"
KAFKA_BATCH_MESSAGES = 2_000_000_000
# Partition columns must come last, in folder order, for streams that start on an empty log.
_SCHEMA = (
    "return_id bigint, msg_offset bigint, sent_at timestamp, payload binary, "
    "version int, topic string, partition_no int"
)
_END_OFFSETS_SCHEMA = "topic string, partition_no int, next_offset bigint"


@dataclass(frozen=True)
class FolderLog:
    """A log laid out as ``version=<delivery>/topic=<name>/partition_no=<n>/`` on shared storage.

    Each delivery is committed by an atomic rename. With ``gapless``, each partition's offsets are
    contiguous from 0, which requires sorting the delivery. Do not mix the two modes in one log.
    """

    path: str
    gapless: bool = False

    def append(self, messages: DataFrame, delivery: Delivery | None = None) -> None:
        """Append a delivery to the log. By default, its name is derived from its content."""
        delivery = delivery or Delivery.of(messages)
        if self.gapless:
            self.append_numbered(messages, delivery.name, ["return_id"])
        else:
            _append_with_offsets(
                self._table(messages.sparkSession), messages, delivery, self._write
            )

    def append_numbered(
        self, messages: DataFrame, name: str, order: Sequence[str]
    ) -> None:
        """Append delivery ``name`` with contiguous per-partition offsets in a unique ``order``."""
        spark = messages.sparkSession
        keys = list(PARTITION_KEYS)
        table = self._table(spark)
        if table.version_of(name) is not None:
            return
        end_offsets = create_empty_table(spark, _END_OFFSETS_SCHEMA)
        if (latest_version := table.newest()) is not None:
            stored_offsets = spark.read.schema(_END_OFFSETS_SCHEMA).parquet(
                f"{table.path_of(latest_version)}/_ends"
            )
            end_offsets = broadcast_if_small(stored_offsets)
        with_counts = add_running_totals(
            messages.withColumn("one", F.lit(1)), keys, order, ["one"]
        )
        numbered = with_counts.join(end_offsets, keys, "left").fillna(
            0, ["next_offset"]
        )
        offset = F.expr("next_offset + one_before AS msg_offset")
        new_end_offsets = numbered.select(*keys, F.expr("next_offset + one_total"))
        merged_end_offsets = (
            end_offsets.union(new_end_offsets)
            .groupBy(keys)
            .agg(F.max("next_offset").alias("next_offset"))
        )
        with table.draft(label=name) as pending:
            self._write(numbered.select(*messages.columns, offset), pending.path)
            merged_end_offsets.write.parquet(f"{pending.path}/_ends")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return self._table(spark).all_versions().drop("version").fillna("", ["topic"])

    def subscribe(self, assignments: DataFrame) -> DataFrame:
        """Stream all partitions from the earliest offset, including those added later."""
        Folder(assignments.sparkSession, self.path).create()
        reader = create_file_stream_reader(assignments.sparkSession).schema(_SCHEMA)
        return reader.parquet(self.path).drop("version").fillna("", ["topic"])

    def _table(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, self.path, _SCHEMA)

    @staticmethod
    def _write(messages: DataFrame, path: str) -> None:
        timestamped = messages.withColumn("sent_at", F.current_timestamp())
        # Rebalance so a small partition gets one file and a skewed one is split across tasks.
        timestamped.hint("rebalance", *PARTITION_KEYS).write.partitionBy(
            *PARTITION_KEYS
        ).parquet(path)


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed log. Requires the ``spark-sql-kafka`` package on the classpath.

    Multiple tasks write to each partition, so broker offsets do not preserve input order. Each
    record therefore uses its ``msg_offset`` as its key. Committed deliveries are tracked in the
    ``ledger`` folder. An interrupted delivery is resent in full with the same keys.
    """

    servers: str
    ledger: str

    def append(self, messages: DataFrame, delivery: Delivery | None = None) -> None:
        """Publish a delivery to Kafka. By default, its name is derived from its content."""
        _append_with_offsets(
            VersionedTable(messages.sparkSession, self.ledger),
            messages,
            delivery or Delivery.of(messages),
            write=lambda df, _: self.send(self.to_records(df)),
        )

    def send(self, records: DataFrame) -> None:
        """Write records to the Kafka sink."""
        records.write.format("kafka").option(
            "kafka.bootstrap.servers", self.servers
        ).save()

    def subscribe(self, assignments: DataFrame) -> DataFrame:
        """Stream the assigned partitions. On restart, new ones begin at the earliest offset."""
        reader = assignments.sparkSession.readStream.format("kafka")
        return self.from_records(
            reader.options(**self.consumer_options(assignments)).load()
        )

    def consumer_options(self, assignments: DataFrame) -> dict[str, str]:
        """Build the Kafka source options. The connector expects assignments as one JSON string."""
        partitions = defaultdict(list)
        for topic, partition_no in sorted(
            assignments.select(*PARTITION_KEYS).distinct().collect()
        ):
            partitions[topic].append(partition_no)
        return {
            "kafka.bootstrap.servers": self.servers,
            "assign": json.dumps(partitions),
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(KAFKA_BATCH_MESSAGES),
        }

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        """Convert messages to the Kafka sink schema."""
        return messages.selectExpr(
            "topic",
            "partition_no AS partition",
            "binary(string(msg_offset)) AS key",
            "payload AS value",
        )

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, using the broker offset if there is no integer key."""
        return records.selectExpr(
            "topic",
            "partition AS partition_no",
            "coalesce(try_cast(string(key) AS BIGINT), offset) AS msg_offset",
            "timestamp AS sent_at",
            "value AS payload",
        )


def _append_with_offsets(
    table: VersionedTable,
    messages: DataFrame,
    delivery: Delivery,
    write: Callable[[DataFrame, str], None],
) -> None:
    """Write a delivery if it is new, deriving offsets by shifting its IDs past the last offset."""
    if table.version_of(delivery.name) is None:
        latest_version = table.newest()
        shift = (
            0
            if latest_version is None
            else table.note(latest_version)["last_offset"] + 1 - delivery.first_id
        )
        with table.draft(label=delivery.name) as pending:
            write(
                messages.withColumn("msg_offset", F.col("return_id") + shift),
                pending.path,
            )
            pending.note["last_offset"] = delivery.last_id + shift


MessageLog = FolderLog | KafkaLog


def open_log(location: str, output_dir: str) -> MessageLog:
    """Open a log in a folder, or at ``kafka://host:port[,...]`` with a ledger in ``output_dir``."""
    if location.startswith(KAFKA_PREFIX):
        return KafkaLog(location.removeprefix(KAFKA_PREFIX), f"{output_dir}/sent")
    return FolderLog(location)
