"""Per-topic reports, updated incrementally with the deltas from each micro-batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import first_match, sums
from tallyhouse.functions.frames import latest_per_key
from tallyhouse.operators.messages import get_accepted_messages, decode, filter_assigned
from tallyhouse.operators.reports import MEASURES, RATIOS, sum_returns, with_measures
from tallyhouse.operators.validation import RULE_VIOLATIONS, business_rules
from tallyhouse.schema import COUNT_COLUMNS, PARTITION_KEYS
from tallyhouse.sources.datasets import create_file_stream_reader
from tallyhouse.sources.filesystem import Folder
from tallyhouse.sources.tables import VersionedTable
from tallyhouse.streaming.consumer import (
    LARGE_STATE_SETTINGS,
    Consumer,
    to_batch_session,
)
from tallyhouse.workspace import cached, checkpoint

# Messages without a town name must not supersede each other, so they are keyed by offset.
_TOWN_KEYS = [*PARTITION_KEYS, "town", "nameless_offset"]
_VALUE_COLUMNS = ["msg_offset", *COUNT_COLUMNS]


class RunningReport:
    """The ``report`` table: message counts, the nine count totals and the measures per topic."""

    def __init__(self, spark: SparkSession, folder: str, tallies: Sequence[str]):
        self._tallies = tallies
        integer_fields = (
            f"{name} bigint" for name in (*tallies, *COUNT_COLUMNS, "electors_f")
        )
        schema = ", ".join(
            ["topic string", *integer_fields, *(f"{name} double" for name in RATIOS)]
        )
        self._table = VersionedTable(spark, f"{folder}/report", schema)

    def add(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add deltas to the per-topic totals. Idempotent for a given ``batch_id``."""
        sum_columns = (*self._tallies, *COUNT_COLUMNS)
        df = (
            self._table.latest()
            .select("topic", *sum_columns)
            .union(deltas_df.select("topic", *sum_columns))
        )
        self._table.commit(
            with_measures(df.groupBy("topic").agg(*sums(*sum_columns))), batch_id
        )

    def read(self) -> DataFrame:
        """Return the latest version of the report."""
        return self._table.latest().select("topic", *self._tallies, *MEASURES)


def maintain_deduplicated_report(
    messages_df: DataFrame, assignment_df: DataFrame, folder: str
) -> Consumer:
    """Maintain a report deduplicated by topic and payload, however late duplicates arrive.

    ``dropDuplicates`` would send all copies of a payload to one task, whereas an aggregation
    combines them before the shuffle. A payload is new if it has appeared only in the current
    micro-batch. Rejected payloads are not stored in state.
    """
    spark = messages_df.sparkSession
    report = RunningReport(spark, folder, ["counted_messages"])
    distinct_payloads_df = (
        decode(filter_assigned(messages_df, assignment_df))
        .filter("fault IS NULL")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("topic", "payload")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted_df = decode(batch_df.filter("is_new")).filter("fault IS NULL")
        # Spark commits state only as the batch is consumed, so read it in full even on a retry.
        deltas_df = checkpoint(sum_returns(accepted_df, "topic"))
        report.add(
            deltas_df.withColumnRenamed("row_count", "counted_messages"), batch_id
        )

    writer = distinct_payloads_df.writeStream.outputMode("update").foreachBatch(
        write_batch
    )
    return Consumer(spark, writer, folder, report.read, LARGE_STATE_SETTINGS)


def maintain_corrected_report(
    messages_df: DataFrame, assignment_df: DataFrame, folder: str
) -> Consumer:
    """Maintain a report of each town's latest message by offset, retracting superseded values.

    The upstream query deduplicates each micro-batch to one message per town and stages it in
    ``arrivals``. The downstream query keeps those messages as keyed state and emits the current
    and previous latest message for each town in its micro-batch. Neither query reads data for
    other towns, and a town's state grows by at most one entry per micro-batch, even for hot keys.
    """
    spark = messages_df.sparkSession
    report = RunningReport(spark, folder, ["counted_messages"])
    accepted_df = get_accepted_messages(messages_df, assignment_df)
    staging_consumer, staged_df = _stage_latest_per_batch(
        accepted_df, f"{folder}/arrivals"
    )
    batch_time = F.current_timestamp()
    entries = F.collect_list(F.struct(*_VALUE_COLUMNS, "batch_time")).alias("entries")
    town_history_df = (
        staged_df.withColumn("batch_time", batch_time).groupBy(*_TOWN_KEYS).agg(entries)
    )

    def is_from_earlier_batch(entry: Column) -> Column:
        return entry["batch_time"] != batch_time

    deltas_df = town_history_df.select(
        "topic",
        F.array_max("entries").alias("newest"),
        F.array_max(F.filter("entries", is_from_earlier_batch)).alias("replaced"),
    ).selectExpr(
        "topic",
        "int(replaced IS NULL) AS counted_messages",
        *(
            f"newest.{name} - coalesce(replaced.{name}, 0) AS {name}"
            for name in COUNT_COLUMNS
        ),
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark commits state only as the batch is consumed, so read it in full even on a retry.
        topic_deltas_df = batch_df.groupBy("topic").agg(
            *sums("counted_messages", *COUNT_COLUMNS)
        )
        report.add(checkpoint(topic_deltas_df), batch_id)

    writer = deltas_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return Consumer(
        spark, writer, folder, report.read, LARGE_STATE_SETTINGS, staging_consumer
    )


def _stage_latest_per_batch(
    accepted_df: DataFrame, folder: str
) -> tuple[Consumer, DataFrame]:
    """Return a consumer staging each town's latest message per batch, and the staged stream."""
    spark = accepted_df.sparkSession
    nameless_offset = F.when(F.col("town") == "", F.col("msg_offset")).otherwise(0)
    keyed_df = accepted_df.withColumn("nameless_offset", nameless_offset).select(
        *_TOWN_KEYS, *_VALUE_COLUMNS
    )
    table = VersionedTable(spark, folder, keyed_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = to_batch_session(spark, batch_df)
        table.commit(
            latest_per_key(df, _TOWN_KEYS, "msg_offset", _VALUE_COLUMNS), batch_id
        )

    Folder(spark, folder).create()
    staged_df = (
        create_file_stream_reader(spark)
        .schema(f"{keyed_df.schema.toDDL()}, version int")
        .parquet(folder)
    )
    return (
        Consumer(
            spark, keyed_df.writeStream.foreachBatch(write_batch), folder, table.latest
        ),
        staged_df,
    )


def maintain_validated_report(
    messages_df: DataFrame, assignment_df: DataFrame, folder: str
) -> Consumer:
    """Aggregate messages that pass the balance and zero rules; write violations to ``alerts``."""
    spark = messages_df.sparkSession
    outcomes = (*RULE_VIOLATIONS, "counted")
    rule = first_match(business_rules(), otherwise="counted")
    classified_df = get_accepted_messages(messages_df, assignment_df).withColumn(
        "rule", rule
    )
    report = RunningReport(
        spark, folder, [f"{outcome}_messages" for outcome in outcomes]
    )
    alerts_table = VersionedTable(spark, f"{folder}/alerts", classified_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            alerts_table.commit(batch_df.filter("rule <> 'counted'"), batch_id)
            deltas_df = batch_df.selectExpr(
                "topic",
                *(
                    f"int(rule = '{outcome}') AS {outcome}_messages"
                    for outcome in outcomes
                ),
                *(
                    f"IF(rule = 'counted', {name}, 0) AS {name}"
                    for name in COUNT_COLUMNS
                ),
            )
            report.add(deltas_df, batch_id)

    return Consumer(
        spark, classified_df.writeStream.foreachBatch(write_batch), folder, report.read
    )
