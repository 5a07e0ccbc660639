"""Streaming ingestion of files and messages, with separate tables for rejected records."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sums
from tallyhouse.functions.numbers import parse_integer
from tallyhouse.operators.messages import (
    get_accepted_messages,
    decode,
    get_rejected_messages,
)
from tallyhouse.operators.ordering import add_running_totals
from tallyhouse.operators.validation import (
    classify_returns,
    has_status,
    filter_clean,
    filter_rejected,
)
from tallyhouse.schema import MESSAGE_KEYS, PARTITION_KEYS
from tallyhouse.sources.tables import VersionedTable
from tallyhouse.streaming.consumer import Consumer, append_stream
from tallyhouse.workspace import cached


def ingest_decoded_returns(
    messages_df: DataFrame, assignment_df: DataFrame, folder: str
) -> Consumer:
    """Append accepted messages to the ``returns`` table as typed rows."""
    return append_stream(
        get_accepted_messages(messages_df, assignment_df), folder, "returns"
    )


def dead_letters(
    messages_df: DataFrame, assignment_df: DataFrame, folder: str
) -> Consumer:
    """Append rejected messages to the ``dead_letters`` table, preserving their raw payloads."""
    return append_stream(
        get_rejected_messages(messages_df, assignment_df), folder, "dead_letters"
    )


def ingest_message_receipts(messages_df: DataFrame, folder: str) -> Consumer:
    """Append a receipt for every message, accepted or rejected, to the ``received`` table.

    The result includes ``running_voters`` per topic partition. It is computed at read time because
    a large delivery may arrive out of order across several micro-batches.
    """
    receipt_columns = ["return_id", *MESSAGE_KEYS]
    receipts_df = decode(messages_df).selectExpr(
        *receipt_columns,
        "fault IS NULL AS accepted",
        "IF(fault IS NULL, voters, 0) AS voters",
    )
    consumer = append_stream(receipts_df, folder, "received")

    def read_with_running_voters() -> DataFrame:
        totals_df = add_running_totals(
            consumer.result(), PARTITION_KEYS, ["msg_offset"], ["voters"]
        )
        return totals_df.selectExpr(
            *receipt_columns, "accepted", "voters_before + voters AS running_voters"
        )

    return replace(consumer, result=read_with_running_voters)


def ingest_validated_returns(raw_df: DataFrame, folder: str) -> Consumer:
    """Append clean returns to ``clean`` as typed rows and the rest to ``quarantine`` as raw rows.

    The result gives the stored row count and voter total per ``source_file`` and ``status``.
    """
    spark = raw_df.sparkSession
    classified_df = classify_returns(raw_df)
    # Clean rows are stored typed, so null out their raw text to shrink the cached micro-batch.
    classified_df = classified_df.withColumn(
        "raw", F.when(~has_status("clean"), F.col("raw"))
    )
    rejected_schema = filter_rejected(classified_df, ["source_file"]).schema
    clean_table = VersionedTable(
        spark, f"{folder}/clean", filter_clean(classified_df).schema
    )
    quarantine_table = VersionedTable(spark, f"{folder}/quarantine", rejected_schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            clean_table.commit(filter_clean(batch_df), batch_id)
            quarantine_table.commit(
                filter_rejected(batch_df, ["source_file"]), batch_id
            )

    def read_summary() -> DataFrame:
        clean_df = clean_table.all_versions().selectExpr(
            "source_file", "'clean' AS status", "voters"
        )
        rejected_df = quarantine_table.all_versions().select(
            "source_file", "status", parse_integer("voters")
        )
        grouped = clean_df.union(rejected_df).groupBy("source_file", "status")
        return grouped.agg(F.count("*").alias("row_count"), *sums("voters")).fillna(0)

    return Consumer(
        spark, classified_df.writeStream.foreachBatch(write_batch), folder, read_summary
    )
