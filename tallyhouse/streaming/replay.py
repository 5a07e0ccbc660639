"""Repair and republish messages that were corrupted in transit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.messages import (
    validate_messages,
    get_rejected_messages,
    repair_payloads,
)
from tallyhouse.schema import FIELDS, MESSAGE_KEYS
from tallyhouse.sources.message_log import FolderLog
from tallyhouse.sources.tables import VersionedTable
from tallyhouse.streaming.consumer import Consumer, to_batch_session
from tallyhouse.workspace import broadcast_if_small, checkpoint

_REPLAY_RESULT_COLUMNS = (*MESSAGE_KEYS, "reason", "replay_topic", "outcome")


def attempt_replay(
    rejected_df: DataFrame, assignment_df: DataFrame, fallback_topic: str | None
) -> DataFrame:
    """Repair and revalidate messages, adding ``replay_topic``, ``repaired`` and ``outcome``.

    Topics with no assigned partitions are rerouted to ``fallback_topic``, if given. ``repaired``
    holds the repaired payload. ``outcome`` is 'replayed' on success, with the typed fields
    populated; otherwise it is the reason the repaired message was rejected.
    """
    topics_df = broadcast_if_small(
        assignment_df.selectExpr("topic", "topic AS known_topic").distinct()
    )
    rerouted_df = rejected_df.join(topics_df, "topic", "left").select(
        F.struct("topic", "reason", "payload").alias("original"),
        F.coalesce("known_topic", F.lit(fallback_topic or None), "topic").alias(
            "topic"
        ),
        "partition_no",
        "msg_offset",
        "payload",
    )
    return validate_messages(repair_payloads(rerouted_df), assignment_df).selectExpr(
        "original.*",
        "partition_no",
        "msg_offset",
        "topic AS replay_topic",
        "payload AS repaired",
        "coalesce(reason, 'replayed') AS outcome",
        *FIELDS,
    )


def republish_dead_letters(
    messages_df: DataFrame,
    assignment_df: DataFrame,
    folder: str,
    fallback_topic: str | None,
) -> Consumer:
    """Publish repaired messages to ``replay_log`` and write unrecoverable ones to ``dead_letters``.

    The replay log assigns new offsets, preserving the original offset order within a micro-batch.
    Its messages are also stored as typed rows in ``replayed``. The result unions both tables.
    """
    spark = messages_df.sparkSession
    attempts_df = attempt_replay(
        get_rejected_messages(messages_df, assignment_df), assignment_df, fallback_topic
    )
    typed_columns = [*_REPLAY_RESULT_COLUMNS, *FIELDS]
    raw_columns = [*_REPLAY_RESULT_COLUMNS, "payload"]
    replayed_table = VersionedTable(
        spark, f"{folder}/replayed", attempts_df.select(typed_columns).schema
    )
    dead_letter_table = VersionedTable(
        spark, f"{folder}/dead_letters", attempts_df.select(raw_columns).schema
    )
    replay_log = FolderLog(f"{folder}/replay_log", gapless=True)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(to_batch_session(spark, batch_df))
        repaired_df = batch_df.filter("outcome = 'replayed'")
        outgoing_df = repaired_df.selectExpr(
            "replay_topic AS topic",
            "partition_no",
            "repaired AS payload",
            "msg_offset AS original_offset",
            "topic AS original_topic",
        )
        replay_log.append_numbered(
            outgoing_df, f"batch{batch_id}", ["original_offset", "original_topic"]
        )
        replayed_table.commit(repaired_df.select(typed_columns), batch_id)
        dead_letter_table.commit(
            batch_df.filter("outcome <> 'replayed'").select(raw_columns), batch_id
        )

    def read_result() -> DataFrame:
        unrecoverable_df = dead_letter_table.all_versions().drop("payload")
        return replayed_table.all_versions().unionByName(
            unrecoverable_df, allowMissingColumns=True
        )

    return Consumer(
        spark, attempts_df.writeStream.foreachBatch(write_batch), folder, read_result
    )
