"""Running totals maintained by stateful streaming aggregations."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import sums
from tallyhouse.operators.messages import get_accepted_messages, decode
from tallyhouse.operators.recovery import finalize_recovery_totals, tally
from tallyhouse.operators.recovery_reports import build_recovered_report
from tallyhouse.operators.regions import repair_regions
from tallyhouse.operators.reports import female_electors
from tallyhouse.operators.validation import classify_returns
from tallyhouse.schema import COUNT_COLUMNS, PARTITION_KEYS
from tallyhouse.streaming.consumer import (
    LARGE_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    Consumer,
    materialize_aggregate,
)
from tallyhouse.workspace import broadcast_if_small

# The consumer's assigned topic partitions, or a callable that returns the current assignment.
Assignment = DataFrame | Callable[[], DataFrame]


def maintain_partition_totals(
    messages_df: DataFrame, assignment: Assignment, folder: str
) -> Consumer:
    """Maintain the ``totals`` table: ten count totals and the last offset per topic partition.

    All partitions in the stream are aggregated and the assignment filters only the result, so a
    partition that is assigned later still includes its full message history.
    """
    keys = list(PARTITION_KEYS)
    is_accepted = F.isnull("fault")
    running_totals_df = (
        decode(messages_df)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(is_accepted).alias("accepted_count"),
            F.max("msg_offset").alias("last_offset"),
            *(
                F.sum(F.when(is_accepted, F.col(name))).alias(name)
                for name in COUNT_COLUMNS
            ),
        )
    )

    def add_female_electors(totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn("electors_f", female_electors())

    consumer = materialize_aggregate(
        running_totals_df, add_female_electors, folder, "totals", SMALL_STATE_SETTINGS
    )

    def read_assigned_totals() -> DataFrame:
        # Both sides have one row per topic partition, so one task can join them without a shuffle.
        totals_df = consumer.result().coalesce(1)
        assignment_df = (
            (assignment() if callable(assignment) else assignment)
            .select(*keys)
            .coalesce(1)
        )
        joined_df = assignment_df.distinct().join(totals_df.hint("merge"), keys, "left")
        return joined_df.fillna(
            0, ["message_count", "accepted_count", *COUNT_COLUMNS, "electors_f"]
        )

    return replace(consumer, result=read_assigned_totals)


def maintain_count_progress(
    messages_df: DataFrame,
    assignment_df: DataFrame,
    folder: str,
    window: str = "15 minutes",
) -> Consumer:
    """Maintain the ``progress`` table: votes per topic and window, with the cumulative yes share.

    No watermark is set because late-arriving votes must always be counted. The state holds one row
    per topic and window.
    """
    timestamped_df = get_accepted_messages(messages_df, assignment_df).filter(
        "sent_at IS NOT NULL"
    )
    windowed_df = timestamped_df.groupBy(
        "topic", F.window("sent_at", window).start.alias("window_start")
    ).agg(F.count("*").alias("message_count"), *sums("voters", "votes_yes", "votes_no"))

    def add_running_share(totals_df: DataFrame) -> DataFrame:
        running_window = Window.partitionBy("topic").orderBy("window_start")
        voters = F.sum("voters").over(running_window)
        votes_yes = F.sum("votes_yes").over(running_window)
        return totals_df.withColumns(
            {
                "running_voters": voters,
                "running_share_yes": F.try_divide(votes_yes, voters),
            }
        )

    return materialize_aggregate(
        windowed_df, add_running_share, folder, "progress", SMALL_STATE_SETTINGS
    )


def maintain_recovered_totals(
    raw_df: DataFrame, regions_df: DataFrame, folder: str
) -> Consumer:
    """Maintain the ``report`` table from clean and repaired returns.

    The state is the recovery aggregate, which stores imputation inputs rather than imputed values.
    Each micro-batch therefore re-estimates earlier rows using the latest ratios.
    """
    region_lookup_df = broadcast_if_small(regions_df)

    def build_current_report(aggregate_df: DataFrame) -> DataFrame:
        return build_recovered_report(
            repair_regions(finalize_recovery_totals(aggregate_df), region_lookup_df)
        )

    return materialize_aggregate(
        tally(classify_returns(raw_df)),
        build_current_report,
        folder,
        "report",
        LARGE_STATE_SETTINGS,
    )
