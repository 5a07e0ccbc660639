"""Plans for publishing returns as messages and consuming them as streams.

Each consumer processes all available data and then stops. Rerunning it with the same
``output_dir`` resumes from its checkpoint.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import stream
from tallyhouse.operators import routing
from tallyhouse.operators.regions import FALLBACK_REGION
from tallyhouse.plans import inputs
from tallyhouse.schema import MESSAGE_KEYS, PARTITION_KEYS
from tallyhouse.sources.datasets import stream_table, table_path
from tallyhouse.sources.message_log import FolderLog
from tallyhouse.streaming import ingest, replay, reports, totals
from tallyhouse.workspace import new_scratch_path


def provinces_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each region's provinces, to check whether its topic has enough partitions."""
    trimmed = inputs.load_trimmed_returns(spark, data_dir)
    regions = inputs.load_regions(spark, data_dir)
    return routing.list_provinces(routing.get_first_occurrences(trimmed, regions))


def partition_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the topic and partition of each province, preserving existing routes."""
    raw = inputs.load_raw_returns(spark, data_dir)
    regions = inputs.load_regions(spark, data_dir)
    return stream.store_routes(raw, regions, output_dir or new_scratch_path(spark))


def publish_returns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all returns to the message log in ``output_dir`` and read the log back."""
    target_dir = output_dir or new_scratch_path(spark)
    log = FolderLog(f"{target_dir}/log")
    stream.publish(
        inputs.load_raw_returns(spark, data_dir),
        inputs.load_regions(spark, data_dir),
        log,
        target_dir,
    )
    return log.read(spark).selectExpr(
        "return_id", *PARTITION_KEYS, "string(payload) AS payload"
    )


def stream_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all returns, then consume the log and build the per-topic report."""
    target_dir = output_dir or new_scratch_path(spark)
    returns_path = table_path(data_dir, inputs.RETURNS_TABLE)
    registry_path = table_path(data_dir, "registry_pages")
    return stream.run_stream_job(
        spark, returns_path, registry_path, f"{target_dir}/log", target_dir
    )


def consume_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consume the dataset's message log and build the per-topic report."""
    messages, assignments = inputs.load_subscription(spark, data_dir)
    return stream.consume(
        messages, assignments, output_dir or new_scratch_path(spark), "return_messages"
    )


def stream_partition_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running totals and the consumer offset for each assigned partition."""
    messages, assignments = inputs.load_subscription(spark, data_dir)
    return totals.maintain_partition_totals(
        messages, assignments, output_dir or new_scratch_path(spark)
    ).drain()


def stream_count_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track vote count progress in 15-minute windows."""
    messages, assignments = inputs.load_subscription(spark, data_dir)
    return totals.maintain_count_progress(
        messages, assignments, output_dir or new_scratch_path(spark)
    ).drain()


def stream_decode_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode accepted messages and store them as typed returns."""
    messages, assignments = inputs.load_subscription(spark, data_dir)
    return ingest.ingest_decoded_returns(
        messages, assignments, output_dir or new_scratch_path(spark)
    ).drain()


def stream_dead_letters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store dead letters with their rejection reason, so they can be repaired and replayed."""
    messages, assignments = inputs.load_subscription(spark, data_dir)
    dead_letters = ingest.dead_letters(
        messages, assignments, output_dir or new_scratch_path(spark)
    ).drain()
    return dead_letters.selectExpr(
        *MESSAGE_KEYS, "reason", "hex(payload) AS payload_hex"
    )


def replay_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fallback: str | None = FALLBACK_REGION,
) -> DataFrame:
    """Repair and republish messages that were rejected because of transport errors."""
    messages, assignments = inputs.load_subscription(spark, data_dir)
    target_dir = output_dir or new_scratch_path(spark)
    return replay.republish_dead_letters(
        messages, assignments, target_dir, fallback
    ).drain()


def stream_deduplicated_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the per-topic report, deduplicating messages published more than once."""
    messages, assignments = inputs.load_subscription(spark, data_dir)
    return reports.maintain_deduplicated_report(
        messages, assignments, output_dir or new_scratch_path(spark)
    ).drain()


def stream_corrected_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the per-topic report, replacing a town's earlier figures with its recount."""
    messages, assignments = inputs.load_subscription(spark, data_dir)
    return reports.maintain_corrected_report(
        messages, assignments, output_dir or new_scratch_path(spark)
    ).drain()


def stream_validated_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the per-topic report with balance and nonzero checks, alerting on each violation."""
    messages, assignments = inputs.load_subscription(spark, data_dir)
    return reports.maintain_validated_report(
        messages, assignments, output_dir or new_scratch_path(spark)
    ).drain()


def stream_recovered_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the recovered report as returns arrive and province ratios change."""
    raw = stream_table(spark, data_dir, inputs.RETURNS_TABLE)
    regions = inputs.load_regions(spark, data_dir)
    return totals.maintain_recovered_totals(
        raw, regions, output_dir or new_scratch_path(spark)
    ).drain()
