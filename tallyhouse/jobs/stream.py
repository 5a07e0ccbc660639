"""Streaming jobs that publish returns, build reports from messages and ingest files.

The producer and consumer share only the message log and the route table, so they can run
independently. Deliveries are identified by content and published once, so all jobs are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.rounding import Rounding, half_up
from tallyhouse.operators.deliveries import (
    Delivery,
    delivery_metadata_aggregates,
    with_delivery_metadata,
)
from tallyhouse.operators.messages import encode
from tallyhouse.operators.regions import (
    FALLBACK_REGION,
    get_official_regions,
    repair_regions,
)
from tallyhouse.operators.reports import RATIOS, build_report
from tallyhouse.operators.routing import (
    ROUTE_SCHEMA,
    extend_routes,
    get_first_occurrences,
)
from tallyhouse.operators.validation import trim_names
from tallyhouse.sources.message_log import FolderLog, MessageLog, open_log
from tallyhouse.sources.registry import read_registry_pages
from tallyhouse.sources.report_files import (
    STREAM_LAYOUT,
    report_file_name,
    write_report_file,
)
from tallyhouse.sources.return_files import (
    input_stem,
    read_numbered_returns,
    stream_returns,
)
from tallyhouse.sources.tables import VersionedTable
from tallyhouse.streaming.consumer import Consumer
from tallyhouse.streaming.ingest import (
    ingest_message_receipts,
    ingest_validated_returns,
)
from tallyhouse.streaming.totals import Assignment, maintain_partition_totals
from tallyhouse.workspace import (
    MeasuredCheckpoint,
    broadcast_if_small,
    checkpoint_and_measure,
)


def run_stream_job(
    spark: SparkSession,
    input_path: str,
    registry_path: str,
    log_location: str,
    output_dir: str,
    rounding: Rounding = half_up,
    fallback: str | None = FALLBACK_REGION,
) -> DataFrame:
    """Publish all input returns, then consume the log and return the per-topic report."""
    run_producer(spark, input_path, registry_path, log_location, output_dir, fallback)
    return run_consumer(
        spark, log_location, output_dir, input_stem(input_path), rounding
    )


def run_producer(
    spark: SparkSession,
    input_path: str,
    registry_path: str,
    log_location: str,
    output_dir: str,
    fallback: str | None = FALLBACK_REGION,
) -> DataFrame:
    """Publish all input returns, including invalid ones, and return the updated routes."""
    regions = get_official_regions(read_registry_pages(spark, registry_path))
    raw_df = read_numbered_returns(spark, input_path)
    return publish(
        raw_df, regions, open_log(log_location, output_dir), output_dir, fallback
    )


def run_consumer(
    spark: SparkSession,
    log_location: str,
    output_dir: str,
    stem: str = "returns",
    rounding: Rounding = half_up,
) -> DataFrame:
    """Consume the partitions listed in the producer's route table in ``output_dir``."""
    routes = route_table(spark, output_dir)
    if routes.newest() is None:
        raise FileNotFoundError(f"no producer has stored its routes in {output_dir}")
    messages = open_log(log_location, output_dir).subscribe(routes.latest())
    return consume(messages, routes.latest, output_dir, stem, rounding)


def run_relay_job(
    spark: SparkSession,
    input_path: str,
    registry_path: str,
    log_folder: str,
    output_dir: str,
    fallback: str | None = FALLBACK_REGION,
) -> DataFrame:
    """Publish a delivery with contiguous offsets and return all messages received so far."""
    regions = get_official_regions(read_registry_pages(spark, registry_path))
    message_log = FolderLog(log_folder, gapless=True)
    publish(
        read_numbered_returns(spark, input_path),
        regions,
        message_log,
        output_dir,
        fallback,
    )
    return create_relay_consumer(spark, message_log, output_dir).drain()


def create_relay_consumer(
    spark: SparkSession, message_log: FolderLog, output_dir: str
) -> Consumer:
    """Create the consumer for ``run_relay_job``. It can start before the first delivery."""
    return ingest_message_receipts(
        message_log.subscribe(route_table(spark, output_dir).latest()), output_dir
    )


def run_ingest_job(
    spark: SparkSession, input_path: str, output_dir: str, line_end: str | None = None
) -> DataFrame:
    """Ingest files added since the last run, storing valid rows and quarantining the rest."""
    return ingest_validated_returns(
        stream_returns(spark, input_path, line_end), output_dir
    ).drain()


def route_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the versioned route table in ``output_dir``."""
    return VersionedTable(spark, f"{output_dir}/routes", ROUTE_SCHEMA)


def store_routes(
    raw_df: DataFrame,
    regions: DataFrame,
    output_dir: str,
    fallback: str | None = FALLBACK_REGION,
) -> DataFrame:
    """Add a delivery's new routes to the route table, preserving existing partition numbers."""
    table = route_table(raw_df.sparkSession, output_dir)
    _add_routes(table, raw_df, regions, fallback)
    return table.latest()


def publish(
    raw_df: DataFrame,
    regions: DataFrame,
    message_log: MessageLog,
    output_dir: str,
    fallback: str | None = FALLBACK_REGION,
) -> DataFrame:
    """Send each return to its region's topic and its province's partition; return the routes.

    Routes are committed before messages. Both commits are idempotent, keyed by delivery name.
    """
    region_lookup = broadcast_if_small(regions)
    table = route_table(raw_df.sparkSession, output_dir)
    routes = _add_routes(table, raw_df, region_lookup, fallback)
    messages = encode(
        repair_regions(trim_names(raw_df), region_lookup, fallback), routes.lookup
    )
    message_log.append(messages, Delivery.from_facts(routes.facts))
    return table.latest()


def _add_routes(
    table: VersionedTable, raw_df: DataFrame, regions: DataFrame, fallback: str | None
) -> MeasuredCheckpoint:
    """Extend and commit the routes, computing the delivery name in the same scan."""
    aggs = delivery_metadata_aggregates()
    first_seen = get_first_occurrences(
        trim_names(with_delivery_metadata(raw_df)), regions, fallback, **aggs
    )
    routes = checkpoint_and_measure(
        extend_routes(table.latest(), first_seen, **aggs), **aggs
    )
    table.commit(routes.rows.drop(*aggs), label=Delivery.from_facts(routes.facts).name)
    return routes


def consume(
    messages: DataFrame,
    assignment: Assignment,
    output_dir: str,
    stem: str,
    rounding: Rounding = half_up,
) -> DataFrame:
    """Add all available messages to the running totals and write the per-topic report.

    Totals and the checkpoint persist in ``output_dir``, so the next run reads only new messages.
    """
    totals = maintain_partition_totals(messages, assignment, output_dir).drain()
    # There is only one row per topic partition, so aggregate in one task to avoid a shuffle.
    report = build_report(totals.coalesce(1), ["topic"], rounding=rounding)
    name = report_file_name("stream", stem)
    write_report_file(
        report.withColumnRenamed("topic", "region"), output_dir, name, STREAM_LAYOUT
    )
    return report.select("topic", "electors", "electors_m", "electors_f", *RATIOS)
