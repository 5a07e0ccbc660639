"""Upsert deliveries into a table of the latest return per town."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import trim_name
from tallyhouse.operators.deliveries import (
    Delivery,
    delivery_metadata_aggregates,
    with_delivery_metadata,
)
from tallyhouse.operators.regions import (
    FALLBACK_REGION,
    get_official_regions,
    repair_regions,
)
from tallyhouse.operators.towns import get_latest_returns
from tallyhouse.operators.validation import (
    classify_returns,
    has_status,
    filter_clean,
    filter_rejected,
)
from tallyhouse.schema import COUNTS_SCHEMA, NAMES_SCHEMA
from tallyhouse.sources.datasets import TABLE_SCHEMAS
from tallyhouse.sources.registry import read_registry_pages
from tallyhouse.sources.tables import VersionedTable, resolve_readable_path
from tallyhouse.workspace import broadcast_if_small, checkpoint


class CurrentReturns:
    """Manage the ``current``, ``set_aside`` and ``merged_ids`` tables in one directory.

    A town's current return is its clean row with the highest ``return_id``. Merges are
    order-independent and idempotent, so an interrupted load can safely be retried.

    Each load writes only its own latest rows, as a layer, and layers are merged on read. A new
    layer is compacted with preceding layers that are less than twice its size, which keeps both
    the layer count and write amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        regions: DataFrame,
        fallback: str | None = FALLBACK_REGION,
    ):
        def open_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(spark, f"{base_dir}/{name}", schema)

        self._regions = broadcast_if_small(regions)
        self._fallback = fallback
        self._current = open_table(
            "current", f"{NAMES_SCHEMA}, return_id bigint, {COUNTS_SCHEMA}"
        )
        self._set_aside = open_table(
            "set_aside", f"{TABLE_SCHEMAS['town_returns']}, status string"
        )
        self._merged_ids = open_table(
            "merged_ids", "return_id bigint, known_digest bigint"
        )

    def merge(self, raw_df: DataFrame) -> None:
        """Upsert the load's clean returns by town and quarantine its rejected rows.

        Raises ``ValueError``, leaving the tables unchanged, if the load reuses an existing
        ``return_id`` with different content.
        """
        classified = classify_returns(
            with_delivery_metadata(raw_df),
            extra_rules={"nameless": trim_name("town") == ""},
        )
        repaired = repair_regions(classified, self._regions, self._fallback)
        is_clean = has_status("clean")
        batch_df = checkpoint(
            repaired.withColumn("raw", F.when(~is_clean, F.col("raw")))
        )
        aggregates = (
            expr.alias(name) for name, expr in delivery_metadata_aggregates().items()
        )
        stats = batch_df.agg(
            F.count_if(is_clean).alias("clean_rows"), *aggregates
        ).first()
        delivery = Delivery.from_facts(stats)
        if self._current.version_of(delivery.name) is not None:
            return

        # Parquet min/max statistics let these scans skip loads outside this id range.
        in_range = F.col("return_id").between(delivery.first_id, delivery.last_id)
        self._claim_ids(
            batch_df, self._merged_ids.all_versions().filter(in_range), delivery
        )
        rejected = filter_rejected(batch_df, ["return_id", "source_file"])
        new_rejects = rejected.join(
            self.set_aside().filter(in_range), "return_id", "left_anti"
        )
        self._set_aside.commit(new_rejects, label=delivery.name)
        self._add_layer(filter_clean(batch_df), stats.clean_rows, delivery)

    def read(self) -> DataFrame:
        """Read the current return for each town."""
        versions = [version for version, _ in self._layers()]
        layers_df = self._current.all_versions(versions)
        return get_latest_returns(layers_df) if len(versions) > 1 else layers_df

    def set_aside(self) -> DataFrame:
        """Read the raw invalid and 'nameless' rows quarantined by all loads, without duplicates."""
        return self._set_aside.all_versions()

    def _claim_ids(
        self, batch_df: DataFrame, existing_ids: DataFrame, delivery: Delivery
    ) -> None:
        batch_ids = batch_df.selectExpr("return_id", "bigint(digest) AS digest")
        conflict = (
            batch_ids.join(existing_ids, "return_id")
            .filter("digest <> known_digest")
            .first()
        )
        if conflict:
            raise ValueError(
                f"return_id {conflict.return_id} was merged before with other content; "
                "load all deliveries into one dataset, so that their ids continue"
            )
        self._merged_ids.commit(
            batch_ids.toDF("return_id", "known_digest"), label=delivery.name
        )

    def _layers(self) -> list[list[int]]:
        """Return the version and row count of each active layer, oldest and largest first."""
        return self._current.note(self._current.newest()).get("layers", [])

    def _add_layer(
        self, clean_df: DataFrame, row_count: int, delivery: Delivery
    ) -> None:
        layers, versions_to_compact = self._layers(), []
        while layers and layers[-1][1] < max(2 * row_count, 1):
            version, layer_row_count = layers.pop()
            versions_to_compact.append(version)
            row_count += layer_row_count
        existing_df = self._current.all_versions(versions_to_compact)
        with self._current.draft(label=delivery.name) as draft:
            get_latest_returns(
                existing_df.union(clean_df.select(*existing_df.columns))
            ).write.parquet(draft.path)
            rows_written = (
                clean_df.sparkSession.read.schema(existing_df.schema)
                .parquet(draft.path)
                .count()
            )
            draft.note["layers"] = [*layers, [draft.number, rows_written]]


def run_merge_job(
    spark: SparkSession,
    table_path: str,
    registry_path: str,
    output_dir: str,
    fallback: str | None = FALLBACK_REGION,
) -> DataFrame:
    """Upsert a batch of returns into the table of each town's current return."""
    regions = get_official_regions(read_registry_pages(spark, registry_path))
    table = CurrentReturns(spark, output_dir, regions, fallback)
    reader = spark.read.schema(TABLE_SCHEMAS["town_returns"])
    table.merge(reader.parquet(resolve_readable_path(spark, table_path)))
    return table.read()
