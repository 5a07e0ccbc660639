"""Jobs that write tables for analysis or review. All but ``load_dataset`` return their output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.consolidation import FEEDS, final_results, get_rejected_rows
from tallyhouse.operators.deliveries import Delivery
from tallyhouse.operators.regions import repair_regions
from tallyhouse.operators.reports import female_electors
from tallyhouse.operators.sketches import (
    TOWN_SKETCH_SCHEMA,
    merge_town_sketches,
    build_town_sketches,
)
from tallyhouse.operators.strict import get_rejected_lines
from tallyhouse.operators.towns import get_registered_towns, extract_town_records
from tallyhouse.operators.validation import (
    classify_returns,
    filter_clean,
    filter_rejected,
    trim_names,
)
from tallyhouse.schema import FIELDS
from tallyhouse.sources.registry import read_registry_pages, with_records
from tallyhouse.sources.return_files import read_numbered_lines, read_numbered_returns
from tallyhouse.sources.tables import VersionedTable, replace_table
from tallyhouse.workspace import broadcast_if_small, checkpoint


def load_dataset(
    spark: SparkSession, input_path: str, registry_path: str, data_dir: str
) -> None:
    """Load input files and registry pages into a dataset for the named queries.

    Each delivery overwrites the previous one, and its ``return_id`` values continue the sequence
    from all earlier deliveries. Reloading a delivery reuses its original ids.
    """
    returns = read_numbered_returns(spark, input_path)
    id_offset = _reserve_ids(
        VersionedTable(spark, f"{data_dir}/_loads"), Delivery.of(returns)
    )
    tables = {
        "town_returns": returns.withColumn("return_id", F.col("return_id") + id_offset),
        "return_lines": read_numbered_lines(spark, input_path),
        "registry_pages": read_registry_pages(spark, registry_path),
    }
    for name, df in tables.items():
        replace_table(df, data_dir, f"{name}.parquet")


def _reserve_ids(load_history: VersionedTable, delivery: Delivery) -> int:
    """Return the id offset for a delivery numbered from 1, reserving a range if it is new."""
    if load_history.version_of(delivery.name) is None:
        max_id = load_history.note(load_history.newest()).get("last_id", 0)
        with load_history.draft(label=delivery.name) as draft:
            draft.note.update(ids_before=max_id, last_id=max_id + delivery.last_id)
    return load_history.note(load_history.version_of(delivery.name))["ids_before"]


def store_final_results(
    classified: DataFrame,
    records: DataFrame,
    output_dir: str,
    precedence: Sequence[str] = FEEDS,
) -> DataFrame:
    """Consolidate classified feeds into ``final_results`` and write rejects to ``feed_rejects``."""
    classified = checkpoint(classified)
    results = final_results(classified, records, precedence)
    replace_table(
        get_rejected_rows(classified), output_dir, "feed_rejects", partition_by=["feed"]
    )
    return replace_table(results, output_dir, "final_results")


def store_clean_returns(
    raw_df: DataFrame, regions: DataFrame, output_dir: str
) -> DataFrame:
    """Write typed, valid returns to ``clean_returns``, partitioned by repaired region."""
    clean_df = repair_regions(
        filter_clean(classify_returns(raw_df)), broadcast_if_small(regions)
    )
    electors_f = female_electors().alias("electors_f")
    output_df = clean_df.select("return_id", *FIELDS, electors_f, "region_repaired")
    return replace_table(
        output_df, output_dir, "clean_returns", partition_by=["region"]
    )


def store_quarantine(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write rejected returns with their raw values to ``quarantine``, partitioned by status."""
    rejected = filter_rejected(classify_returns(raw_df), ["return_id", "source_file"])
    return replace_table(rejected, output_dir, "quarantine", partition_by=["status"])


def store_strict_rejects(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write lines rejected by the strict job to ``strict_rejects``, partitioned by reason."""
    return replace_table(
        get_rejected_lines(lines), output_dir, "strict_rejects", ["reason"]
    )


def store_registered_towns(pages: DataFrame, output_dir: str) -> DataFrame:
    """Write ``registry_towns``, saving unparseable pages to ``unreadable_pages`` for refetching."""
    is_unreadable = F.isnull("records")
    parsed = checkpoint(
        with_records(pages).withColumn("body", F.when(is_unreadable, F.col("body")))
    )
    replace_table(
        parsed.filter(is_unreadable).drop("records"), output_dir, "unreadable_pages"
    )
    return replace_table(
        get_registered_towns(extract_town_records(parsed)), output_dir, "registry_towns"
    )


def extend_town_sketches(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Incrementally merge a delivery into ``town_sketches`` without rescanning earlier returns."""
    table = VersionedTable(
        raw_df.sparkSession, f"{output_dir}/town_sketches", TOWN_SKETCH_SCHEMA
    )
    sketches = table.latest().union(build_town_sketches(trim_names(raw_df)))
    table.commit(merge_town_sketches(sketches, "region"))
    return table.latest()
