"""Utilities for materializing intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_SETTING = "spark.tallyhouse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024**2
_ROW_OVERHEAD_BYTES = 32


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a temporary folder. A cluster has to name one.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tallyhouse-")
    if (
        checkpoint_dir is None
        or urlparse(folder).path.rstrip("/") not in checkpoint_dir
    ):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str = "output") -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` and truncate its lineage to avoid recomputing it downstream."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and immediately clean up its upstream shuffle files.

    Otherwise the files remain on executor disks until garbage collection triggers their removal.
    """
    cleanup_settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with changed_settings(df.sparkSession, cleanup_settings):
        # The setting is captured when a DataFrame is created, so create a new one with select.
        return checkpoint(df.select("*"))


def checkpoint_partitioned(df: DataFrame) -> DataFrame:
    """Checkpoint an aggregate, preserving its partitioning so joins on its keys avoid a reshuffle.

    AQE is disabled because checkpointing an adaptive plan loses partitioning and ordering metadata.
    """
    with changed_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(df.select("*"))


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@dataclass(frozen=True)
class MeasuredCheckpoint:
    """A checkpointed DataFrame with its ``row_count``, ``byte_count`` and any extra aggregates."""

    rows: DataFrame
    facts: Row

    @property
    def lookup(self) -> DataFrame:
        """Return the DataFrame with a join hint, broadcasting it only if it is small enough.

        Above ``spark.tallyhouse.broadcastBytes`` a sort-merge join is used instead. This side is
        then a plain scan, which is the plan shape AQE needs to split skewed partitions.
        """
        threshold = self.rows.sparkSession.conf.get(
            BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
        return self.rows.hint(
            "broadcast" if self.facts.byte_count <= int(threshold) else "merge"
        )


def checkpoint_and_measure(df: DataFrame, **aggregates: Column) -> MeasuredCheckpoint:
    """Checkpoint ``df`` and compute its row count, estimated size and the given aggregates."""
    checkpointed_df = checkpoint(df)
    stats_df = checkpointed_df.agg(
        F.expr("count(*) AS row_count"),
        F.expr(
            f"coalesce(sum({_build_row_size_sql(checkpointed_df.schema)}), 0) AS byte_count"
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return MeasuredCheckpoint(checkpointed_df, stats_df.first())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and mark it for broadcast if its estimated size is within the threshold."""
    return checkpoint_and_measure(df).lookup


def _build_row_size_sql(schema: StructType) -> str:
    variable_size_exprs = [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in schema
        if not isinstance(field.dataType, (NumericType, BooleanType))
    ]
    return " + ".join(
        [f"{_ROW_OVERHEAD_BYTES + 8 * len(schema)}L", *variable_size_exprs]
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse and unpersist it on exit. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
