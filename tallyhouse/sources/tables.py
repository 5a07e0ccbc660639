"""Parquet tables that are staged and committed by rename, so readers never see partial writes."""

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources.filesystem import Folder

_LATEST_POINTER = "_newest"
_METADATA_FILE = "_note.json"


def create_empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. ``limit(0)`` lets Catalyst prune joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)


def replace_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Create or replace the table ``output_dir/name`` with ``df``, and read it back.

    ``partition_by`` lists the partition columns, which must be non-null strings.
    """
    spark = df.sparkSession
    folder = Folder(spark, output_dir)
    with folder.staging() as staged:
        df.write.parquet(folder.child(staged), partitionBy=list(partition_by))
        folder.replace_folder(staged, name)
    stored = spark.read.schema(df.schema).parquet(folder.child(name))
    # Spark reads empty-string partition values back as null.
    return stored.fillna("", list(partition_by)).select(*df.columns)


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return the table's path, or its staged replacement if ``replace_table`` crashed mid-swap."""
    parent, _, name = path.rstrip("/").rpartition("/")
    folder = Folder(spark, parent or ".")
    staged = folder.stand_in(name)
    return folder.child(staged) if staged else path


@dataclass(frozen=True)
class PendingVersion:
    """An uncommitted version, with its staging ``path`` and a small metadata dict in ``note``."""

    number: int
    path: str
    note: dict


class VersionedTable:
    """A table stored as ``version=N`` subfolders, each committed by an atomic rename.

    Supports one writer at a time. Small pointer files, written just before the rename, track the
    latest and labelled versions to avoid listing the full history. Cleanup of superseded versions
    is left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str = ""):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def newest(self) -> int | None:
        """Return the highest committed version, or ``None`` if there is none."""
        try:
            candidates = json.loads(self._folder.read_text(_LATEST_POINTER) or "[]")
        except Py4JJavaError:
            # On some file systems, a read can race with the pointer file being replaced.
            candidates = []
        if not candidates:
            candidates = [
                int(name.partition("=")[2]) for name in self._folder.glob("version=*")
            ]
        return max(filter(self._has, candidates), default=None)

    def version_of(self, label: str) -> int | None:
        """Return the version committed with ``label``, if any."""
        version = json.loads(self._folder.read_text(f"_labels/{label}") or "null")
        return version if self.note(version).get("label") == label else None

    def note(self, version: int | None) -> dict:
        """Return a version's metadata, or an empty dict if it has none or does not exist."""
        return json.loads(
            self._folder.read_text(f"version={version}/{_METADATA_FILE}") or "{}"
        )

    def path_of(self, version: int) -> str:
        """Return the path of a version's folder."""
        return self._folder.child(f"version={version}")

    @contextmanager
    def draft(
        self, version: int | None = None, label: str | None = None
    ) -> Iterator[PendingVersion]:
        """Stage the given or next version, and commit it if the ``with`` block succeeds."""
        latest_version = self.newest()
        if version is None:
            version = 0 if latest_version is None else latest_version + 1
        with self._folder.staging() as staged:
            pending = PendingVersion(
                version, self._folder.child(staged), {"label": label} if label else {}
            )
            yield pending
            if pending.note:
                self._folder.write_text(
                    f"{staged}/{_METADATA_FILE}", json.dumps(pending.note)
                )
            if label:
                self._folder.write_text(f"_labels/{label}", json.dumps(version))
            self._folder.write_text(
                _LATEST_POINTER, json.dumps([version, latest_version])
            )
            self._folder.move(staged, f"version={version}")

    def commit(
        self, df: DataFrame, version: int | None = None, label: str | None = None
    ) -> None:
        """Commit ``df`` as the given or next version.

        An explicit ``version`` or ``label`` is written only once, which makes replays idempotent.
        """
        if not self._has(self.version_of(label) if label else version):
            with self.draft(version, label) as pending:
                df.write.parquet(pending.path)

    def latest(self) -> DataFrame:
        """Read the latest version, for tables where each version is a full snapshot."""
        return self.all_versions([self.newest()])

    def all_versions(self, versions: Iterable[int | None] | None = None) -> DataFrame:
        """Read the union of all versions, or only the given ones, for append-only tables."""
        if versions is None:
            paths = [] if self.newest() is None else [self._folder.path]
        else:
            paths = [
                self.path_of(version) for version in versions if self._has(version)
            ]
        if not paths:
            return create_empty_table(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).drop("version")

    def _has(self, version: int | None) -> bool:
        return version is not None and self._folder.has(f"version={version}")
