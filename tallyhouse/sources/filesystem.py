"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

import logging
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

ARCHIVE_FOLDER = "_superseded"
_STAGING_PREFIX = "_incoming-"


class Folder:
    """A handle to a folder that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._context = spark.sparkContext
        self._conf = self._context._jsc.hadoopConfiguration()
        self._path_class = self._hadoop_class("Path")
        self._fs = self._path_class(path).getFileSystem(self._conf)

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._locate(name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._locate(""))

    def read_text(self, name: str) -> str | None:
        """Read a small text file, or return ``None`` if it does not exist."""
        if not self.has(name):
            return None
        with closing(self._fs.open(self._locate(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        with self.staging() as staged:
            with closing(self._fs.create(self._locate(staged))) as stream:
                stream.write(bytearray(text.encode()))
            self.replace_file(staged, name)

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob, which may span several folder levels."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._locate(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def move(self, source: str, target: str) -> None:
        """Rename an entry, raising ``FileExistsError`` if the target already exists."""
        destination = self._locate(target)
        if self._fs.exists(destination):
            raise FileExistsError(self.child(target))
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._locate(source), destination):
            raise OSError(
                f"could not rename {self.child(source)} to {self.child(target)}"
            )

    def archive(self, name: str) -> None:
        """Move an entry, if it exists, under ``_superseded/``, where Spark's readers ignore it."""
        if self.has(name):
            archive_path = (
                f"{ARCHIVE_FOLDER}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}/{name}"
            )
            self.move(name, archive_path)
            log.info("kept the earlier %s as %s", name, self.child(archive_path))

    def replace_folder(self, source: str, target: str) -> None:
        """Rename a folder, archiving any existing target.

        Folders cannot be swapped atomically, so the new one is first moved to a staging name that
        ``stand_in`` can find. If a crash interrupts the swap, the next replacement completes it.
        """
        if pending := self.stand_in(target):
            self.move(pending, target)
        if self.has(target):
            self.archive(_STAGING_PREFIX + target)
            self.move(source, _STAGING_PREFIX + target)
            self.archive(target)
            source = _STAGING_PREFIX + target
        self.move(source, target)

    def stand_in(self, name: str) -> str | None:
        """Return the staged replacement for ``name`` if one exists and ``name`` is missing."""
        return (
            _STAGING_PREFIX + name
            if not self.has(name) and self.has(_STAGING_PREFIX + name)
            else None
        )

    def replace_file(self, source: str, target: str) -> None:
        """Rename a file, atomically overwriting any existing target."""
        if not self.has(target):
            self.move(source, target)
            return
        option_class = self._hadoop_class("Options$Rename")
        options = self._context._gateway.new_array(option_class, 1)
        options[0] = option_class.OVERWRITE
        file_context = self._hadoop_class("FileContext").getFileContext(
            self._fs.getUri(), self._conf
        )
        file_context.rename(self._locate(source), self._locate(target), options)

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique hidden staging name, and delete anything left under it on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._path_class(self.child(name))

    def _hadoop_class(self, name: str):
        return getattr(self._context._jvm, f"org.apache.hadoop.fs.{name}")
