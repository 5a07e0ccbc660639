"""Shared pytest fixtures for the local Spark session and test datasets."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tallyhouse.session import session_builder
from tallyhouse.sources.filesystem import ARCHIVE_FOLDER, Folder
from tests import awkward
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("tallyhouse-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable broadcast joins and partition coalescing to exercise the large-data code paths."""
    configure(
        {
            "spark.tallyhouse.broadcastBytes": "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def crash_before_rename(monkeypatch):
    """Return a context manager that injects and expects a crash before a rename to ``*suffix``."""
    original_move = Folder.move

    @contextmanager
    def inject_crash(suffix):
        def move_or_raise(folder, source, target):
            if folder.child(target).endswith(suffix) and not target.startswith(
                ARCHIVE_FOLDER
            ):
                raise InterruptedError
            original_move(folder, source, target)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Folder, "move", move_or_raise)
            yield

    return inject_crash


@pytest.fixture(scope="session")
def sample_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tiny_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward.make_tables())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_data(request):
    """Parametrize over the sample, edge-case (with large-data settings) and empty datasets."""
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_data")
