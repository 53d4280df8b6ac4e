import os

import pytest

from shoplens.session import build_session
from shoplens.sources.reports import OutputFolder
from shoplens.sources.store import BatchStore
from tests.frames import FrameFactory
from tests.shops import generate_edge_case_tables, write_raw_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "shoplens tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # Test jobs are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xms2g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def make(spark) -> FrameFactory:
    return FrameFactory(spark)


@pytest.fixture
def out(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path))


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so that small shuffles behave like large ones."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that injects a one-time failure just before a given batch commits."""
    original_commit = BatchStore.commit

    def inject_failure(folder: str, version: int) -> None:
        def failing_commit(store: BatchStore, **progress) -> None:
            if (store.folder, store.version + 1) == (folder, version):
                monkeypatch.setattr(BatchStore, "commit", original_commit)
                raise InterruptedError("stopped for the test")
            original_commit(store, **progress)

        monkeypatch.setattr(BatchStore, "commit", failing_commit)

    return inject_failure


@pytest.fixture(scope="session")
def small_shop() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """Return the path of a dataset large enough to evaluate model and estimate accuracy."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_shop() -> str:
    """Return the path of a dataset with enough customers to evaluate accuracy on a single year."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory, awkward_rows) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_raw_tables(tmp_path_factory.mktemp("empty"))
