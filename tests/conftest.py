"""Fixtures shared by all tests."""

from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from callsweep.session import build_local_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST; results must not depend on the time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
    }
    return build_local_session(8, settings)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict], None]) -> None:
    """Apply ``LARGE_DATA_SETTINGS`` for the duration of one test."""
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture
def passes_over(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Callable[[str], int]:
    """Return a function that counts the test's Spark actions so far that read from a directory."""
    action_inputs = []

    def track_action(cls: type, name: str) -> None:
        action = getattr(cls, name)

        def wrapper(self, *args, **kwargs):
            action_inputs.append(
                (self._df if cls is DataFrameWriter else self).inputFiles()
            )
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, name, wrapper)

    for name in ("parquet", "text"):
        track_action(DataFrameWriter, name)
    for name in ("collect", "count", "isEmpty"):
        track_action(type(spark.range(0)), name)
    return lambda directory: sum(
        any(directory in file for file in files) for files in action_inputs
    )


@pytest.fixture
def tables(tmp_path) -> Callable[..., str]:
    """Return a function that writes tables passed as keyword arguments and returns their directory."""
    return partial(write_tables, tmp_path / "data")


@pytest.fixture
def output(tmp_path) -> str:
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))
