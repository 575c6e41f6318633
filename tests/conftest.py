from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from breedlens.sources.workspace import Run, Workspace
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Query planning and code generation dominate the runtime on inputs this small.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # A time zone with a fractional-hour UTC offset exposes any dependence on local time.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, tiny_dir) -> str:
    """Create a dataset of synthetic edge-case rows."""
    output_dir = tmp_path_factory.mktemp("awkward")
    return made_up.write_tables(output_dir, tiny_dir, made_up.generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, tiny_dir) -> str:
    """Create a dataset in which all tables are empty except the class map and the models."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tiny_dir, {})


@pytest.fixture
def data_dir(request) -> str:
    """Return the dataset directory selected by indirect parametrization."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def run(workspace) -> Iterator[Run]:
    with workspace.run(7) as active_run:
        yield active_run


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides the session config for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def set_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
