"""Shared pytest fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest

from farehouse.plans.catalog import QUERIES
from farehouse.session import build_session
from farehouse.warehouse.layout import Warehouse
from tests.awkward import write_edge_case_dataset
from tests.comparison import to_tuples
from tests.samples import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module", params=["sf0.001", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    """Parametrize tests over a small standard dataset and the edge-case dataset."""
    return awkward_dir if request.param == "awkward" else f"{data_root}/{request.param}"


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def source(tmp_path) -> str:
    return str(tmp_path / "source")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def worked(spark, tmp_path):
    """Return a function that runs a query on sample trips, asserts its rows are unique and returns them as a set."""

    def run_query(name: str, **tables) -> set[tuple]:
        rows = to_tuples(QUERIES[name](spark, write_dataset(tmp_path, **tables)))
        assert len(set(rows)) == len(rows)
        return {
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        }

    return run_query
