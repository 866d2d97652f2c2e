"""Shared fixtures: a local Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from shelfspark import DataFolder, Store, build_session
from tests.helpers import write_data_folder
from tests.messy_data import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Small tasks would otherwise spend most of their time zeroing large memory pages.
            "spark.buffer.pageSize": "1m",
            # Allow sessions to share Spark's generated code.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_data_folder("sf0.001")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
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
def many_partitions(configure):
    """Disable AQE partition coalescing so that small inputs exercise partition boundaries."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def messy() -> dict[str, list[tuple]]:
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(messy, tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("messy"), messy, files=2)


@pytest.fixture(scope="session")
def doubled_links_dir(messy, tmp_path_factory) -> str:
    tables = {**messy, "work_authors": 2 * messy["work_authors"]}
    return write_data_folder(tmp_path_factory.mktemp("doubled"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def messy_store(spark, messy_dir, tmp_path) -> Store:
    """A store initialized from the messy catalogue, at a path that requires URI escaping."""
    return Store(spark, str(tmp_path / "my store+é")).start_from(
        DataFolder(spark, messy_dir)
    )
