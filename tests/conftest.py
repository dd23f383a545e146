"""Shared fixtures for the Spark session and input tables."""

import os
from pathlib import Path

import pytest

from loanmart.session import start_session
from tests.odd_tables import generate_edge_case_rows
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a Spark session that uses a time zone far from UTC and retries failed tasks once."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # On small datasets, the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = start_session("local[*,2]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return the input directories for each sample scale factor, edge cases, and empty tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    samples_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{scale: str(samples_dir / scale) for scale in ("sf0.001", "sf0.01", "sf0.1")},
        "odd": write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
