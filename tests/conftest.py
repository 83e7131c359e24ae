"""Shared fixtures for the Spark session and the test data folders."""

import os
from pathlib import Path

import pytest

from tallyard.session import build_session
from tests.dirty_tables import generate_dirty_tables
from tests.tables import append_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        # Generated code that is too large to compile must fail a test, not just run slowly.
        "spark.sql.codegen.fallback": "false",
        # The tests run many tiny jobs, for which the JVM's optimising compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configured(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_settings = {}

    def configure(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield configure
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_folder():
    """Return the path to the smallest sample release."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def dirty_folder(tmp_path_factory):
    """Generate a small release with frequent data quality issues of every kind."""
    return append_tables(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )
