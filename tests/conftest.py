"""Shared fixtures: one local Spark session and the folder of stored test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def tables_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, from ``TEST_DATA_DIR``."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("localmatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="localmatch-test-")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(spark) -> str:
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001(spark) -> str:
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd(spark) -> str:
    return os.path.join(tables_root(), "odd")
