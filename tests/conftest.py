"""Shared Spark session of the test suite.

Input tables are read from ``$TEST_DATA_DIR/sf0.001`` (and ``sf0.01``); the variable
names the folder holding the scale-factor folders.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession
from table_checks import data_root

# Python workers import the library from here when it isn't installed.
ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="assaylake-tests-")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .appName("assaylake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(data_root(), "sf0.01")
