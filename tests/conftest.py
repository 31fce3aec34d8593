from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from millrace.session import build_session
from millrace.sources.databases import URL_SETTING, Database


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        # Retry a failed task once, to mimic task retries on a cluster.
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Deliberately far from UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("millrace-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing so shuffles keep all their partitions, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def database(spark, tmp_path):
    """Provide a fresh in-memory Derby database, with its JDBC URL set in the session config."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    spark.conf.set(URL_SETTING, f"jdbc:derby:memory:{tmp_path.name};create=true")
    yield Database.from_settings(spark)
    spark.conf.unset(URL_SETTING)
