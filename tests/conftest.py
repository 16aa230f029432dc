"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linemill.operators.skew import MIN_SLICE_ROWS_SETTING
from linemill.session import build_session, session_settings
from tests.event_log import EventLog
from tests.odd_tables import odd_tables, write_tables

_TEST_SPARK_CONFIG = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.sql.codegen.cache.maxEntries": "5000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        # Retry failed tasks once to mimic a cluster.
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to expose time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
        **EventLog.settings(tmp_path_factory.mktemp("events")),
        **_TEST_SPARK_CONFIG,
    }
    session = build_session("linemill-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force large-input code paths by disabling auto-broadcast and using tiny skew slices."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": -1, MIN_SLICE_ROWS_SETTING: 1}
    with session_settings(spark, settings):
        yield


@pytest.fixture
def many_tasks(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles still produce many output files."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(tmp_path_factory.mktemp("odd-tables"), odd_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty-tables"), {})


@pytest.fixture(params=["sample tables", "odd tables"])
def data_dir(request: pytest.FixtureRequest, data_root: Path, odd_dir: Path) -> Path:
    return data_root / "sf0.01" if request.param == "sample tables" else odd_dir
