"""Fixtures for the training-data operator tests."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from linemill.session import session_settings

settings.register_profile(
    "repeatable",
    derandomize=True,
    database=None,
    deadline=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("repeatable")


@pytest.fixture
def spark(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the shared session with fewer shuffle partitions, since the test corpora are tiny."""
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield spark
