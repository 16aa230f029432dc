"""Helpers to build a Spark session and read or temporarily override its settings."""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

MIN_TASK_BYTES = 1024 * 1024


def build_session(
    app_name: str = "linemill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on this tuning."""
    config = {**_DEFAULT_CONFIG, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Override SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core instead of one per directory."""
    parallelism = spark.sparkContext.defaultParallelism
    return session_settings(spark, {_LISTING_PARALLELISM_KEY: parallelism})


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(
    spark: SparkSession, n_bytes: int, min_partitions: int = 1
) -> int:
    """Estimate a partition count from the data size, capped at ``get_shuffle_partitions``.

    Use this where Spark cannot choose the count adaptively at runtime.
    """
    return min(
        max(math.ceil(n_bytes / MIN_TASK_BYTES), min_partitions),
        get_shuffle_partitions(spark),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return get_conf_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return the value of a size setting, such as ``128m``, in bytes."""
    setting = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def enable_pickle_by_value() -> None:
    """Pickle this package's Python functions by value so that they ship with each task.

    Executors then do not need the package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
