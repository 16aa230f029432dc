"""Intermediate results checkpointed to shared storage so that they survive executor loss."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from linemill.session import (
    MIN_TASK_BYTES,
    get_broadcast_threshold,
    estimate_num_partitions,
)
from linemill.sources import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_WORD_BYTES = 8


@dataclass(frozen=True)
class MaterializedResult:
    """A checkpointed DataFrame and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    n_bytes: int
    measures: dict[str, Any]

    @property
    def fits_broadcast(self) -> bool:
        """Whether the measured size is within the session's broadcast threshold."""
        return self.n_bytes <= get_broadcast_threshold(self.rows.sparkSession)

    @property
    def packed(self) -> DataFrame:
        """The DataFrame coalesced according to its size, to avoid small partitions."""
        return self.rows.coalesce(max(math.ceil(self.n_bytes / MIN_TASK_BYTES), 1))

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it fits, or a sort-merge join hint otherwise.

        The hint overrides Spark's size estimate. In a sort-merge join, both sides read directly
        from a shuffle, so Spark can split skewed partitions.
        """
        return self.packed.hint("broadcast" if self.fits_broadcast else "merge")

    @property
    def tasks(self) -> int:
        """The task count for this data size, capped at the session's shuffle partition count."""
        return estimate_num_partitions(self.rows.sparkSession, self.n_bytes)

    def renamed(self, *columns: str) -> MaterializedResult:
        """Return a copy with the columns renamed by position."""
        return replace(self, rows=self.rows.toDF(*columns))


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    A local session falls back to a temporary directory if the setting is missing. On a cluster the
    setting is required, because other nodes cannot access a local directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        if current_dir is None or not filesystem.is_subpath(
            spark, current_dir, configured_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        temp_dir = f"file:{tempfile.mkdtemp(prefix='linemill-')}/scratch"
        filesystem.create_temp_dir(spark, temp_dir)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory on shared storage that lasts until the application ends."""
    path = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    filesystem.create_temp_dir(spark, path)
    return path


def materialize(
    rows: DataFrame | MaterializedResult, **measures: Column
) -> MaterializedResult:
    """Checkpoint ``rows``, collecting the row count, size and named aggregates in the same pass."""
    if isinstance(rows, MaterializedResult):
        return rows
    get_shared_dir(rows.sparkSession)
    observation = Observation()
    checkpointed_df = rows.observe(
        observation,
        F.count("*").alias("_count"),
        F.sum(_estimate_row_bytes(rows)).alias("_bytes"),
        *(measure.alias(name) for name, measure in measures.items()),
    ).checkpoint()
    metrics = observation.get
    return MaterializedResult(
        checkpointed_df, metrics.pop("_count"), metrics.pop("_bytes") or 0, metrics
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block, preserving the partitioning.

    This is only an optimization: partitions lost with an executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate a row's in-memory size: one word per value, plus any variable-length data."""
    variable_sizes = (
        _variable_length_bytes(rows[i], field.dataType)
        for i, field in enumerate(rows.schema)
    )
    fixed_size = F.lit(_WORD_BYTES * (len(rows.columns) + 1)).cast("long")
    return sum(
        (F.zeroifnull(size) for sizes in variable_sizes for size in sizes), fixed_size
    )


def _variable_length_bytes(value: Column, data_type: DataType) -> Iterator[Column]:
    if isinstance(data_type, (StringType, BinaryType)):
        yield F.octet_length(value)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield F.lit(_WORD_BYTES)
            yield from _variable_length_bytes(value[field.name], field.dataType)
    elif isinstance(data_type, (ArrayType, MapType)):
        yield F.greatest(F.size(value), F.lit(0)) * _WORD_BYTES
        if not isinstance(getattr(data_type, "elementType", None), NumericType):
            yield F.octet_length(value.cast("string"))
