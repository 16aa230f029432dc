"""Stateful deduplication over a stream's entire history."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linemill.session import (
    session_settings,
    enable_pickle_by_value,
    get_shuffle_partitions,
)

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def use_rocksdb_state_store(
    spark: SparkSession, n_partitions: int | None = None
) -> AbstractContextManager[None]:
    """Store state in RocksDB instead of on the heap for streams started in this context.

    ``n_partitions`` defaults to the session's shuffle partition count and cannot be changed after
    a stream's first run.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the state row count would cost an extra lookup per insert.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": n_partitions or get_shuffle_partitions(spark),
    }
    return session_settings(spark, settings)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, regardless of how far apart duplicates arrive.

    Streaming deduplication shuffles every row without partial aggregation, so a heavily duplicated
    row would skew one partition. To avoid this, each task drops exact duplicates map-side first.
    """
    enable_pickle_by_value()
    return stream.mapInArrow(_deduplicate_within_batches, stream.schema).dropDuplicates(
        list(keys)
    )


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).cast(batch.schema).to_batches()
