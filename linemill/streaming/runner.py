"""File stream sources, sinks and a runner for streaming queries.

Each sink stores its checkpoint inside its output directory. Rerunning a job on the same target
therefore resumes it, and the checkpoint cannot be accidentally separated from the data.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from linemill.scratch import create_scratch_dir
from linemill.session import limit_listing_parallelism
from linemill.sources.archive import with_file_names

_PROGRESS = "_progress"
_POLL_INTERVAL_SECONDS = 1

_log = logging.getLogger(__name__)


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream text files under ``path`` as rows of ``file_name`` and ``line``."""
    with limit_listing_parallelism(spark):
        lines = _build_stream_reader(spark, files_per_batch).text(path)
    return with_file_names(lines, path).selectExpr("file_name", "value AS line")


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files as they arrive under ``path``."""
    return _build_stream_reader(spark, files_per_batch).schema(schema).parquet(path)


def replay(df: DataFrame, n_batches: int = 3) -> DataFrame:
    """Replay a stored table as a stream of about ``n_batches`` micro-batches to backfill a job."""
    spark = df.sparkSession
    staging_dir = f"{create_scratch_dir(spark, 'replay')}/files"
    rows_per_batch = math.ceil(df.count() / n_batches)
    df.write.option("maxRecordsPerFile", rows_per_batch).parquet(staging_dir)
    n_files = len(spark.read.schema(df.schema).parquet(staging_dir).inputFiles())
    return read_parquet_stream(
        spark, staging_dir, df.schema, math.ceil(n_files / n_batches)
    )


def file_sink(stream: DataFrame, path: str, *partition_cols: str) -> DataStreamWriter:
    """Build an exactly-once Parquet append writer, partitioned by ``partition_cols``."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_cols)
    )
    return writer.option("checkpointLocation", f"{path}/{_PROGRESS}")


def read_sink(stream: DataFrame, path: str) -> DataFrame:
    """Read the rows of ``stream`` committed by its ``file_sink`` at ``path``."""
    return (
        stream.sparkSession.read.schema(stream.schema)
        .parquet(path)
        .select(*stream.columns)
    )


def foreach_batch_sink(
    stream: DataFrame, path: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch(df, batch_id)`` for each micro-batch.

    The last batch may be reprocessed after a restart.
    """
    writer = stream.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{path}/{_PROGRESS}")


def run_streams(*writers: DataStreamWriter, every: str | None = None) -> None:
    """Run streams concurrently until all available input is processed.

    If ``every`` is a trigger interval such as ``"5 minutes"``, run indefinitely instead. If one
    stream fails, all are stopped. Each batch's row count, duration and observed metrics are logged.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    last_logged: dict[StreamingQuery, int] = {}
    try:
        for writer in writers:
            last_logged[writer.trigger(**trigger).start()] = -1
        while last_logged:
            for query, batch_id in list(last_logged.items()):
                terminated = query.awaitTermination(_POLL_INTERVAL_SECONDS)
                last_logged[query] = _log_batch_progress(query, after=batch_id)
                if terminated:
                    del last_logged[query]
    finally:
        for query in last_logged:
            query.stop()


def _log_batch_progress(query: StreamingQuery, after: int) -> int:
    """Log completed, non-empty batches with an ID above ``after``; return the last logged ID."""
    for progress in query.recentProgress if _log.isEnabledFor(logging.INFO) else ():
        if progress.batchId > after and progress.numInputRows:
            after = progress.batchId
            metrics = {
                "rows": progress.numInputRows,
                "milliseconds": progress.batchDuration,
            }
            for observed in progress.observedMetrics.values():
                metrics.update(observed.asDict())
            _log.info("stream %s, batch %d: %s", query.id, after, metrics)
    return after


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # Raise maxFileAge: by default Spark ignores files over a week older than the newest one seen.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
