"""Helpers for document tables and the intermediate tables derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.scratch import create_scratch_dir
from linemill.session import session_settings

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Return a ``key`` for joining results back to documents, even if ids are null or duplicated.

    Rows with the same id and text share a key. The id is available as ``key.doc_id``.
    """
    return F.struct("doc_id", F.hash("text").alias("text_hash")).alias("key")


def key_by_document(documents: DataFrame) -> DataFrame:
    """Return each document's ``key``, nesting its columns in ``row`` to avoid name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def save(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as compressed Parquet on shared storage and read it back.

    Unlike a checkpoint, the table is compact and supports column pruning. Upstream shuffle files
    are released immediately, so a pipeline only needs enough disk space for its largest step.
    """
    path = create_scratch_dir(df.sparkSession, label)
    options = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
    with session_settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: "true"}):
        df.write.options(**options).mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_distinct_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return a deterministic sample of at most ``limit`` distinct rows. Intended for narrow rows."""
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Prefilter, or every task would send ``limit`` rows to the single task that selects the sample.
    candidates_df = df.filter(sample_key * df.count() <= 2 * limit)
    return candidates_df.distinct().orderBy(sample_key, *df.columns).limit(limit)
