"""The warehouse's raw layer, which stores every source line unchanged with its file name."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linemill.scratch import materialize
from linemill.session import limit_listing_parallelism
from linemill.sources import filesystem
from linemill.streaming.runner import read_text_stream, file_sink, run_streams

_SCHEMA = "source string, file_name string, line string"


def land_sources(
    spark: SparkSession, sources: Mapping[str, str], raw_layer: str
) -> None:
    """Ingest the text files of each named source directory, unchanged, into the raw layer.

    Each source is read as a file stream that stops once all available files are processed. A rerun
    therefore reads only new files, and resumes an interrupted load without creating duplicates.

    A file is identified by its path relative to the source directory. If that path has already
    been ingested, the file is skipped, even if it now comes from a different directory.
    """
    if not all(name.isidentifier() and not name.startswith("_") for name in sources):
        raise ValueError(
            "a source name is a letter followed by letters, digits and underscores"
        )
    with limit_listing_parallelism(spark):
        run_streams(
            *(
                _build_landing_writer(spark, name, path, raw_layer)
                for name, path in sources.items()
            )
        )


def raw_ingest(
    spark: SparkSession, sources: Mapping[str, str], raw_layer: str
) -> DataFrame:
    """Ingest the sources and return the manifest of the entire raw layer."""
    land_sources(spark, sources, raw_layer)
    return build_manifest(read_raw_layer(spark, raw_layer))


def read_raw_layer(spark: SparkSession, raw_layer: str) -> DataFrame:
    """Read ``source``, ``file_name`` and ``line`` from all committed loads."""
    sources = filesystem.list_dir(spark, raw_layer)
    if not sources:
        raise FileNotFoundError(f"nothing has been landed in {raw_layer}")
    reader = spark.read.schema(_SCHEMA)
    return reduce(
        DataFrame.union, (reader.parquet(f"{raw_layer}/{name}") for name in sources)
    )


def build_manifest(raw_df: DataFrame) -> DataFrame:
    """Compute each file's line count, byte count and order-independent checksum.

    Use these to reconcile the raw layer against the source system.
    """
    return raw_df.groupBy("source", "file_name").agg(
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("line")).alias("n_bytes"),
        F.sum(F.crc32(F.col("line").cast("binary"))).alias("checksum"),
    )


def _build_landing_writer(
    spark: SparkSession, source: str, source_dir: str, raw_layer: str
) -> DataStreamWriter:
    target = f"{raw_layer}/{source}"
    lines = read_text_stream(spark, source_dir)
    # The stream tracks files by full path, which prevents duplicates only while the source
    # directory stays the same.
    if _register_source_dir(spark, source_dir, target) > 1:
        lines = _exclude_ingested_files(lines, target)
    return file_sink(
        lines.select(F.lit(source).alias("source"), "file_name", "line"), target
    )


def _register_source_dir(spark: SparkSession, source_dir: str, target: str) -> int:
    """Register ``source_dir`` for ``target`` and return the number of registered directories."""
    source_uri = filesystem.qualify_path(spark, source_dir)
    registry_dir = f"{target}/_origins"
    entry_path = (
        f"{registry_dir}/{hashlib.sha256(source_uri.encode()).hexdigest()}.json"
    )
    if not filesystem.exists(spark, entry_path):
        filesystem.write_json(spark, entry_path, source_uri)
    return sum(
        name.endswith(".json") for name in filesystem.list_dir(spark, registry_dir)
    )


def _exclude_ingested_files(lines: DataFrame, target: str) -> DataFrame:
    raw_df = lines.sparkSession.read.schema(_SCHEMA).parquet(target)
    ingested_files = materialize(raw_df.select("file_name").distinct())
    return lines.join(ingested_files.for_join, "file_name", "left_anti")
