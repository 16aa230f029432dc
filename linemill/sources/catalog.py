"""Warehouse tables in the session catalog. Names may be qualified as ``database.table``."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.formats import NULL_MARKER
from linemill.scratch import create_scratch_dir
from linemill.session import session_settings
from linemill.sources import filesystem

# For catalog tables Spark honours this only as a session setting, not as a write option.
_OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"

# A shuffle is not worth its cost when each task writes at most this many files.
_MAX_FILES_PER_TASK = 8


class BucketSpec(NamedTuple):
    """Hash bucketing on ``key``, which assigns equal keys to the same bucket."""

    key: str
    number: int


@dataclass(frozen=True)
class StorageSpec:
    """A table's file format and layout. Partition columns are part of the table's schema."""

    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    buckets: BucketSpec | None = None


PARQUET = StorageSpec()
TEXT_LINES = StorageSpec("text")


def delimited_text_storage(
    separator: str, quote: str = "", partition_by: Sequence[str] = ()
) -> StorageSpec:
    """Return a delimited text storage spec that preserves whitespace and writes nulls as ``\\N``.

    Empty fields are also read as null. Storing empty strings requires a ``quote`` character.
    """
    options = {
        "sep": separator,
        "quote": quote,
        "nullValue": NULL_MARKER,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return StorageSpec("csv", options, partition_by)


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist. Its managed tables are stored under ``location``."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_name(name)} {_location_clause(spark, location)}"
    )


def get_database_location(spark: SparkSession, name: str) -> str:
    """Return the location URI of a database."""
    return spark.catalog.getDatabase(name).locationUri


def generate_unique_name(prefix: str) -> str:
    """Generate a view or database name that will not collide with the user's own objects."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a per-run database in the shared scratch directory and return its name."""
    name = generate_unique_name(prefix)
    create_database(spark, name, create_scratch_dir(spark, prefix))
    return name


def create_managed_table(
    spark: SparkSession, table: str, schema: str, storage: StorageSpec = PARQUET
) -> None:
    """Create a managed table if it does not exist."""
    spark.sql(_build_create_table_sql(table, schema, storage))


def create_external_table(
    spark: SparkSession,
    table: str,
    schema: str,
    location: str,
    storage: StorageSpec = PARQUET,
    relocate: bool = False,
) -> None:
    """Create an external table at ``location`` if it does not exist. Dropping it keeps the files.

    If the table exists at a different location, update the location when ``relocate`` is set and
    raise ``ValueError`` otherwise.
    """
    spark.sql(
        f"{_build_create_table_sql(table, schema, storage)} {_location_clause(spark, location)}"
    )
    current_location = filesystem.qualify_path(
        spark, _describe_table(spark, table)["location"]
    )
    if current_location != filesystem.qualify_path(spark, location):
        if not relocate:
            raise ValueError(f"{table} is already declared over {current_location}")
        spark.sql(f"ALTER TABLE {_name(table)} SET {_location_clause(spark, location)}")
    spark.catalog.refreshTable(table)


def insert_overwrite(df: DataFrame, table: str) -> None:
    """Overwrite an entire table. Columns are matched by position and cast to the table's types."""
    with session_settings(df.sparkSession, {_OVERWRITE_MODE_KEY: "static"}):
        _prepare_for_insert(df, table).write.insertInto(table, overwrite=True)


def dynamic_partition_insert(
    df: DataFrame, table: str, overwrite: bool = False
) -> None:
    """Insert rows using their trailing columns as partition values, creating partitions as needed.

    With ``overwrite``, only the partitions that receive rows are replaced.
    """
    with session_settings(df.sparkSession, {_OVERWRITE_MODE_KEY: "dynamic"}):
        _prepare_for_insert(df, table).write.insertInto(table, overwrite=overwrite)


def append_to_partition(
    df: DataFrame, table: str, partition_spec: Mapping[str, Any]
) -> None:
    """Append rows to a static partition, filling the partition columns from ``partition_spec``."""
    with_partition_df = df.withColumns(
        {column: F.lit(value) for column, value in partition_spec.items()}
    )
    aligned_df = with_partition_df.select(*df.sparkSession.table(table).columns)
    _prepare_for_insert(aligned_df, table, one_partition=True).write.insertInto(table)


def save_table(df: DataFrame, table: str, storage: StorageSpec = PARQUET) -> DataFrame:
    """Create or overwrite a managed table with ``df`` and return a scan of the table."""
    spark = df.sparkSession
    schema = ", ".join(
        f"{_name(column)} {data_type}" for column, data_type in df.dtypes
    )
    create_managed_table(spark, table, schema, storage)
    insert_overwrite(df.select(*spark.table(table).columns), table)
    return spark.table(table).select(*df.columns)


def save_bucketed_table(
    df: DataFrame,
    table: str,
    key: str,
    num_buckets: int,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Call ``save_table`` with bucketing on ``key``, so that joins on that key avoid a shuffle."""
    storage = StorageSpec(
        partition_by=partition_by, buckets=BucketSpec(key, num_buckets)
    )
    # Disable bucketed scans, which would limit a bucketed source table to one task per bucket.
    with session_settings(
        df.sparkSession, {"spark.sql.sources.bucketing.enabled": "false"}
    ):
        return save_table(df, table, storage)


def save_layered_tables(
    df: DataFrame, database: str, layers: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Save each layer as a table derived from the previous layer's table, and return the last.

    Every layer is fully overwritten, so reruns are idempotent, even after an interrupted run.
    """
    create_database(df.sparkSession, database)
    for name, transform in layers.items():
        df = save_table(transform(df), f"{database}.{name}")
    return df


def repair_partitions(spark: SparkSession, table: str) -> None:
    """Register a table's existing partition directories without modifying their files."""
    spark.catalog.recoverPartitions(table)


def list_partition_values(spark: SparkSession, table: str) -> list[str]:
    """Return the sorted values registered for a table's single partition column."""
    partitions = spark.sql(f"SHOW PARTITIONS {_name(table)}").collect()
    return sorted(row.partition.split("=", 1)[1] for row in partitions)


def get_bucket_stats(spark: SparkSession, table: str) -> DataFrame:
    """Count the rows and distinct keys in each partition and ``bucket`` of a bucketed table.

    The bucket ID is parsed from the file name, so the result reflects the physical layout.
    """
    metadata = _describe_table(spark, table)
    if "bucket_columns" not in metadata:
        raise ValueError(f"{table} has no buckets")
    bucket_id = F.regexp_extract("_metadata.file_name", r"_(\d+)\.[^_]*\z", 1).cast(
        "int"
    )
    key_count = F.count_distinct(F.struct(*metadata["bucket_columns"])).alias("n_keys")
    group_cols = [*metadata.get("partition_columns", []), bucket_id.alias("bucket")]
    return (
        spark.table(table)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_rows"), key_count)
    )


def run_parameterized_query(
    spark: SparkSession, sql: str, /, **parameters: Any
) -> DataFrame:
    """Run SQL with ``:name`` markers. Values are bound, not interpolated, to prevent SQL injection.

    Pass table names through ``IDENTIFIER(:name)``.
    """
    return spark.sql(sql, args=parameters)


def _prepare_for_insert(
    df: DataFrame, table: str, one_partition: bool = False
) -> DataFrame:
    """Cast ``df`` to the table's schema and rebalance it if needed to avoid small files.

    The shuffle is skipped if the table's layout limits each task to a few files. Otherwise rows
    are clustered by partition and bucket with a rebalance, which, unlike a repartition, can split
    a large partition across multiple tasks.
    """
    spark = df.sparkSession
    target_schema = spark.table(table).schema
    typed_df = df.toDF(*target_schema.names).select(
        *(F.col(f.name).cast(f.dataType) for f in target_schema)
    )
    metadata = _describe_table(spark, table)
    rebalance_cols = [] if one_partition else metadata.get("partition_columns", [])
    num_buckets = metadata.get("num_buckets", 1)
    if not rebalance_cols and num_buckets <= _MAX_FILES_PER_TASK:
        return typed_df
    if bucket_cols := metadata.get("bucket_columns"):
        typed_df = typed_df.withColumn(
            "_bucket", F.pmod(F.hash(*bucket_cols), F.lit(num_buckets))
        )
        rebalance_cols.append("_bucket")
    return typed_df.hint("rebalance", *rebalance_cols).drop("_bucket")


def _describe_table(spark: SparkSession, table: str) -> dict[str, Any]:
    return json.loads(
        spark.sql(f"DESCRIBE EXTENDED {_name(table)} AS JSON").collect()[0][0]
    )


def _build_create_table_sql(table: str, schema: str, storage: StorageSpec) -> str:
    clauses = [f"CREATE TABLE IF NOT EXISTS {_name(table)} ({schema})"]
    clauses.append(f"USING {_name(storage.file_format)}")
    if storage.options:
        options_sql = ", ".join(
            f"{_text(key)} {_text(value)}" for key, value in storage.options.items()
        )
        clauses.append(f"OPTIONS ({options_sql})")
    if storage.partition_by:
        clauses.append(
            f"PARTITIONED BY ({', '.join(map(_name, storage.partition_by))})"
        )
    if bucket_spec := storage.buckets:
        clauses.append(
            f"CLUSTERED BY ({_name(bucket_spec.key)}) INTO {bucket_spec.number:d} BUCKETS"
        )
    return " ".join(clauses)


def _name(dotted: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in dotted.split("."))


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _location_clause(spark: SparkSession, path: str | None) -> str:
    return f"LOCATION {_text(filesystem.qualify_path(spark, path))}" if path else ""
