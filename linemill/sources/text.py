"""Readers and writers for directories of text files.

Readers treat U+FEFF at the start of a file as a byte-order mark (BOM) and strip it. If a file's
first line really starts with that character, these writers therefore prepend an extra BOM. Every
line then round-trips unchanged, even when read by a stream, a catalog table or another Hadoop job.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.formats import NULL_MARKER, format_record
from linemill.functions.text import after_last, before_last, split_fields
from linemill.operators.ordering import Order, sort_columns
from linemill.operators.ranking import row_index_in_partition
from linemill.operators.records import RecordLayout, compute_once
from linemill.operators.sharding import SHARD
from linemill.scratch import materialize
from linemill.session import limit_listing_parallelism, enable_pickle_by_value
from linemill.sources import filesystem

TARGET_FILE_BYTES = 128 * 1024 * 1024

BYTE_ORDER_MARK = "\ufeff"


def read_text(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read all text files under ``path`` recursively, without partition discovery."""
    with limit_listing_parallelism(spark):
        return spark.read.text(path, recursiveFileLookup=True, **options)


def scan_text(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Read a file, or all files under a directory, into a ``line`` column without line endings.

    ``with_ids`` adds a ``line_id`` that distinguishes duplicate lines within one job, so that a
    sort can spread them across tasks.
    """
    lines = read_text(spark, path).toDF("line")
    return (
        lines.withColumn("line_id", F.monotonically_increasing_id())
        if with_ids
        else lines
    )


def write_text(
    rows: DataFrame,
    path: str,
    fields: Sequence[Column | str],
    *,
    separator: str = "\t",
    order: Order = (),
    folders: Sequence[str] = (),
    replace: bool = False,
) -> DataFrame:
    """Write ``fields`` as one unquoted, delimited line per row, and return the rows.

    With ``order``, the output is globally sorted when the files are read in name order. ``folders``
    lists the partition columns (``column=value``); the rows are then materialized first, and the
    sort applies within each partition. An existing ``path`` is an error unless ``replace`` is set.
    ``_SUCCESS`` is written last.
    """
    if replace:
        filesystem.require_not_input(rows, path)
    else:
        filesystem.require_absent(rows.sparkSession, path)
    line = format_record(fields, separator).alias("_line")
    escape_bom = True
    if folders:
        materialized = materialize(
            rows, has_marks=F.bool_or(line.startswith(BYTE_ORDER_MARK))
        )
        rows = materialized.rows
        escape_bom = materialized.measures["has_marks"]
    output_df = rows.orderBy(*sort_columns([*folders, *order])) if order else rows
    write_lines(output_df.select(*folders, line), path, escape_bom, replace)
    return rows


def write_lines(
    lines: DataFrame, path: str, escape_bom: bool = True, replace: bool = False
) -> None:
    """Write the last column as text in its current order, partitioned by the other columns.

    ``escape_bom`` may be false if no line starts with U+FEFF. This lets partitioned writes skip a
    Python UDF.
    """
    *partition_cols, line_col = lines.columns
    if escape_bom:
        line = F.col(line_col)
        needs_bom = F.col("_opens") & line.startswith(BYTE_ORDER_MARK)
        escaped = F.when(needs_bom, F.concat(F.lit(BYTE_ORDER_MARK), line)).otherwise(
            line
        )
        lines = _with_first_row_flag(lines, partition_cols).select(
            *partition_cols, escaped.alias(line_col)
        )
    writer = lines.write.mode("overwrite" if replace else "errorifexists").partitionBy(
        *partition_cols
    )
    writer.options(partitionOverwriteMode="static", maxRecordsPerFile=0).text(path)


def write_sorted_shards(
    rows: DataFrame,
    path: str,
    fields: Sequence[Column | str],
    order: Order,
    replace: bool = False,
) -> DataFrame:
    """Write sorted, tab-separated text with ``write_text``, one ``shard=N`` partition per shard."""
    return write_text(rows, path, fields, order=order, folders=[SHARD], replace=replace)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read ``key TAB value`` shards as ``key``, ``value`` and ``shard``. Keys may contain tabs."""
    lines = spark.read.text(path)
    shard = F.col(SHARD) if SHARD in lines.columns else F.lit(None)
    return lines.select(
        before_last(lines["value"], "\t").alias("key"),
        after_last(lines["value"], "\t").alias("value"),
        shard.cast("int").alias(SHARD),
    )


def read_counts(spark: SparkSession, path: str, key_col: str) -> DataFrame:
    """Read ``key TAB count`` shards as the column named by ``key_col``, ``n`` and ``shard``."""
    count = F.col("value").cast("long").alias("n")
    return read_shards(spark, path).select(F.col("key").alias(key_col), count, SHARD)


def export_directory(rows: DataFrame, path: str, separator: str = ",") -> None:
    """Overwrite a directory with all columns of ``rows`` as delimited text, with ``\\N`` for null."""
    write_text(rows, path, rows.columns, separator=separator, replace=True)


def read_export(spark: SparkSession, path: str, layout: RecordLayout) -> DataFrame:
    """Read ``export_directory`` output as typed columns, distinguishing nulls from empty strings."""
    fields = split_fields(F.col("line"), layout.separator)
    split_df = compute_once(scan_text(spark, path), {"fields": fields})

    def get_field(name: str) -> Column:
        return F.nullif(F.coalesce(layout.written(name), F.lit("")), F.lit(NULL_MARKER))

    return split_df.select(
        *(parse(get_field(name)).alias(name) for name, parse in layout.fields.items())
    )


def compact_files(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    min_files: int = 1,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the text files under ``source`` into a new directory and return its lines.

    Writes ``min_files`` files, or more if they would exceed roughly ``file_bytes`` each. Input
    splits are coalesced so that each task writes one file. The lines are shuffled only if there
    are too few splits to distribute evenly.
    """
    if min_files < 1 or file_bytes < 1:
        raise ValueError("min_files and file_bytes must be positive")
    n_files = max(
        min_files, math.ceil(filesystem.get_total_bytes(spark, source) / file_bytes)
    )
    lines = scan_text(spark, source)
    n_splits = lines.rdd.getNumPartitions()
    output_df = (
        lines.coalesce(n_files)
        if n_splits >= 2 * n_files
        else lines.repartition(n_files)
    )
    write_text(output_df, target, ["line"])
    return scan_text(spark, target)


def _with_first_row_flag(lines: DataFrame, folders: Sequence[str]) -> DataFrame:
    """Add ``_opens``, which flags the first row that each task writes to each output directory."""
    if not folders:
        return lines.withColumn(
            "_opens", row_index_in_partition(F.monotonically_increasing_id()) == 0
        )

    def sort_by_partition_cols(rows: DataFrame) -> DataFrame:
        indexed_df = rows.withColumn("_place", F.monotonically_increasing_id())
        return indexed_df.sortWithinPartitions(*folders, "_place")

    def flag_first_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = None
        for batch in batches:
            keys = batch["_folder"]
            prev_keys = pa.concat_arrays([pa.array([last_key], keys.type), keys[:-1]])
            is_first = pc.not_equal(keys, prev_keys).fill_null(True)
            last_key = keys[-1].as_py()
            yield batch.set_column(
                batch.column_names.index("_opens"), "_opens", is_first
            )

    enable_pickle_by_value()
    # Nulls and empty strings are written to the same partition directory.
    partition_values = {
        name: F.nullif(F.col(name).cast("string"), F.lit("")) for name in folders
    }
    helper_cols = {"_folder": F.to_json(F.array(*folders)), "_opens": F.lit(True)}
    sorted_df = sort_by_partition_cols(
        lines.withColumns(partition_values).withColumns(helper_cols)
    )
    # Sort again: Spark cannot tell that mapInArrow preserves the order, and the sort it would add
    # before writing is not guaranteed to be stable.
    return sort_by_partition_cols(
        sorted_df.mapInArrow(flag_first_rows, sorted_df.schema)
    )
