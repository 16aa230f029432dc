"""Archive directories of text files as line tables, and restore them.

Archiving assigns every line a stable ID. Restoring lets a job that reads text directories be rerun
from the archive, for a backfill or after the original files have expired.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import before_last
from linemill.operators.skew import lookup_join
from linemill.operators.windows import Scan, apply_window_measures, running_sum
from linemill.scratch import materialize
from linemill.session import enable_pickle_by_value, estimate_num_partitions
from linemill.sources import filesystem
from linemill.sources.text import BYTE_ORDER_MARK, read_text, write_lines

# Each file is restored to the directory "restored=x<hex-encoded name>", so any name is path-safe.
# Names too long to encode use "restored=d<digest>" and are recorded in a sidecar lookup table.
_RESTORED = "restored"
_MAX_INLINE_NAME_BYTES = 100
_LONG_NAMES = "_long_names"


def with_file_names(
    df: DataFrame, directory: str, path_col: str = "_metadata.file_path"
) -> DataFrame:
    """Add ``file_name`` to a batch or streaming scan: ``path_col`` relative to ``directory``.

    Part files written by ``restore_files`` resolve to the original file name.
    """
    spark = df.sparkSession
    hex_prefix = f"{_RESTORED}=x"
    dir_prefix = filesystem.to_uri_path(spark, directory) + "/"
    relative_path = F.substr(path_col, F.locate(dir_prefix, path_col) + len(dir_prefix))
    top_dir = F.substring_index(relative_path, "/", 1)
    restored_name = F.unhex(F.substr(top_dir, F.lit(len(hex_prefix) + 1))).cast(
        "string"
    )
    decoded_path = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
    file_name = F.when(top_dir.startswith(hex_prefix), restored_name).otherwise(
        decoded_path
    )
    if not filesystem.exists(spark, f"{directory}/{_LONG_NAMES}"):
        return df.withColumn("file_name", file_name)
    long_names = materialize(spark.read.parquet(f"{directory}/{_LONG_NAMES}/table"))
    named_df = df.withColumns({"file_name": file_name, "_top": top_dir})
    joined_df = named_df.join(
        long_names.renamed("_top", "_name").for_join, "_top", "left"
    )
    return joined_df.select(
        *df.columns, F.coalesce("_name", "file_name").alias("file_name")
    )


def scan_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read every line under ``directory`` as ``file_name`` and ``line`` columns."""
    named_df = with_file_names(read_text(spark, directory), directory)
    return named_df.selectExpr("file_name", "value AS line")


def scan_with_offsets(spark: SparkSession, directory: str) -> DataFrame:
    """Read lines like ``scan_files``, adding a per-file ``byte_offset`` and a 0-based ``line_no``.

    Lines are numbered across files in file name order. They must end in LF or CRLF, and offsets
    exclude the byte-order mark. To avoid sorting the lines, the first pass computes totals per
    input split, and the second adds prefix sums within each split to the preceding splits' totals.
    """
    enable_pickle_by_value()
    raw_df = read_text(spark, directory, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start) AS split",
        "1L AS lines",
        "octet_length(value) + 1L AS bytes",
        "value",
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("lines", "bytes"))
    totals_df = raw_df.groupBy("path", "start", "split").agg(*sum_exprs)
    running_totals = Scan(
        ["file_name", "path", "start"],
        last_line=running_sum("lines"),
        end=running_sum("bytes"),
    )
    splits_df = with_file_names(totals_df, directory, "path").withColumn(
        "all", F.lit(0)
    )
    offsets_df = apply_window_measures(splits_df, ["all"], running_totals).selectExpr(
        "split",
        "file_name",
        "last_line - lines AS first_line",
        "end - bytes - min(end - bytes) OVER (PARTITION BY file_name) AS first_byte",
    )
    sizes_df = raw_df.select("split", "lines", "bytes", "value")
    value = F.col("value")
    return lookup_join(
        sizes_df.mapInArrow(_exclusive_prefix_sums, sizes_df.schema),
        offsets_df,
        ["split"],
    ).select(
        "file_name",
        (F.col("first_line") + F.col("lines")).alias("line_no"),
        (F.col("first_byte") + F.col("bytes")).alias("byte_offset"),
        F.when(value.endswith("\r"), before_last(value, "\r"))
        .otherwise(value)
        .alias("line"),
    )


def read_archive_lines(
    spark: SparkSession, directory: str, first_id: int = 1
) -> DataFrame:
    """Read the files under ``directory`` as a line table with sequential IDs from ``first_id``."""
    line_id = (F.col("line_no") + first_id).alias("line_id")
    return scan_with_offsets(spark, directory).select(line_id, "file_name", "line")


def restore_lines(
    lines_df: DataFrame, directory: str, partition_by: Sequence[str] = ()
) -> str:
    """Write a line table's lines to a new text directory in arbitrary order and return its path.

    This avoids a shuffle and suits any job that does not depend on a line's source file.
    """
    may_have_bom = not partition_by or not lines_df.filter(_starts_with_bom()).isEmpty()
    write_lines(
        lines_df.filter("line IS NOT NULL").select(*partition_by, "line"),
        directory,
        may_have_bom,
    )
    return directory


def restore_files(lines_df: DataFrame, directory: str) -> str:
    """Restore a line table's files to a new directory, preserving line order, and return its path.

    Each file becomes a subdirectory of ordered part files, so large files can be written in
    parallel. File names may contain any characters and be of any length.
    """
    spark = lines_df.sparkSession
    sort_keys = [_RESTORED, "line_id"]
    filesystem.require_absent(spark, directory)
    is_long_name = F.octet_length("file_name") > _MAX_INLINE_NAME_BYTES
    has_bom, has_long_names = lines_df.agg(
        F.bool_or(_starts_with_bom()), F.bool_or(is_long_name)
    ).first()
    digest = F.concat(F.lit("d"), F.sha2("file_name", 256))
    partition_value = F.when(is_long_name, digest).otherwise(
        F.concat(F.lit("x"), F.hex("file_name"))
    )
    # File creation has a fixed overhead, so use all cores even for a small table.
    num_partitions = estimate_num_partitions(
        spark,
        filesystem.estimate_input_bytes(lines_df),
        spark.sparkContext.defaultParallelism,
    )
    sorted_df = (
        lines_df.filter("line IS NOT NULL")
        .withColumn(_RESTORED, partition_value)
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_lines(sorted_df.select(_RESTORED, "line"), directory, has_bom)
    if has_long_names:
        top_dir = F.concat(F.lit(f"{_RESTORED}="), digest).alias("folder")
        long_names_df = (
            lines_df.filter(is_long_name).select(top_dir, "file_name").distinct()
        )
        long_names_df.write.parquet(f"{directory}/{_LONG_NAMES}/table")
    return directory


def split_into_file_batches(lines_df: DataFrame, batches: int) -> list[DataFrame]:
    """Split a line table into batches of whole files, with each line in exactly one batch."""
    batch_id = F.pmod(F.xxhash64("file_name"), F.lit(batches))
    return [lines_df.filter(batch_id == i) for i in range(batches)]


def _starts_with_bom() -> Column:
    return F.col("line").startswith(BYTE_ORDER_MARK)


def _exclusive_prefix_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace ``lines`` and ``bytes`` with their exclusive prefix sums within each input split."""
    last_split_id, carry = None, 0
    for batch in batches:
        split_ids = batch["split"].to_numpy()
        sizes = np.column_stack([batch["lines"], batch["bytes"]])
        is_split_start = np.append(True, split_ids[1:] != split_ids[:-1])
        prefix_sums = sizes.cumsum(axis=0) - sizes
        prefix_sums -= prefix_sums[is_split_start][is_split_start.cumsum() - 1]
        prefix_sums[split_ids == last_split_id] += carry
        last_split_id = split_ids[-1]
        carry = prefix_sums[-1] + sizes[-1]
        yield pa.record_batch(
            [split_ids, *prefix_sums.T, batch["value"]], schema=batch.schema
        )
