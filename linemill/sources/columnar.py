"""Writers for compressed, splittable columnar formats.

A compressed text file must be read sequentially by a single task. Parquet and ORC compress each
block separately, so they stay splittable with any codec.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from linemill.operators.ordering import Order, sort_columns
from linemill.sources import filesystem


def write_columnar(
    rows: DataFrame,
    path: str,
    *,
    file_format: str = "parquet",
    codec: str = "snappy",
    order: Order = (),
    folders: Sequence[str] = (),
) -> DataFrame:
    """Write ``rows`` to a new directory and return a DataFrame that reads from it.

    With ``order``, the output is globally sorted when the files are read in name order. ``folders``
    lists the partition columns (``column=value``); the sort then applies within each partition.
    """
    spark = rows.sparkSession
    filesystem.require_absent(spark, path)
    output_df = rows.orderBy(*sort_columns([*folders, *order])) if order else rows
    output_df.write.format(file_format).option("compression", codec).partitionBy(
        *folders
    ).save(path)
    return (
        spark.read.format(file_format)
        .schema(rows.schema)
        .load(path)
        .select(*rows.columns)
    )


def convert_format(
    rows: DataFrame,
    path: str,
    formats: Sequence[str] = ("parquet", "orc"),
    codec: str = "snappy",
) -> dict[str, DataFrame]:
    """Write ``rows`` to one subdirectory of ``path`` per format and return a DataFrame for each.

    Each copy is written from the previous one, so the input is computed only once.
    """
    dfs_by_format = {}
    for file_format in formats:
        rows = write_columnar(
            rows, f"{path}/{file_format}", file_format=file_format, codec=codec
        )
        dfs_by_format[file_format] = rows
    return dfs_by_format
