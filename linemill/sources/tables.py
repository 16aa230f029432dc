"""Input tables for the named queries, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# A line table archives a directory of text files with one row per line. line_id is unique and
# increases within each file. A missing line is null.
LINE_SCHEMA = "line_id bigint, file_name string, line string"

# A wide-column table has one row per cell write.
CELL_SCHEMA = "row_key string, family string, qualifier string, ts bigint, seq bigint, value binary"

# A get request for one row of a wide-column table. A null family or qualifier is a wildcard.
REQUEST_SCHEMA = (
    "get_id bigint, row_key string, family string, qualifier string, versions int"
)

# A delete marker for a single version, or for all versions up to ts of a cell, family or row.
MARKER_SCHEMA = "seq bigint, kind string, row_key string, family string, qualifier string, ts bigint"

TABLE_SCHEMAS = {
    "order_log": LINE_SCHEMA,
    "search_log": LINE_SCHEMA,
    "rating_json": LINE_SCHEMA,
    "tag_lines": LINE_SCHEMA,
    "text_lines": LINE_SCHEMA,
    "salary_lines": LINE_SCHEMA,
    "score_lines": f"{LINE_SCHEMA}, exam_month string",
    "cell_store": CELL_SCHEMA,
    "cell_puts": CELL_SCHEMA,
    "cell_gets": REQUEST_SCHEMA,
    "cell_deletes": MARKER_SCHEMA,
    "cell_families": "family string, max_versions int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the line table at ``path``."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
