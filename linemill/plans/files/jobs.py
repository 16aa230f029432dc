"""Jobs that treat lines as opaque records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linemill.sources import filesystem
from linemill.sources.archive import read_archive_lines, scan_with_offsets
from linemill.sources.columnar import write_columnar
from linemill.sources.sequence_files import (
    LINE_RECORD,
    read_sequence_files,
    write_sequence_files,
)
from linemill.sources.tables import read_lines
from linemill.sources.text import write_text


def sort_by_offset(spark: SparkSession, source: str, target: str) -> None:
    """Write every line as 'byte offset TAB line', sorted by offset, interleaving the input files."""
    filesystem.require_absent(spark, target)
    lines_df = scan_with_offsets(spark, source)
    # Offsets repeat across files, and every file has a line at 0; line_no breaks ties to avoid skew.
    write_text(
        lines_df, target, ["byte_offset", "line"], order=["byte_offset", "line_no"]
    )


def archive_folder(
    spark: SparkSession, source: str, target: str, first_id: int = 1
) -> DataFrame:
    """Store a directory of text files as a line table, the input format of the named queries."""
    filesystem.require_absent(spark, target)
    return write_columnar(read_archive_lines(spark, source, first_id), target)


def pack_lines(
    spark: SparkSession, source: str, target: str, codec: str = "snappy"
) -> None:
    """Write a line table as block-compressed SequenceFiles keyed by ``line_id``."""
    write_sequence_files(read_lines(spark, source), target, "line_id", "line", codec)


def unpack_lines(
    spark: SparkSession, source: str, target: str, types: Sequence[str] = LINE_RECORD
) -> None:
    """Write SequenceFile records as 'key TAB value' lines."""
    write_text(
        read_sequence_files(spark, source, "key", "value", types),
        target,
        ["key", "value"],
    )
