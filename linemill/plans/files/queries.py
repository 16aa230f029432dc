"""Queries that round-trip the line tables through files and return the resulting contents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.text import count_occurrences
from linemill.plans.files import jobs
from linemill.scratch import create_scratch_dir
from linemill.sources import raw_layer, text
from linemill.sources.archive import restore_files
from linemill.sources.sequence_files import read_sequence_files, write_sequence_files
from linemill.sources.tables import read_table, table_path

RAW_SOURCES = ("order_log", "search_log", "rating_json")


def offset_sorted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lines of the text files sorted by byte offset, and read them back with the offsets.

    ``byte_offset`` counts the UTF-8 bytes, including line terminators, before the ``line`` in its
    source file, so lines from different files interleave and may share an offset.
    """
    scratch_dir = create_scratch_dir(spark, "offsets")
    source = restore_files(
        read_table(spark, data_dir, "text_lines"), f"{scratch_dir}/text"
    )
    jobs.sort_by_offset(spark, source, f"{scratch_dir}/sorted")
    fields = F.split("line", "\t", 2)
    return text.scan_text(spark, f"{scratch_dir}/sorted").select(
        fields[0].cast("long").alias("byte_offset"), fields[1].alias("line")
    )


def archive_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a directory of text files as a line table with sequential IDs.

    ``line_id`` starts at 1 and is ordered by ``file_name``, then by position within the file.
    """
    scratch_dir = create_scratch_dir(spark, "archive")
    source = restore_files(
        read_table(spark, data_dir, "text_lines"), f"{scratch_dir}/text"
    )
    return jobs.archive_folder(spark, source, f"{scratch_dir}/lines")


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order, search and rating files into a raw layer, and return its manifest.

    For each ``source`` and ``file_name`` the manifest has ``n_lines``, ``n_bytes`` excluding line
    terminators and a ``checksum``, the sum of the lines' CRC-32 values. An upstream producer can
    compute the same values to verify a delivery.
    """
    scratch_dir = create_scratch_dir(spark, "raw-ingest")
    sources = {
        name: restore_files(read_table(spark, data_dir, name), f"{scratch_dir}/{name}")
        for name in RAW_SOURCES
    }
    return raw_layer.raw_ingest(spark, sources, f"{scratch_dir}/raw")


def compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small tag files into a few large files, and return their lines.

    Every ``line`` is preserved, including duplicates, but its source file and position are not. The
    input files are left unchanged.
    """
    scratch_dir = create_scratch_dir(spark, "compaction")
    source = restore_files(
        read_table(spark, data_dir, "tag_lines"), f"{scratch_dir}/small"
    )
    return text.compact_files(spark, source, f"{scratch_dir}/merged", min_files=4)


def sequence_file_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write text lines to block-compressed SequenceFiles keyed by ID, and read them back.

    Every non-null ``line`` is returned unchanged with its ``line_id``.
    """
    path = f"{create_scratch_dir(spark, 'sequence-files')}/lines"
    jobs.pack_lines(spark, table_path(data_dir, "text_lines"), path)
    return read_sequence_files(spark, path, "line_id", "line")


def sequence_file_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each tag line's words through SequenceFiles as an array and as a map of counts.

    Returns each ``line_id`` with its non-empty ``words`` in their original order, the ``map_keys``
    in byte order and the corresponding ``map_values``.
    """
    scratch_dir = create_scratch_dir(spark, "sequence-files")
    lines_df = read_table(spark, data_dir, "tag_lines")

    def round_trip(name: str, value: Column, value_type: str) -> DataFrame:
        write_sequence_files(
            lines_df.withColumn(name, value), f"{scratch_dir}/{name}", "line_id", name
        )
        return read_sequence_files(
            spark, f"{scratch_dir}/{name}", "line_id", name, ("bigint", value_type)
        )

    words = F.array_remove(F.split("line", "#"), "")
    words_df = round_trip("words", words, "array<string>")
    counts_df = round_trip("counts", count_occurrences(words), "map<string, int>")
    entries_df = counts_df.select(
        "line_id", F.sort_array(F.map_entries("counts")).alias("entries")
    )
    return words_df.join(entries_df, "line_id").selectExpr(
        "line_id", "words", "entries.key AS map_keys", "entries.value AS map_values"
    )
