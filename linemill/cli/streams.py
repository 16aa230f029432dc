"""Commands that run streaming jobs and maintain the tables their batches are merged into."""

from __future__ import annotations

from pyspark.sql import SparkSession

from linemill.cli.arguments import NEW_FOLDER_HELP, CommandRegistry, positive
from linemill.plans.ratings.warehouse import current_ratings_table
from linemill.sources import filesystem
from linemill.sources.cell_table import CellTable
from linemill.sources.columnar import write_columnar
from linemill.sources.merge_table import MergeTable
from linemill.sources.tables import CELL_SCHEMA, LINE_SCHEMA
from linemill.streaming import jobs, tables
from linemill.streaming.runner import read_parquet_stream, read_text_stream

_JOBS = {
    "clean-search-log": jobs.clean_searches,
    "word-count": jobs.count_words,
    "hourly-searches": jobs.count_hourly_searches,
    "search-sessions": jobs.track_sessions,
    "top-orders": jobs.track_top_orders,
    "ingest-ratings": jobs.ingest_ratings,
    "cell-puts": jobs.apply_cell_puts,
}

# These jobs need columns beyond the line text, so their input is always Parquet.
_PARQUET_SCHEMAS = {"top-orders": LINE_SCHEMA, "cell-puts": CELL_SCHEMA}

_TABLE_KINDS = {
    "word-count": tables.word_counts,
    "hourly-searches": tables.hourly_searches,
    "search-sessions": tables.search_sessions,
    "top-orders": tables.dearest_orders,
    "current-ratings": current_ratings_table,
    "cells": CellTable,
}


def add_commands(commands: CommandRegistry) -> None:
    """Register the ``stream``, ``snapshot`` and ``compact`` commands."""
    command = commands.add("stream", _run_stream)
    command.add_argument("job", choices=_JOBS)
    command.add_argument("source", help="the folder in which files arrive")
    command.add_argument(
        "target", help="the job's own folder; give the same one to resume"
    )
    command.add_argument(
        "--parquet", action="store_true", help="line tables arrive, not text"
    )
    command.add_argument("--files-per-batch", type=positive)
    command.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. every '5 minutes'"
    )

    snapshot = commands.add("snapshot", _export_snapshot)
    compact = commands.add("compact", _compact_table)
    for command in (snapshot, compact):
        command.add_argument("kind", choices=_TABLE_KINDS)
        command.add_argument("table", help="the folder of the table")
    snapshot.add_argument("target", help=NEW_FOLDER_HELP)


def _run_stream(
    spark: SparkSession,
    job: str,
    source: str,
    target: str,
    parquet: bool = False,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> None:
    """Run a streaming job to incrementally update its target from new source files."""
    if parquet or job in _PARQUET_SCHEMAS:
        schema = _PARQUET_SCHEMAS.get(job, LINE_SCHEMA)
        stream_df = read_parquet_stream(spark, source, schema, files_per_batch)
    else:
        stream_df = read_text_stream(spark, source, files_per_batch)
    _JOBS[job](stream_df, target, every)


def _export_snapshot(spark: SparkSession, kind: str, table: str, target: str) -> None:
    """Export a merge table's current snapshot as plain Parquet for external consumers."""
    write_columnar(_open_table(spark, kind, table).read(), target)


def _compact_table(spark: SparkSession, kind: str, table: str) -> None:
    """Compact a merge table to speed up reads and print its obsolete folders."""
    target_table = _open_table(spark, kind, table)
    target_table.compact()
    for folder in target_table.obsolete_folders():
        print(folder)


def _open_table(spark: SparkSession, kind: str, path: str) -> MergeTable | CellTable:
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return _TABLE_KINDS[kind](spark, path)
