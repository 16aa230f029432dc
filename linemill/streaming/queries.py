"""Queries that run each streaming job on a full replay of its input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.operators.cells import collect_families
from linemill.scratch import create_scratch_dir
from linemill.sources.cell_table import CellTable
from linemill.sources.tables import read_table
from linemill.streaming import jobs
from linemill.streaming.runner import replay


def _lines(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return replay(read_table(spark, data_dir, table_name).select("line_id", "line"))


def stream_clean_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming search log files, writing each valid line exactly once.

    Returns the lines of ``clean_search_log`` with their ``line_id``. Malformed lines are
    quarantined and counted.
    """
    lines = _lines(spark, data_dir, "search_log")
    return jobs.clean_searches(lines, create_scratch_dir(spark, "clean-searches"))


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update tag counts incrementally as files arrive.

    Once all input is processed, the count ``n`` for each ``word`` matches ``word_count``.
    """
    return jobs.count_words(
        _lines(spark, data_dir, "tag_lines"), create_scratch_dir(spark, "word-counts")
    )


def stream_hourly_user_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches incrementally per user and event-time hour, including late data.

    Returns ``user_id``, ``hour_start`` and ``n``. Hourly windows are never finalized, so late
    records are never dropped.
    """
    lines = _lines(spark, data_dir, "search_log")
    return jobs.count_hourly_searches(
        lines, create_scratch_dir(spark, "hourly-searches")
    )


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize searches per user, extending and merging sessions as late data arrives.

    Once all input is processed, the result matches ``search_sessions`` without ``n_queries``.
    """
    return jobs.track_sessions(
        _lines(spark, data_dir, "search_log"), create_scratch_dir(spark, "sessions")
    )


def stream_top_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top two orders by total price per user and month as files arrive.

    Returns the rows of ``top_orders_per_user_month`` with each order's ``line_id``. Ties are
    broken by ascending ``line_id``.
    """
    lines = _lines(spark, data_dir, "order_log")
    return jobs.track_top_orders(lines, create_scratch_dir(spark, "top-orders"))


def stream_ratings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate incoming ratings into a table partitioned by year.

    Each valid (``uid``, ``movie``, ``rate``, ``time_stamp``) record is stored once, with ``year``
    derived from the timestamp as epoch seconds. Invalid lines go to a quarantine directory.
    """
    return jobs.ingest_ratings(
        _lines(spark, data_dir, "rating_json"), create_scratch_dir(spark, "ratings")
    )


def stream_cell_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply incoming puts to the cart table, enforcing each column family's version limit.

    The final table matches ``cells_put`` followed by ``apply_retention``, regardless of how the
    puts are split into micro-batches.
    """
    families = collect_families(read_table(spark, data_dir, "cell_families"))
    table = CellTable.create(spark, create_scratch_dir(spark, "carts"), families)
    table.load(read_table(spark, data_dir, "cell_store"))
    return jobs.apply_cell_puts(
        replay(read_table(spark, data_dir, "cell_puts")), table.path
    )
