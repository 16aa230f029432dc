"""Structured Streaming jobs.

Each job takes a stream and a target directory, processes all available data, and returns the
target's contents. With ``every``, a trigger interval such as ``"5 minutes"``, it keeps running.

Lines may arrive arbitrarily late, so no watermark can finalize a result. Aggregates are therefore
stored in the target table rather than in executor memory, and each micro-batch is merged into it.
Once a job has caught up, it compacts the table so that the active files hold no superseded rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.times import epoch_to_timestamp, hour_start, year_label
from linemill.operators import sessions
from linemill.operators.aggregates import word_count
from linemill.operators.records import has_field_count
from linemill.plans.orders.rankings import top_orders
from linemill.plans.orders.records import parse_order_lines
from linemill.plans.ratings.records import RATING_COLUMNS, validate_ratings
from linemill.plans.searches.records import (
    SEARCH_LAYOUT,
    SESSION_GAP_SECONDS,
    parse_search_lines,
)
from linemill.sources.cell_table import CellTable
from linemill.sources.merge_table import MergeTable
from linemill.streaming import tables
from linemill.streaming.runner import (
    foreach_batch_sink,
    file_sink,
    read_sink,
    run_streams,
)
from linemill.streaming.state import deduplicate_stream, use_rocksdb_state_store

_log = logging.getLogger(__name__)


def clean_searches(
    lines: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Append search lines to ``verdict=kept`` or ``verdict=malformed`` and return the valid ones."""
    verdict = F.when(has_field_count(len(SEARCH_LAYOUT.fields)), "kept").otherwise(
        "malformed"
    )
    is_malformed = F.col("verdict") == "malformed"
    # The observed metric appears in every progress report of the streaming query.
    validated_df = lines.withColumn("verdict", verdict).observe(
        "cleansing", F.count_if(is_malformed).alias("malformed")
    )
    run_streams(file_sink(validated_df, target, "verdict"), every=every)
    sink_df = read_sink(validated_df, target)
    _log.info(
        "%d lines have been malformed so far", sink_df.filter(is_malformed).count()
    )
    return sink_df.filter(~is_malformed).drop("verdict")


def count_words(lines: DataFrame, target: str, every: str | None = None) -> DataFrame:
    """Maintain running counts of '#'-separated words."""
    return _run_incremental_merge(
        tables.word_counts(lines.sparkSession, target), lines, word_count, every
    )


def count_hourly_searches(
    lines: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Maintain hourly search counts per user. A late event updates its event-time hour."""

    def count_by_hour(batch_df: DataFrame) -> DataFrame:
        hour = hour_start(F.col("search_time")).alias("hour_start")
        return (
            parse_search_lines(batch_df)
            .groupBy("user_id", hour)
            .agg(F.count("*").alias("n"))
        )

    return _run_incremental_merge(
        tables.hourly_searches(lines.sparkSession, target), lines, count_by_hour, every
    )


def track_sessions(
    lines: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Maintain search sessions per user. A late event may extend a session or merge two."""

    def sessionize(batch_df: DataFrame) -> DataFrame:
        searches_df = parse_search_lines(batch_df)
        spans_df = sessions.build_event_spans(
            searches_df, ["user_id"], "search_time", SESSION_GAP_SECONDS
        )
        sessions_df = sessions.merge_spans(spans_df, ["user_id"], SESSION_GAP_SECONDS)
        return sessions_df.withColumnRenamed(sessions.EVENTS, "n_searches")

    return _run_incremental_merge(
        tables.search_sessions(lines.sparkSession, target), lines, sessionize, every
    )


def track_top_orders(
    lines: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Maintain each user's two highest-value orders per month. Requires a ``line_id`` column."""
    table = tables.dearest_orders(lines.sparkSession, target)
    return _run_incremental_merge(
        table, lines, lambda batch_df: top_orders(parse_order_lines(batch_df)), every
    )


def ingest_ratings(
    lines: DataFrame,
    target: str,
    every: str | None = None,
    state_tasks: int | None = None,
) -> DataFrame:
    """Append each distinct valid rating to ``verdict=valid``, by year, and return those.

    Every other line goes whole to ``verdict=quarantined``. Both are partitions of one sink, so a
    line is parsed once and a batch is committed to both or to neither.

    A copy may come at any later time, so the ratings seen are remembered for good, on disk and over
    ``state_tasks`` tasks. Checking a batch then does not mean reading the table.
    """
    is_valid = F.col("is_valid")
    validated_df = validate_ratings(lines).select(
        *(F.when(is_valid, F.col(name)).alias(name) for name in RATING_COLUMNS),
        *(F.when(~is_valid, F.col(name)).alias(name) for name in lines.columns),
        # Give each invalid line a unique key so that it is never dropped as a duplicate.
        F.when(~is_valid, F.expr("uuid()")).alias("ticket"),
    )
    partition_cols = {
        "verdict": F.when(F.isnull("ticket"), "valid").otherwise("quarantined"),
        "year": year_label(epoch_to_timestamp(F.col("time_stamp"), "s")),
    }
    deduped_df = (
        deduplicate_stream(validated_df, [*RATING_COLUMNS, "ticket"])
        .withColumns(partition_cols)
        .drop("ticket")
    )
    with use_rocksdb_state_store(lines.sparkSession, state_tasks):
        run_streams(file_sink(deduped_df, target, *partition_cols), every=every)
    return (
        read_sink(deduped_df, target)
        .filter("verdict = 'valid'")
        .select(*RATING_COLUMNS, "year")
    )


def apply_cell_puts(
    puts: DataFrame, target: str, every: str | None = None
) -> DataFrame:
    """Apply puts to the existing ``CellTable`` at ``target``, which quarantines invalid ones."""
    table = CellTable(puts.sparkSession, target)
    run_streams(foreach_batch_sink(puts, target, table.put_stream_batch), every=every)
    table.compact()
    return table.read()


def _run_incremental_merge(
    table: MergeTable,
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    every: str | None,
) -> DataFrame:
    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(aggregate(batch_df), batch_id)

    run_streams(foreach_batch_sink(stream_df, table.path, merge_batch), every=every)
    table.compact()
    return table.read()
