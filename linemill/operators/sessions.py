"""Sessionization of events per key, split at inactivity gaps longer than ``gap_seconds``.

Events in the same tumbling window of ``gap_seconds`` always belong to the same session, so they can
be pre-aggregated into one *span* before sorting. Each key then has at most one span per window,
regardless of its event count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.times import epoch_millis
from linemill.operators.skew import find_hot_keys, null_safe_broadcast_join, lookup_join
from linemill.scratch import materialize

START = "session_start"
END = "session_end"
EVENTS = "n_events"


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap_seconds: int,
    *agg_exprs: Column,
) -> DataFrame:
    """Return one row per session with its start, end and any aggregates over its events.

    Non-skewed keys are sorted and aggregated in a single shuffle. Hot keys are sessionized from
    spans, so their events stay distributed across tasks.
    """

    def aggregate_sessions(sessionized_df: DataFrame) -> DataFrame:
        sessions = sessionized_df.groupBy(*keys, F.col("_session").alias(START))
        return sessions.agg(F.max(time_col).alias(END), *agg_exprs)

    table = materialize(events)
    hot_keys_df = find_hot_keys(table, keys)
    if hot_keys_df is None:
        return aggregate_sessions(
            _assign_sessions(table.rows, keys, time_col, time_col, gap_seconds)
        )

    non_skewed_df = null_safe_broadcast_join(table.rows, hot_keys_df, keys, "left_anti")
    skewed_df = null_safe_broadcast_join(table.rows, hot_keys_df, keys, "left_semi")
    spans = build_event_spans(skewed_df, keys, time_col, gap_seconds)
    session_lookup_df = _assign_sessions(spans, keys, START, END, gap_seconds).select(
        _span(keys, START, gap_seconds), "_session"
    )
    span_events_df = skewed_df.select("*", _span(keys, time_col, gap_seconds))
    return aggregate_sessions(
        _assign_sessions(non_skewed_df, keys, time_col, time_col, gap_seconds)
    ).union(
        aggregate_sessions(lookup_join(span_events_df, session_lookup_df, ["_span"]))
    )


def build_event_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate events into spans, each with a start, an end and ``n_events``."""
    return (
        events.groupBy(*keys, _window(time_col, gap_seconds))
        .agg(
            F.min(time_col).alias(START),
            F.max(time_col).alias(END),
            F.count("*").alias(EVENTS),
        )
        .drop("_window")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, events: str = EVENTS
) -> DataFrame:
    """Merge spans or existing sessions at most ``gap_seconds`` apart, summing ``events``."""
    return (
        _assign_sessions(spans, keys, START, END, gap_seconds)
        .groupBy(*keys, "_session")
        .agg(F.max(END).alias(END), F.sum(events).alias(events))
        .withColumnRenamed("_session", START)
    )


def _window(time_col: str, gap_seconds: int) -> Column:
    if gap_seconds < 1:
        raise ValueError("the gap must be at least one second")
    return F.floor(epoch_millis(F.col(time_col)) / (gap_seconds * 1000)).alias(
        "_window"
    )


def _span(keys: Sequence[str], time_col: str, gap_seconds: int) -> Column:
    return F.struct(*keys, _window(time_col, gap_seconds)).alias("_span")


def _assign_sessions(
    spans: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_seconds: int,
) -> DataFrame:
    """Add ``_session``, the start time of the session that each span belongs to."""
    window_spec = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = F.col(start_col) <= F.timestamp_add(
        "SECOND", F.lit(gap_seconds), max_previous_end
    )
    boundaries_df = spans.withColumn(
        "_opens", F.when(is_same_session, None).otherwise(F.col(start_col))
    )
    return boundaries_df.withColumn("_session", F.max("_opens").over(window_spec)).drop(
        "_opens"
    )
