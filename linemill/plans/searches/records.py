"""Parsing for search log lines, each of which records one search and the clicked result."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linemill.functions.numbers import to_int
from linemill.functions.times import to_compact_time
from linemill.operators.records import (
    SHORT_LINE,
    RecordLayout,
    as_text,
    parse_delimited,
)

SEARCH_LAYOUT = RecordLayout(
    {
        "search_time": to_compact_time,
        "user_id": as_text,
        "query": as_text,
        "result_rank": to_int,
        "click_no": to_int,
        "url": as_text,
    }
)

# A user who is idle for longer than this starts a new session.
SESSION_GAP_SECONDS = 1800


def parse_search_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Parse well-formed searches. If ``strict``, missing fields or invalid numbers fail the job."""
    fatal_errors = (SHORT_LINE, "result_rank", "click_no") if strict else ()
    return parse_delimited(lines, SEARCH_LAYOUT, fatal_errors).drop("line", "fields")
