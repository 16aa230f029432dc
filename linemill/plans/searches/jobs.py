"""Batch jobs that read a directory of raw search logs and write text output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from linemill.operators.aggregates import count_by_field
from linemill.operators.records import clean_records
from linemill.operators.sharding import hash_shard
from linemill.plans.searches.records import SEARCH_LAYOUT
from linemill.sources.text import write_sorted_shards, scan_text, write_text

USER_SHARDS = 5

_log = logging.getLogger(__name__)


def clean_log(spark: SparkSession, source: str, target: str) -> dict[str, int]:
    """Copy the lines that have all six fields and return the total, kept and malformed counts."""
    counters = Observation()
    valid_lines = clean_records(
        scan_text(spark, source), len(SEARCH_LAYOUT.fields), counters=counters
    )
    write_text(valid_lines, target, ["line"])
    metrics = counters.get
    _log.info("kept %(kept)d of %(total)d lines; %(malformed)d were malformed", metrics)
    return metrics


def count_lines_per_user(
    lines: DataFrame, shards: int = USER_SHARDS, strict: bool = False
) -> DataFrame:
    """Count lines per user, including malformed ones, and assign each user a hash shard."""
    counts = count_by_field(
        lines, SEARCH_LAYOUT.index("user_id"), "user_id", strict=strict
    )
    return hash_shard(counts, "user_id", shards)


def count_searches(
    spark: SparkSession,
    source: str,
    target: str,
    shards: int = USER_SHARDS,
    strict: bool = False,
) -> None:
    """Write per-user search counts as 'user TAB count' lines in sorted hash shards.

    If ``strict``, a line without a user field fails the job.
    """
    counts = count_lines_per_user(scan_text(spark, source), shards, strict)
    write_sorted_shards(counts, target, ["user_id", "n"], ["user_id"])
