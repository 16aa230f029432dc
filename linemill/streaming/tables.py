"""Tables maintained by the streaming jobs. They can be read while a job is running."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from linemill.operators.sessions import merge_spans
from linemill.plans.orders.rankings import top_orders
from linemill.plans.searches.records import SESSION_GAP_SECONDS
from linemill.sources.merge_table import CombineFn, MergeTable


def word_counts(spark: SparkSession, path: str) -> MergeTable:
    """Open the table of counts per word."""
    return MergeTable(spark, path, "word string, n bigint", _sum_by("word"))


def hourly_searches(spark: SparkSession, path: str) -> MergeTable:
    """Open the table of search counts per user and hour."""
    schema = "user_id string, hour_start timestamp_ntz, n bigint"
    return MergeTable(spark, path, schema, _sum_by("user_id", "hour_start"))


def search_sessions(spark: SparkSession, path: str) -> MergeTable:
    """Open the table of user sessions, including those that may still be active."""
    time_fields = "session_start timestamp_ntz, session_end timestamp_ntz"
    combine = partial(
        merge_spans,
        keys=["user_id"],
        gap_seconds=SESSION_GAP_SECONDS,
        events="n_searches",
    )
    return MergeTable(
        spark, path, f"user_id string, {time_fields}, n_searches bigint", combine
    )


def dearest_orders(spark: SparkSession, path: str) -> MergeTable:
    """Open the table of the top two orders by total price per user and month."""
    schema = "user_id string, year_month string, place int, line_id bigint, total_price double"
    return MergeTable(spark, path, schema, top_orders)


def _sum_by(*keys: str) -> CombineFn:
    return lambda counts: counts.groupBy(*keys).agg(F.sum("n").alias("n"))
