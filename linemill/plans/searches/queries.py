"""Queries over the raw line table ``search_log``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import records
from linemill.operators.aggregates import distinct_rows
from linemill.operators.sketches import build_daily_sketches, estimate_rolling_distinct
from linemill.plans.searches import jobs, reports
from linemill.plans.searches.records import SEARCH_LAYOUT, parse_search_lines
from linemill.scratch import create_scratch_dir
from linemill.sources.archive import restore_lines
from linemill.sources.columnar import write_columnar
from linemill.sources.tables import read_table
from linemill.sources.text import read_counts, scan_text


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_log")


def clean_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleansed log to a text directory and return the output lines.

    A ``line`` is kept unchanged if it has six fields, ignoring trailing tabs. Field values are not
    validated. The number of malformed lines is logged.
    """
    work_dir = create_scratch_dir(spark, "clean-searches")
    jobs.clean_log(
        spark,
        restore_lines(_lines(spark, data_dir), f"{work_dir}/raw"),
        f"{work_dir}/clean",
    )
    return scan_text(spark, f"{work_dir}/clean")


def searches_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-user line counts to five sorted hash shards and read them back.

    Returns ``user_id``, its line count ``n`` and the ``shard`` derived from its UTF-8 hash.
    ``user_id`` is the second field of any line that has one, even if the line is malformed.
    """
    work_dir = create_scratch_dir(spark, "searches-per-user")
    source = restore_lines(_lines(spark, data_dir), f"{work_dir}/raw")
    jobs.count_searches(spark, source, f"{work_dir}/counts")
    return read_counts(spark, f"{work_dir}/counts", "user_id")


def malformed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and malformed lines per file to identify collectors that send bad data.

    Returns the ``total`` lines for each ``file_name``, split into ``kept`` and ``malformed`` by the
    same rule as ``clean_search_log``. Null lines count as malformed.
    """
    n_fields = len(SEARCH_LAYOUT.fields)
    return records.malformed_count(_lines(spark, data_dir), ["file_name"], n_fields)


def distinct_search_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log, returning each distinct line with its occurrence count and first ID.

    The columns are ``line``, ``copies`` and ``first_line_id``. Malformed lines are included.
    """
    return distinct_rows(
        _lines(spark, data_dir).filter("line IS NOT NULL"), ["line"], "line_id"
    )


def shard_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data skew across five user shards and the most active user in each.

    Each non-empty ``shard`` has ``n_users``, ``n_lines``, its ``top_user`` with ``top_lines``, and
    a ``load_ratio`` that is 1 when it holds the mean number of lines per shard.
    """
    return reports.compute_shard_skew(_lines(spark, data_dir))


def parse_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed search lines into typed rows.

    Returns ``line_id`` followed by the ``SEARCH_LAYOUT`` columns. A line must have exactly six
    fields, including a valid timestamp and two integers. Duplicate lines are kept here and in all
    downstream reports.
    """
    return parse_search_lines(_lines(spark, data_dir)).drop("file_name")


def search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's searches with a 30-minute inactivity timeout.

    A session has a ``user_id``, ``session_start``, ``session_end``, ``n_searches`` and
    ``n_queries`` (distinct query strings). Sessions can span midnight, and a gap of exactly
    30 minutes does not end one.
    """
    return reports.sessions(parse_searches(spark, data_dir))


def top_queries_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten queries per day by distinct users.

    The columns are ``search_date``, ``place``, ``query``, ``n_users`` and ``n_searches``. Queries
    are trimmed and ASCII-lowercased, and blank ones are excluded. Ties are broken by highest search
    count, then by the byte order of the query.
    """
    return reports.rank_top_queries(parse_searches(spark, data_dir))


def site_click_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize clicks, distinct users and result ranks for each site.

    Each ``host`` has ``n_clicks``, ``n_users``, the ``mean_rank`` of the clicked results and a
    ``top_share``: the fraction of its clicks that were a first click on the top-ranked result.
    """
    return reports.summarize_site_clicks(parse_searches(spark, data_dir))


def approx_daily_searchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and estimate daily and rolling seven-day distinct users from them.

    Each ``search_date`` has an exact ``n_searches``. The estimates ``users_day`` and ``users_7d``
    (that day and the previous six) have a standard error of about 1%.
    """
    search_date = F.col("search_time").cast("date")
    searches = parse_searches(spark, data_dir).withColumn("search_date", search_date)
    path = f"{create_scratch_dir(spark, 'searchers')}/sketches"
    sketches = write_columnar(
        build_daily_sketches(searches, "search_date", "user_id"), path
    )
    estimates = estimate_rolling_distinct(sketches, "search_date", days=7)
    return estimates.toDF("search_date", "n_searches", "users_day", "users_7d")


def query_click_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster queries by the connected components of the query-URL click graph.

    Returns each non-empty ``query``, its ``cluster`` and the cluster size ``n_queries``. A cluster
    is labeled with its smallest query in byte order.
    """
    return reports.cluster_queries(parse_searches(spark, data_dir))
