"""Search reports. Unless noted otherwise, they take the output of ``parse_search_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.text import ascii_lower, url_host
from linemill.operators.graphs import connected_components
from linemill.operators.ordering import Descending
from linemill.operators.ranking import top_n_per_group
from linemill.operators.sessions import sessionize
from linemill.operators.skew import lookup_join
from linemill.plans.searches.jobs import USER_SHARDS, count_lines_per_user
from linemill.plans.searches.records import SESSION_GAP_SECONDS
from linemill.scratch import materialize


def compute_shard_skew(lines: DataFrame, shards: int = USER_SHARDS) -> DataFrame:
    """Compute each shard's load and most active user when raw lines are sharded by user.

    A ``load_ratio`` of 1 means the shard holds the mean number of lines per shard.
    """
    top_user_sort_key = F.struct(-F.col("n"), "user_id")
    shard_stats = materialize(
        count_lines_per_user(lines, shards)
        .groupBy("shard")
        .agg(
            F.count("*").alias("n_users"),
            F.sum("n").alias("n_lines"),
            F.min_by("user_id", top_user_sort_key).alias("top_user"),
            F.max("n").alias("top_lines"),
        ),
        all_lines=F.sum("n_lines"),
    )
    mean_lines_per_shard = (
        F.lit(shard_stats.measures["all_lines"]).cast("double") / shards
    )
    return shard_stats.rows.withColumn(
        "load_ratio", F.col("n_lines") / mean_lines_per_shard
    )


def sessions(searches: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessionize searches by user, counting searches and distinct queries per session."""
    return sessionize(
        searches.select("user_id", "search_time", "query"),
        ["user_id"],
        "search_time",
        gap_seconds,
        F.count("*").alias("n_searches"),
        F.count_distinct("query").alias("n_queries"),
    )


def rank_top_queries(searches: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` queries per day by distinct users, after trimming and ASCII-lowercasing.

    Ranking by distinct users prevents a bot that repeats one query from dominating the results.
    """
    normalized_query = ascii_lower(F.trim("query")).alias("query")
    daily_counts = (
        searches.filter(F.trim("query") != "")
        .groupBy(
            F.col("search_time").cast("date").alias("search_date"), normalized_query
        )
        .agg(
            F.count_distinct("user_id").alias("n_users"),
            F.count("*").alias("n_searches"),
        )
    )
    order_by = [Descending("n_users"), Descending("n_searches"), "query"]
    ranked = top_n_per_group(daily_counts, ["search_date"], order_by, n)
    return ranked.select("search_date", "place", "query", "n_users", "n_searches")


def summarize_site_clicks(searches: DataFrame) -> DataFrame:
    """Compute each host's clicks, users, mean rank and share of first clicks on the top result."""
    is_first_click_on_top_result = (F.col("result_rank") == 1) & (
        F.col("click_no") == 1
    )
    return searches.groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count("*").alias("n_clicks"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("result_rank").alias("mean_rank"),
        F.avg(is_first_click_on_top_result.cast("int")).alias("top_share"),
    )


def cluster_queries(searches: DataFrame) -> DataFrame:
    """Cluster non-empty queries by the connected components of the query-URL click graph.

    A cluster is labeled with its smallest query. The graph is bipartite, so a URL shared by many
    queries needs one edge per query rather than one per pair of queries.
    """
    edges = searches.filter(F.col("query") != "").select(
        F.concat(F.lit("p"), "url").alias("src"),
        F.concat(F.lit("q"), "query").alias("dst"),
    )
    query_components = materialize(
        connected_components(edges)
        .filter(F.col("node").startswith("q"))
        .select(F.substr("node", F.lit(2)).alias("query"), "component")
    )
    clusters = query_components.rows.groupBy("component").agg(
        F.min("query").alias("cluster"), F.count("*").alias("n_queries")
    )
    return lookup_join(query_components, clusters, ["component"]).drop("component")
