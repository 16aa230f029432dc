"""Purchase behaviour analysis on the output of ``parse_order_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators import baskets, graphs
from linemill.operators.clustering import Segmentation
from linemill.operators.windows import Scan, apply_window_measures, previous
from linemill.plans.orders.reports import order_date
from linemill.scratch import materialize

# Order lines from the same checkout share a user ID and order time.
CHECKOUT_KEYS = ["user_id", "order_time"]

SEGMENT_FEATURES = ["log_spend", "log_orders", "recency_days"]


def find_product_pairs(orders_df: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Find product pairs bought together. A ``lift`` above 1 means more often than by chance."""
    pairs_df = baskets.find_item_pairs(
        orders_df, CHECKOUT_KEYS, "product_id", min_baskets
    )
    return pairs_df.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})


def product_sets(
    orders_df: DataFrame, min_baskets: int = 3, support_denominator: int = 2000
) -> DataFrame:
    """Find frequent itemsets of products.

    An itemset must appear in at least ``min_baskets`` checkouts and have a support of at least
    ``1 / support_denominator``.
    """
    itemsets_df = baskets.find_frequent_itemsets(
        orders_df, CHECKOUT_KEYS, "product_id", min_baskets, support_denominator
    )
    return itemsets_df.select(
        F.col("items").alias("products"),
        F.size("items").alias("n_products"),
        "n_baskets",
    )


def compute_product_pagerank(orders_df: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank on the graph linking each product to the products its buyers ordered next."""
    order_history = materialize(
        orders_df.select("user_id", "order_time", "line_id", "product_id")
    )
    lag_scan = Scan(["order_time", "line_id"], src=previous("product_id"))
    edges_df = (
        apply_window_measures(order_history, ["user_id"], lag_scan)
        .filter(F.col("src") != F.col("product_id"))
        .groupBy("src", F.col("product_id").alias("dst"))
        .agg(F.count("*").alias("weight"))
    )
    nodes_df = order_history.rows.select(F.col("product_id").alias("node"))
    return graphs.pagerank(nodes_df, edges_df, iterations).withColumnRenamed(
        "node", "product_id"
    )


def build_buyer_profiles(orders_df: DataFrame) -> DataFrame:
    """Compute each buyer's order count, spend and recency in days as of the latest order overall."""
    buyer_stats = materialize(
        orders_df.groupBy("user_id").agg(
            F.count("*").alias("n_orders"),
            F.sum("total_price").alias("spend"),
            F.max(F.unix_date(order_date())).alias("last_day"),
        ),
        latest=F.max("last_day"),
    )
    recency_days = F.lit(buyer_stats.measures["latest"]) - F.col("last_day")
    return buyer_stats.rows.withColumn("recency_days", recency_days).drop("last_day")


def learn_segments(profiles_df: DataFrame, model_path: str, segments: int = 5) -> None:
    """Fit and save a segmentation model on buyer profiles, numbering segments by ascending spend."""
    model = Segmentation.fit(_with_features(profiles_df), SEGMENT_FEATURES, segments)
    model.save(profiles_df.sparkSession, model_path)


def assign_segments(profiles_df: DataFrame, model_path: str) -> DataFrame:
    """Assign each buyer profile, known or new, to the nearest ``segment`` in the saved model."""
    model = Segmentation.load(profiles_df.sparkSession, model_path)
    return model.assign(_with_features(profiles_df)).select(
        *profiles_df.columns, "segment"
    )


def _with_features(profiles_df: DataFrame) -> DataFrame:
    # Log-transform so that a few high-volume outliers do not form their own clusters.
    return profiles_df.withColumns(
        {
            "log_spend": F.log1p(F.greatest("spend", F.lit(0.0))),
            "log_orders": F.log1p("n_orders"),
        }
    )
