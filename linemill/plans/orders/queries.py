"""Queries over the raw text lines in the ``order_log`` table."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import ranking
from linemill.operators.records import profile_fields
from linemill.plans.orders import behaviour, rankings, records, reports, warehouse
from linemill.scratch import create_scratch_dir
from linemill.sources import columnar
from linemill.sources.archive import restore_lines
from linemill.sources.catalog import (
    save_table,
    create_scratch_database,
    generate_unique_name,
)
from linemill.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_log")


def parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid order lines into typed rows with a derived month and total.

    The columns are ``line_id``, the ``ORDER_LAYOUT`` fields, ``year_month`` and ``total_price``.
    Duplicates from resent lines are kept, here and in the reports, unless a query says that it
    deduplicates.
    """
    return records.parse_order_lines(_lines(spark, data_dir)).drop("file_name")


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected order lines to a quarantine table with their rejection reason.

    ``line_id``, ``file_name`` and ``line`` are kept so the line can be reported to its sender.
    ``reason`` is the first failed check, in the order null_line, field_count, time, price, quantity.
    """
    table = f"{create_scratch_database(spark, 'orders')}.quarantine"
    return save_table(records.get_rejected_orders(_lines(spark, data_dir)), table)


def order_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw lines for missing, empty and unparseable field values.

    Returns one row per ``field`` with ``n_lines``, ``n_missing``, ``n_empty``, ``n_unreadable`` and
    ``max_length``.
    """
    return profile_fields(_lines(spark, data_dir), records.ORDER_LAYOUT)


def format_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each order as a fixed-format text record for downstream systems.

    Returns ``line_id`` and a tab-delimited ``record`` of user, month, title, price, quantity and
    product. The price is rounded from its source text to two decimals, with ties away from zero.
    """
    return records.format_order_lines(_lines(spark, data_dir)).select(
        "line_id", "record"
    )


def top_orders_per_user_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top two orders by total per user and month to shards, and return them.

    The columns are ``user_id``, ``year_month``, ``place`` and ``total_price``. Each log line is one
    order: lines are not aggregated, and two orders with equal totals take separate ranks.
    """
    scratch_dir = create_scratch_dir(spark, "top-orders")
    source = restore_lines(_lines(spark, data_dir), f"{scratch_dir}/orders")
    return rankings.write_top_orders(spark, source, f"{scratch_dir}/top").drop(
        "line_id"
    )


def ordered_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the orders within each user and month by descending total.

    Returns ``line_id``, ``user_id``, ``year_month``, ``total_price`` and ``position``. Ties are
    broken by ascending ``line_id``.
    """
    totals = parse_orders(spark, data_dir).select(
        "line_id", *rankings.USER_MONTH_KEYS, "total_price"
    )
    return ranking.ordered_groups(
        totals, rankings.USER_MONTH_KEYS, rankings.TOTAL_PRICE_DESC_ORDER
    )


def order_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rank, lag, lead and running total over each buyer's orders.

    ``total_rank`` and ``total_dense_rank`` rank by descending total. ``prev_total``, ``next_total``
    and ``running_total`` are ordered by ``order_time``, then ``line_id``.
    """
    return rankings.build_purchase_history(parse_orders(spark, data_dir))


def reduce_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each buyer's record-high orders using a Python group reducer.

    A buyer's first order has ``record_no`` 1. Ordered by ``order_time``, then ``line_id``, a later
    order qualifies only if its total is strictly greater than all previous totals.
    """
    return rankings.find_record_high_orders(parse_orders(spark, data_dir))


def shard_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write orders to eight sorted shards keyed by user, co-locating all of a user's months.

    Returns ``line_id``, ``user_id``, ``year_month``, ``total_price``, the UTF-16 ``key_hash`` of the
    user ID and the ``shard`` derived from that hash.
    """
    path = f"{create_scratch_dir(spark, 'orders-by-user')}/shards"
    return rankings.store_by_user(parse_orders(spark, data_dir), path)


def convert_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orders as compressed Parquet and ORC, and return the union of both copies.

    Each order appears once per ``format``, with its ``line_id`` and six typed fields.
    """
    orders = parse_orders(spark, data_dir).select(
        "line_id", *records.ORDER_LAYOUT.fields
    )
    dfs_by_format = columnar.convert_format(
        orders, create_scratch_dir(spark, "order-formats")
    )
    labelled = (
        df.select(F.lit(fmt).alias("format"), "*") for fmt, df in dfs_by_format.items()
    )
    return reduce(DataFrame.union, labelled)


def partition_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly partitions, restate the latest three without duplicates, and total each month.

    Returns ``n_orders``, ``units``, ``revenue`` and a ``restated`` flag per ``month``. Earlier
    partitions are not rewritten, so their totals still include duplicate lines.
    """
    orders = parse_orders(spark, data_dir)
    table = f"{create_scratch_database(spark, 'orders')}.by_month"
    warehouse.load_by_month(orders, table)
    restated_months = warehouse.restate_latest_months(orders, table)
    measures = reports.sales_measures("n_orders", "units", "revenue")
    totals = spark.table(table).groupBy("month").agg(*measures)
    return totals.withColumn("restated", F.col("month").isin(restated_months))


def order_warehouse_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the source, detail and report layers, and return the daily sales report.

    The detail layer holds the valid orders, deduplicated. The report has one row per
    ``order_date`` with ``n_orders``, ``n_buyers``, ``n_products``, ``units`` and ``revenue``.
    """
    return warehouse.build_layers(
        _lines(spark, data_dir), create_scratch_database(spark, "orders")
    )


def parameterized_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the product report for 2023 on orders with a user ID and a total of at least 50.

    Returns ``n_orders``, ``n_buyers`` and ``revenue`` per ``product_id``. For other date ranges and
    thresholds, call ``warehouse.run_product_report``.
    """
    view_name = generate_unique_name("orders")
    parse_orders(spark, data_dir).createTempView(view_name)
    start = datetime(2023, 1, 1)
    end = datetime(2024, 1, 1)
    return warehouse.run_product_report(
        spark, view_name, start, end, least_total=50, excluded_user=""
    )


def top_products_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per month, with ``revenue`` and ``n_buyers``.

    ``place`` ranks by descending ``units``, with ties broken by ``product_id`` in byte order.
    ``title`` comes from the product's latest order in that ``month``.
    """
    return reports.rank_top_products(parse_orders(spark, data_dir))


def user_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's monthly, previous-month, rolling three-month and cumulative spend.

    Returns ``n_orders`` and ``spend`` per ``user_id`` and active ``month``. ``prev_spend``,
    ``spend_3m`` and ``spend_to_date`` use calendar months, so a month without orders counts as 0.
    """
    return reports.compute_monthly_spend(parse_orders(spark, data_dir))


def order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, buyers and revenue by day, month and year, with a grand total.

    ``level`` is day, month, year or all, and ``period`` labels the time period. ``n_orders`` and
    ``revenue`` are additive across levels, while ``n_buyers`` is a distinct count per period.
    """
    return reports.build_calendar_rollup(parse_orders(spark, data_dir))


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile order total per month.

    ``p50``, ``p90`` and ``p99`` are actual order totals, with a rank error of at most 0.1% of the
    ``n`` orders in that ``month``.
    """
    return reports.estimate_monthly_quantiles(parse_orders(spark, data_dir))


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first-purchase month.

    For each ``cohort`` and ``months_since`` offset, ``retention`` is the active ``n_buyers`` divided
    by ``cohort_size``. Months with no active buyers are omitted.
    """
    return reports.compute_cohort_retention(parse_orders(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save product price history as a type 2 slowly changing dimension (SCD) table.

    A day's price comes from its last order. Each ``unit_price`` applies to a ``product_id`` from
    ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null for the current price.
    """
    table = f"{create_scratch_database(spark, 'orders')}.price_history"
    return save_table(reports.price_history(parse_orders(spark, data_dir)), table)


def order_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a denormalized table of orders with buyer and product attributes for reporting.

    Adds the buyer's ``first_order_date`` and the product's ``current_title`` and ``opening_price``
    (the price in effect at the start of the order date, null on the product's first day).
    """
    table = f"{create_scratch_database(spark, 'orders')}.sales"
    return save_table(reports.enrich_orders(parse_orders(spark, data_dir)), table)


def sql_aggregate_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's quantity-weighted mean price with a Python UDAF called from SQL.

    ``n_orders`` counts all orders for a ``product_id``. ``mean_price`` uses only orders with a
    positive quantity and is null if there are none.
    """
    return reports.compute_weighted_mean_prices(parse_orders(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two baskets, with support counts and lift.

    ``n_a``, ``n_b`` and ``n_both`` count the baskets containing ``product_a``, ``product_b`` and
    both. ``lift`` is the ratio of observed co-occurrence to that expected under independence.
    """
    return behaviour.find_product_pairs(parse_orders(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of any size from checkout baskets.

    Minimum support is three baskets or 1 in 2,000, whichever is greater. Each itemset has its
    sorted ``products``, its size ``n_products`` and its support count ``n_baskets``.
    """
    return behaviour.product_sets(parse_orders(spark, data_dir))


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the graph of consecutive product purchases.

    Returns a ``score`` per ``product_id`` after 20 iterations with a damping factor of 0.85. Edges
    are weighted by the number of direct buyer transitions between products. The scores sum to 1.
    """
    return behaviour.compute_product_pagerank(parse_orders(spark, data_dir))


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM).

    Each ``user_id`` has ``n_orders``, ``spend``, ``recency_days`` and a ``segment`` from 0 (lowest
    spend) to 4. The centroids are saved so new buyers can be assigned without retraining.
    """
    profiles = behaviour.build_buyer_profiles(parse_orders(spark, data_dir))
    model_path = f"{create_scratch_dir(spark, 'segments')}/model.json"
    behaviour.learn_segments(profiles, model_path)
    return behaviour.assign_segments(profiles, model_path)
