"""Sales reports built on the output of ``parse_order_lines``.

Window functions run on daily or monthly aggregates, so the date range bounds their partition size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.times import month_label, month_number, year_label
from linemill.operators.ordering import Descending
from linemill.operators.ranking import dedup_by_key, top_n_per_group
from linemill.operators.sketches import approx_quantiles
from linemill.operators.skew import lookup_join, max_rows_per_slice
from linemill.operators.user_code import Aggregate, register_aggregate_udf
from linemill.scratch import materialize

_SALES_MEASURES = {
    "n_orders": "count(*)",
    "n_buyers": "count(DISTINCT user_id)",
    "n_products": "count(DISTINCT product_id)",
    "units": "sum(purchase_num)",
    "revenue": "sum(total_price)",
}

WEIGHTED_MEAN = Aggregate(
    of_row=lambda value, weight: (value * weight, weight) if weight > 0 else (0.0, 0),
    merge=lambda left, right: (left[0] + right[0], left[1] + right[1]),
    finish=lambda sums: sums[0] / sums[1] if sums[1] else None,
)

_MEAN_PRICES_SQL = """
SELECT product_id, n_orders, weighted_mean_merge(part) AS mean_price
FROM (
    SELECT product_id, n_orders, weighted_mean_partial(unit_price, purchase_num) AS part
    FROM {orders}
    GROUP BY product_id, n_orders, part_no
)
GROUP BY product_id, n_orders
"""
_MAX_PART_ROWS = 1_000_000


def order_date() -> Column:
    """Return ``order_time`` cast to a date."""
    return F.col("order_time").cast("date")


def order_month() -> Column:
    """Return the ``month_number`` of ``order_time``."""
    return month_number(F.col("order_time"))


def sales_measures(*names: str) -> list[Column]:
    """Return aggregate expressions for the named sales measures shared by all reports."""
    return [F.expr(_SALES_MEASURES[name]).alias(name) for name in names]


def daily_sales(orders: DataFrame) -> DataFrame:
    """Aggregate orders, buyers, products, units and revenue by ``order_date``."""
    return orders.groupBy(order_date().alias("order_date")).agg(
        *sales_measures(*_SALES_MEASURES)
    )


def rank_top_products(orders: DataFrame, n: int = 10) -> DataFrame:
    """Return each month's top ``n`` products by units sold, with their latest title that month.

    Products are ranked on simple sums first, so distinct buyers and titles, which are expensive to
    shuffle, are aggregated only for the top products.
    """
    keys = ["month", "product_id"]
    with_month = orders.withColumn("month", order_month())
    units_sold = with_month.groupBy(*keys).agg(*sales_measures("units"))
    top_products = top_n_per_group(
        units_sold, ["month"], [Descending("units"), "product_id"], n
    )
    latest_title = F.max_by("title", F.struct("order_time", "line_id")).alias("title")
    return (
        lookup_join(with_month, top_products, keys)
        .groupBy(*keys, "place", "units")
        .agg(latest_title, *sales_measures("revenue", "n_buyers"))
        .withColumn("month", month_label(F.col("month")))
        .select("month", "place", "product_id", "title", "units", "revenue", "n_buyers")
    )


def compute_monthly_spend(orders: DataFrame) -> DataFrame:
    """Compute each buyer's monthly, previous-month, rolling three-month and cumulative spend."""
    monthly_spend = orders.groupBy("user_id", order_month().alias("number")).agg(
        F.count("*").alias("n_orders"), F.sum("total_price").alias("spend")
    )

    def sum_spend_between(start: int, end: int) -> Column:
        window = (
            Window.partitionBy("user_id").orderBy("number").rangeBetween(start, end)
        )
        return F.zeroifnull(F.sum("spend").over(window))

    return monthly_spend.select(
        "user_id",
        month_label(F.col("number")).alias("month"),
        "n_orders",
        "spend",
        sum_spend_between(-1, -1).alias("prev_spend"),
        sum_spend_between(-2, 0).alias("spend_3m"),
        sum_spend_between(Window.unboundedPreceding, 0).alias("spend_to_date"),
    )


def build_calendar_rollup(orders: DataFrame) -> DataFrame:
    """Roll up orders, exact distinct buyers and revenue by day, month and year, and overall."""
    day = order_date()
    measures = ["n_orders", "n_buyers", "revenue"]
    with_periods = orders.withColumns(
        {"year": F.trunc(day, "year"), "month": order_month(), "day": day}
    )
    totals = with_periods.rollup("year", "month", "day").agg(*sales_measures(*measures))
    labels = {
        "day": F.col("day").cast("string"),
        "month": month_label(F.col("month")),
        "year": year_label(F.col("year")),
    }
    level = F.coalesce(
        *(F.when(F.isnotnull(name), name) for name in labels), F.lit("all")
    )
    period = F.coalesce(*labels.values(), F.lit("all"))
    labelled = totals.select(level.alias("level"), period.alias("period"), *measures)
    # A rollup of empty input has no grand total, so union in a row of zeros to guarantee one.
    zero_row = orders.sparkSession.sql("SELECT 'all', 'all', 0L, 0L, 0D")
    return (
        labelled.union(zero_row)
        .groupBy("level", "period")
        .agg(*(F.sum(m).alias(m) for m in measures))
    )


def estimate_monthly_quantiles(orders: DataFrame) -> DataFrame:
    """Return the order count and approximate p50, p90 and p99 order totals per month."""
    with_month = orders.withColumn("month", order_month())
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = approx_quantiles(with_month, ["month"], "total_price", probabilities)
    return quantiles.withColumn("month", month_label(F.col("month")))


def compute_cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention for buyer cohorts defined by first-purchase month."""
    active_months = orders.select("user_id", order_month().alias("month")).distinct()
    buyer_counts = (
        active_months.withColumn(
            "first", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy("first", (F.col("month") - F.col("first")).alias("months_since"))
        .agg(F.count("*").alias("n_buyers"))
    )
    # Every buyer is active in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max("n_buyers").over(Window.partitionBy("first"))
    return buyer_counts.select(
        month_label(F.col("first")).alias("cohort"),
        "months_since",
        "n_buyers",
        cohort_size.alias("cohort_size"),
        (F.col("n_buyers") / cohort_size).alias("retention"),
    )


def price_history(orders: DataFrame) -> DataFrame:
    """Build an SCD type 2 history of daily closing prices; current rows have a null ``valid_to``."""
    prices = orders.select(
        "product_id",
        order_date().alias("valid_from"),
        "order_time",
        "line_id",
        "unit_price",
    )
    latest_first = [Descending("order_time"), Descending("line_id")]
    closing_prices = dedup_by_key(prices, ["product_id", "valid_from"], latest_first)
    window = Window.partitionBy("product_id").orderBy("valid_from")
    price_changes = closing_prices.withColumn(
        "before", F.lag("unit_price").over(window)
    ).filter(~F.col("before").eqNullSafe(F.col("unit_price")))
    valid_to = F.lead("valid_from").over(window).alias("valid_to")
    return price_changes.select("product_id", "valid_from", valid_to, "unit_price")


def enrich_orders(orders: DataFrame) -> DataFrame:
    """Enrich each order with ``first_order_date``, ``current_title`` and ``opening_price``.

    The opening price is the closing price on the product's previous day with orders. Precomputing
    it per product and day replaces a range join against ``price_history`` with an equi-join.
    """
    columns = [
        "line_id",
        "user_id",
        "product_id",
        "order_time",
        "unit_price",
        "purchase_num",
    ]
    facts = materialize(orders.select(*columns, "title", order_date().alias("day")))
    buyers = facts.rows.groupBy("user_id").agg(F.min("day").alias("first_order_date"))
    latest_first = [Descending("order_time"), Descending("line_id")]
    day_desc_window = Window.partitionBy("product_id").orderBy(F.desc("day"))
    product_days = dedup_by_key(facts.rows, ["product_id", "day"], latest_first).select(
        "product_id",
        "day",
        F.first("title").over(day_desc_window).alias("current_title"),
        F.lead("unit_price").over(day_desc_window).alias("opening_price"),
    )
    with_buyers = lookup_join(facts, buyers, ["user_id"]).drop("title")
    enriched = lookup_join(with_buyers, product_days, ["product_id", "day"])
    return enriched.select(
        *columns, "first_order_date", "current_title", "opening_price"
    )


def compute_weighted_mean_prices(orders: DataFrame) -> DataFrame:
    """Compute the order count and ``WEIGHTED_MEAN`` price per product, salting skewed keys."""
    register_aggregate_udf(
        orders.sparkSession, "weighted_mean", WEIGHTED_MEAN, "double"
    )
    sales = materialize(
        orders.select("line_id", "product_id", "unit_price", "purchase_num")
    )
    order_counts = sales.rows.groupBy("product_id").agg(*sales_measures("n_orders"))
    n_salt_buckets = F.ceil(
        F.col("n_orders") / min(max_rows_per_slice(sales), _MAX_PART_ROWS)
    )
    with_counts = lookup_join(sales, order_counts, ["product_id"])
    salted = with_counts.withColumn(
        "part_no", F.pmod(F.xxhash64("line_id"), n_salt_buckets)
    )
    return orders.sparkSession.sql(_MEAN_PRICES_SQL, orders=salted)
