"""Load, restate and query the order warehouse tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from linemill.functions.times import month_label
from linemill.plans.orders.records import (
    ORDER_LAYOUT,
    parse_order_lines,
    deduplicate_orders,
)
from linemill.plans.orders.reports import daily_sales, order_month
from linemill.sources import catalog

PRODUCT_REPORT = """
SELECT product_id,
       count(*) AS n_orders,
       count(DISTINCT user_id) AS n_buyers,
       sum(total_price) AS revenue
FROM IDENTIFIER(:orders)
WHERE order_time >= CAST(:start AS TIMESTAMP_NTZ)
  AND order_time < CAST(:end AS TIMESTAMP_NTZ)
  AND total_price >= :least_total
  AND user_id IS DISTINCT FROM :excluded_user
GROUP BY product_id
"""


def build_layers(lines: DataFrame, database: str) -> DataFrame:
    """Build the source, cleaned detail and daily report layers, and return the report."""
    layers = {
        "order_source": lambda raw: raw,
        "order_detail": lambda source: deduplicate_orders(parse_order_lines(source)),
        "daily_sales": daily_sales,
    }
    return catalog.save_layered_tables(lines, database, layers)


def load_by_month(orders: DataFrame, table: str) -> None:
    """Save the orders as ``table``, partitioned by ``month``."""
    catalog.save_table(
        _with_month(orders), table, catalog.StorageSpec(partition_by=["month"])
    )


def restate_latest_months(orders: DataFrame, table: str, months: int = 3) -> list[str]:
    """Overwrite the latest monthly partitions with deduplicated ``orders`` and return those months.

    Rows are read from ``orders``, never from the partitions being overwritten, so an interrupted
    restatement is safe to rerun.
    """
    if months < 1:
        raise ValueError("at least one month must be restated")
    latest_months = catalog.list_partition_values(orders.sparkSession, table)[-months:]
    deduplicated = deduplicate_orders(
        orders.filter(month_label(order_month()).isin(latest_months))
    )
    catalog.dynamic_partition_insert(_with_month(deduplicated), table, overwrite=True)
    return latest_months


def run_product_report(
    spark: SparkSession,
    table: str,
    start: datetime,
    end: datetime,
    least_total: float = 0.0,
    excluded_user: str | None = None,
) -> DataFrame:
    """Aggregate sales by product for orders in ``[start, end)`` totalling at least ``least_total``."""
    return catalog.run_parameterized_query(
        spark,
        PRODUCT_REPORT,
        orders=table,
        # Pass ISO strings, since a datetime would be bound as an instant in the system time zone.
        start=start.isoformat(),
        end=end.isoformat(),
        least_total=float(least_total),
        excluded_user=excluded_user,
    )


def _with_month(orders: DataFrame) -> DataFrame:
    month = month_label(order_month()).alias("month")
    return orders.select(*ORDER_LAYOUT.fields, "total_price", month)
