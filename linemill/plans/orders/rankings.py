"""Per-buyer ranking, sorting and sharding of orders."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators.ordering import Descending
from linemill.operators.ranking import (
    analytic_functions,
    ordered_groups,
    top_n_per_group,
)
from linemill.operators.sharding import SHARD, shard_by_subkey
from linemill.operators.user_code import reduce_groups
from linemill.operators.windows import running_max
from linemill.plans.orders.records import parse_order_lines
from linemill.scratch import materialize
from linemill.sources.columnar import write_columnar
from linemill.sources.text import write_sorted_shards, scan_text

USER_MONTH_KEYS = ["user_id", "year_month"]
TOTAL_PRICE_DESC_ORDER = [Descending("total_price"), "line_id"]
USER_SHARDS = 8


def top_orders(orders: DataFrame, n: int = 2) -> DataFrame:
    """Return the top ``n`` orders by total per user and month, with their rank in ``place``."""
    totals = orders.select(*USER_MONTH_KEYS, "line_id", "total_price")
    ranked = top_n_per_group(totals, USER_MONTH_KEYS, TOTAL_PRICE_DESC_ORDER, n)
    return ranked.select(*USER_MONTH_KEYS, "place", "line_id", "total_price")


def write_top_orders(
    spark: SparkSession,
    source: str,
    target: str,
    n: int = 2,
    shards: int = USER_SHARDS,
    strict: bool = False,
) -> DataFrame:
    """Write the top ``n`` orders per user and month as 'user month TAB total' lines.

    Output is sharded by user and sorted lexicographically by user and month, then by descending
    total. Returns the ``top_orders`` rows that were written.
    """
    top_n = top_orders(
        parse_order_lines(scan_text(spark, source, with_ids=True), strict), n
    )
    fields = [F.concat_ws(" ", *USER_MONTH_KEYS), "total_price"]
    sharded = shard_by_subkey(top_n, "user_id", shards)
    return write_sorted_shards(
        sharded, target, fields, [*USER_MONTH_KEYS, "place"]
    ).select(*top_n.columns)


def store_by_user(orders: DataFrame, path: str, shards: int = USER_SHARDS) -> DataFrame:
    """Write order totals sharded by user and sorted by user, month and descending total."""
    totals = orders.select("line_id", *USER_MONTH_KEYS, "total_price")
    # Materialize because the sort scans its input twice, first to sample range partition bounds.
    sharded = materialize(shard_by_subkey(totals, "user_id", shards)).rows
    return write_columnar(
        sharded,
        path,
        order=[*USER_MONTH_KEYS, *TOTAL_PRICE_DESC_ORDER],
        folders=[SHARD],
    )


def build_purchase_history(orders: DataFrame) -> DataFrame:
    """Compute each order's rank by total and chronological lag, lead and running total per buyer."""
    totals = orders.select("line_id", "user_id", "order_time", "total_price")
    history = analytic_functions(
        totals, ["user_id"], ["order_time", "line_id"], "total_price"
    )
    return history.withColumnsRenamed(
        {
            "rank": "total_rank",
            "dense_rank": "total_dense_rank",
            "previous": "prev_total",
            "next": "next_total",
            "running_sum": "running_total",
        }
    )


def find_record_high_orders(orders: DataFrame) -> DataFrame:
    """Return each buyer's first order and every order that exceeds all their previous totals.

    Results are numbered in ``record_no``. Long histories are processed in slices, each seeded with
    the maximum total of the preceding slices.
    """
    columns = ["line_id", "order_time", "total_price"]
    record_highs = reduce_groups(
        orders.select("user_id", *columns),
        keys=["user_id"],
        order=["order_time", "line_id"],
        function=_iter_record_highs,
        schema="user_id string, line_id bigint, order_time timestamp_ntz, total_price double",
        carry={"highest_before": running_max("total_price")},
    )
    numbered = ordered_groups(
        record_highs, ["user_id"], ["order_time", "line_id"], "record_no"
    )
    return numbered.select("user_id", F.col("record_no").cast("int"), *columns)


def _iter_record_highs(history: Iterable) -> Iterator[tuple]:
    max_total = None
    for order in history:
        previous_max = order.highest_before if max_total is None else max_total
        if previous_max is None or order.total_price > previous_max:
            max_total = order.total_price
            yield order.user_id, order.line_id, order.order_time, order.total_price
