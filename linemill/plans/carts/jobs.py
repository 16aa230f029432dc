"""Jobs for the cart table, whose row key combines a shop code and a cart number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.numbers import to_int
from linemill.functions.text import decode_utf8
from linemill.functions.times import epoch_millis
from linemill.operators import cell_deletes, cells
from linemill.operators.ordering import Descending
from linemill.operators.records import parse_delimited
from linemill.operators.sharding import SHARD, range_shard
from linemill.plans.orders.records import ORDER_LAYOUT
from linemill.plans.orders.reports import sales_measures
from linemill.scratch import materialize
from linemill.sources import filesystem
from linemill.sources.catalog import run_parameterized_query, generate_unique_name
from linemill.sources.cell_table import scan_cells, store_cells
from linemill.sources.columnar import write_columnar
from linemill.sources.text import write_text

CART_COLUMNS = {
    "oid": "col1:oid",
    "status": "col1:status",
    "proid": "col2:proid",
    "qty": "col2:qty",
    "note": "col2:note",
}

STATUS_REPORT = """
SELECT status,
       count(*) AS n_rows,
       count(DISTINCT proid) AS n_products,
       coalesce(sum(qty), 0) AS units
FROM IDENTIFIER(:carts)
GROUP BY status
"""


def cart_columns(*names: str) -> dict[str, str]:
    """Return the subset of ``CART_COLUMNS`` with the given names."""
    return {name: CART_COLUMNS[name] for name in names}


def export_carts(
    spark: SparkSession, table: str, target: str, strict: bool = False
) -> DataFrame:
    """Write each cart's row key, order ID and product ID as sorted, tab-separated lines.

    A cart missing either ID is dropped, or fails the job if ``strict`` is set.
    """
    filesystem.require_absent(spark, target)
    columns = cart_columns("oid", "proid")
    on_missing = "fail" if strict else "drop"
    exported_df = materialize(
        cells.export_cells(scan_cells(spark, table), columns, on_missing)
    ).rows
    # Values may contain tabs, so carts can yield duplicate lines. Range partitioning co-locates them.
    lines_df = exported_df.select("line").repartitionByRange("line").distinct()
    write_text(lines_df.sortWithinPartitions("line"), target, ["line"])
    return exported_df


def apply_puts(
    existing_df: DataFrame, puts_df: DataFrame, families: cells.Families, target: str
) -> DataFrame:
    """Write the full history with valid puts upserted to ``cells``, and invalid puts to ``rejected``.

    Both are new directories under ``target``, so an interrupted run cannot corrupt the input.
    """
    valid_df, rejected_df = cells.validate_puts(puts_df, families)
    write_columnar(rejected_df, f"{target}/rejected")
    return store_cells(cells.cells_put(existing_df, valid_df), f"{target}/cells")


def apply_deletes(
    existing_df: DataFrame, markers_df: DataFrame, families: cells.Families, target: str
) -> DataFrame:
    """Apply valid delete markers to the history, using the same output layout as ``apply_puts``."""
    valid_df, rejected_df = cell_deletes.validate_markers(markers_df, families)
    write_columnar(rejected_df, f"{target}/rejected")
    return store_cells(
        cell_deletes.cells_delete(existing_df, valid_df), f"{target}/cells"
    )


def orders_to_cells(lines_df: DataFrame) -> DataFrame:
    """Convert order lines to cell versions keyed by ``user_product``, preserving raw values."""
    return cells.rows_to_cells(
        parse_delimited(lines_df, ORDER_LAYOUT),
        row_key=F.concat_ws("_", "user_id", "product_id"),
        ts=epoch_millis(F.col("order_time")),
        seq=F.col("line_id"),
        columns={
            "col1:price": ORDER_LAYOUT.written("unit_price"),
            "col1:num": ORDER_LAYOUT.written("purchase_num"),
            "col2:title": F.nullif(F.col("title"), F.lit("")),
        },
    )


def store_in_regions(
    writes_df: DataFrame, split_points: Sequence[str], target: str
) -> DataFrame:
    """Deduplicate writes and store them sharded by key range, sorted by cell, newest first."""
    sharded_df = range_shard(writes_df.distinct(), "row_key", split_points)
    order = [*cells.CELL_KEY, Descending("ts"), Descending("seq")]
    return write_columnar(sharded_df, target, order=order, folders=[SHARD])


def summarize_carts_by_status(writes_df: DataFrame) -> DataFrame:
    """Count carts, distinct products and units per current status, using SQL over a typed view."""
    view_name = generate_unique_name("carts")
    cells.register_cells_view(
        writes_df, view_name, cart_columns("status", "proid", "qty"), {"qty": to_int}
    )
    return run_parameterized_query(
        writes_df.sparkSession, STATUS_REPORT, carts=view_name
    )


def reconcile_carts_with_orders(
    writes_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Full outer join cart counts and sales by product, recording the source in ``found_in``."""
    product_id = decode_utf8(F.col("value")).alias("product_id")
    product_cells_df = cells.select_current_cells(writes_df, [CART_COLUMNS["proid"]])
    cart_counts_df = product_cells_df.groupBy(product_id).agg(
        F.count("*").alias("n_carts")
    )
    sales_df = orders_df.groupBy("product_id").agg(
        *sales_measures("n_orders", "revenue")
    )
    found_in = F.when(F.isnull("n_orders"), "carts").when(F.isnull("n_carts"), "orders")
    joined_df = cart_counts_df.join(sales_df, "product_id", "full")
    return joined_df.withColumn("found_in", found_in.otherwise("both")).fillna(0)
