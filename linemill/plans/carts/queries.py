"""Queries over the wide-column table ``cell_store`` and its puts, gets and column families."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.operators import cells
from linemill.operators.sharding import SHARD, salt_keys
from linemill.operators.sketches import split_points
from linemill.plans.carts import jobs
from linemill.plans.orders.records import parse_order_lines
from linemill.scratch import create_scratch_dir
from linemill.sources.cell_table import CellTable, store_cells
from linemill.sources.tables import read_table, table_path
from linemill.streaming.runner import foreach_batch_sink, replay, run_streams

SPLIT_POINTS = ("d", "j", "mk", "ms", "s", "w")
START_OF_APRIL_2024 = 1_711_929_600_000

_log = logging.getLogger(__name__)


def _read_cell_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_store")


def _read_column_families(spark: SparkSession, data_dir: str) -> dict[str, int]:
    return cells.collect_families(read_table(spark, data_dir, "cell_families"))


def cells_write_and_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load a table, apply the puts, and read each cart's two latest order IDs.

    Returns the ``ts`` and ``value`` of ``col1:oid`` per ``row_key``, with the latest as ``version``
    1 and the previous one, if any, as 2. Invalid puts are quarantined in the table, and their count
    is logged.
    """
    table = CellTable.create(
        spark,
        create_scratch_dir(spark, "carts"),
        _read_column_families(spark, data_dir),
    )
    table.load(_read_cell_store(spark, data_dir))
    rejected_count = table.put(read_table(spark, data_dir, "cell_puts"))
    _log.info("%d distinct puts were rejected", rejected_count)
    latest_df = table.newest([jobs.CART_COLUMNS["oid"]], versions=2)
    return latest_df.select("row_key", "version", "ts", "value")


def cells_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each cart's latest order ID and product ID as sorted text.

    For each ``row_key`` that has both, returns ``oid`` and ``proid`` as strings, along with the
    exported ``line``.
    """
    target = f"{create_scratch_dir(spark, 'cart-export')}/lines"
    return jobs.export_carts(spark, table_path(data_dir, "cell_store"), target)


def cells_put(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the full version history with valid puts upserted, quarantining invalid puts.

    A put is invalid if it has a null, an empty row key or an undeclared column family. A valid put
    overwrites the matching version or inserts a new one. No version limit is applied.
    """
    puts_df = read_table(spark, data_dir, "cell_puts")
    families = _read_column_families(spark, data_dir)
    return jobs.apply_puts(
        _read_cell_store(spark, data_dir),
        puts_df,
        families,
        create_scratch_dir(spark, "carts"),
    )


def cells_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the full version history with valid delete markers applied.

    A marker deletes one version, or all versions up to its ``ts`` in a cell, column family or row.
    Markers that lack a field required by their kind or reference an undeclared family are
    quarantined.
    """
    markers_df = read_table(spark, data_dir, "cell_deletes")
    families = _read_column_families(spark, data_dir)
    target = create_scratch_dir(spark, "carts")
    return jobs.apply_deletes(
        _read_cell_store(spark, data_dir), markers_df, families, target
    )


def cells_region_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all writes into a table with seven regions, apply the puts, and run a range scan.

    Returns each retained version with a ``row_key`` in ``[ek, pa)``, along with its ``region``.
    Region directories outside that key range are pruned.
    """
    families = _read_column_families(spark, data_dir)
    table = CellTable.create(
        spark, create_scratch_dir(spark, "carts"), families, SPLIT_POINTS
    )
    run_streams(
        foreach_batch_sink(
            replay(_read_cell_store(spark, data_dir)),
            table.path,
            table.put_stream_batch,
        )
    )
    table.put(read_table(spark, data_dir, "cell_puts"))
    table.compact()
    return table.scan(start="ek", stop="pa")


def cells_put_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the valid puts and return the current values that they would change.

    Each changed cell has ``old_ts`` and ``old_value`` (null for a new cell), plus ``new_ts`` and
    ``new_value``. Puts that add an older version or repeat the current bytes are omitted.
    """
    puts_df = read_table(spark, data_dir, "cell_puts")
    families = _read_column_families(spark, data_dir)
    valid_df, _ = cells.validate_puts(puts_df, families)
    return cells.preview_puts(_read_cell_store(spark, data_dir), valid_df)


def cells_retain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the table, applying each column family's version limit.

    Each cell's latest versions by ``ts`` are retained. Cells in undeclared families are dropped.
    """
    retained_df = cells.apply_retention(
        _read_cell_store(spark, data_dir), _read_column_families(spark, data_dir)
    )
    return store_cells(retained_df, f"{create_scratch_dir(spark, 'carts')}/compacted")


def cells_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all get requests.

    Each ``get_id`` yields one row per requested cell and ``version``, where 1 is the latest.
    Results are capped at the column family's version limit. A request with no match yields no rows.
    """
    requests_df = read_table(spark, data_dir, "cell_gets")
    return cells.cells_get(
        _read_cell_store(spark, data_dir),
        requests_df,
        _read_column_families(spark, data_dir),
    )


def cells_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the current cell values into one row per cart.

    Every ``row_key`` has the ``CART_COLUMNS`` as strings, null for a cell that was never written.
    """
    return cells.pivot_latest_cells(
        _read_cell_store(spark, data_dir), jobs.CART_COLUMNS
    )


def decode_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every cell's current value as text, flagging values that are not valid UTF-8.

    Invalid sequences become U+FFFD in ``text``. ``is_exact`` is true if nothing was replaced.
    """
    return cells.decode_cells(
        cells.get_latest_writes(_read_cell_store(spark, data_dir))
    )


def cells_column_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report current and post-compaction storage per column, to show whether compaction is due.

    Each ``family`` and ``qualifier`` has ``stored_writes``, ``stored_bytes``, ``kept_writes`` and
    ``kept_bytes``.
    """
    return cells.column_usage(
        _read_cell_store(spark, data_dir), _read_column_families(spark, data_dir)
    )


def cells_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the order log into a wide-column table keyed by user and product.

    Each order's raw price, quantity and title (if present) are written with the order time as
    ``ts`` and ``line_id`` as ``seq``. Repeat purchases of a product therefore create additional
    versions.
    """
    cells_df = jobs.orders_to_cells(read_table(spark, data_dir, "order_log"))
    return store_cells(cells_df, f"{create_scratch_dir(spark, 'order-cells')}/cells")


def cells_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy each cart's current order ID, status and product ID into another table.

    The copy has one write per cell and preserves its ``ts``, ``seq`` and value bytes.
    """
    columns = jobs.cart_columns("oid", "status", "proid").values()
    current_df = cells.select_current_cells(_read_cell_store(spark, data_dir), columns)
    return store_cells(current_df, f"{create_scratch_dir(spark, 'carts')}/copy")


def cells_sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize carts by status, using SQL over a typed view of the table.

    Each current ``status``, or null for carts without one, has ``n_rows`` carts, ``n_products``
    distinct products and their total ``units``. Non-integer quantities are ignored.
    """
    return jobs.summarize_carts_by_status(_read_cell_store(spark, data_dir))


def cells_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a point-in-time snapshot of the table as of the start of April 2024.

    Each cell has its latest write with a ``ts`` at or before the cutoff, even if that write arrived
    late or would be dropped by compaction.
    """
    return cells.get_cells_as_of(_read_cell_store(spark, data_dir), START_OF_APRIL_2024)


def cells_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed with the before and after values of every cell change.

    At ``ts`` the cell changed from ``old_value``, which is null for its first version, to
    ``new_value``. Versions that are byte-identical to the previous version are omitted.
    """
    return cells.build_change_feed(_read_cell_store(spark, data_dir))


def cells_orders_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile cart contents with sales for each product.

    Each ``product_id`` has the ``n_carts`` that currently contain it, ``n_orders`` and ``revenue``.
    ``found_in`` is carts, orders or both, which identifies IDs missing from either source.
    """
    orders_df = parse_order_lines(read_table(spark, data_dir, "order_log"))
    return jobs.reconcile_carts_with_orders(
        _read_cell_store(spark, data_dir), orders_df
    )


def range_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the table in seven regions by row key, and return each key's region and write count.

    The ``shard`` of a ``row_key`` is the number of ``SPLIT_POINTS`` less than or equal to it.
    Replayed writes are deduplicated before they are stored and counted in ``n_writes``.
    """
    target = f"{create_scratch_dir(spark, 'carts')}/regions"
    sharded_df = jobs.store_in_regions(
        _read_cell_store(spark, data_dir), SPLIT_POINTS, target
    )
    return sharded_df.groupBy("row_key", SHARD).agg(F.count("*").alias("n_writes"))


def salt_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salt each write's key, spreading row keys with at least 1% of writes over sixteen buckets.

    A hot ``row_key`` derives its ``salt`` from the hash of ``seq``, and all other keys get 0.
    ``salted_key`` is the row key prefixed with the salt, as in ``07|key``.
    """
    writes_df = _read_cell_store(spark, data_dir).select("seq", "row_key").distinct()
    return salt_keys(writes_df, "row_key", by="seq")


def approx_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate split points that divide the table into sixteen regions with similar row counts.

    ``split_no`` ranges from 1 to 15. Each ``split_key`` is an existing row key, with a rank error
    of at most 1% of the total key count.
    """
    return split_points(_read_cell_store(spark, data_dir), "row_key", regions=16)
