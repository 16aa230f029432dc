"""Top-N per group, row numbering and global sorts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.operators import windows
from linemill.operators.ordering import Descending, Order, key_name, sort_columns
from linemill.operators.windows import Ranks, Scan, apply_window_measures
from linemill.scratch import MaterializedResult, materialize

# monotonically_increasing_id stores the row index in this many low bits, below the partition ID.
_ROW_INDEX_BITS = 33


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    n: int = 2,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``n`` rows per group, numbered from 1 in the integer column ``rank_col``.

    Ties get distinct row numbers. Each task emits at most ``n`` rows per group, which limits hot
    keys before the shuffle. Spark only does this for small ``n``; otherwise groups are sliced.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window_spec = Window.partitionBy(*keys).orderBy(*sort_columns(order))
        return df.withColumn(rank_col, F.row_number().over(window_spec)).filter(
            F.col(rank_col) <= n
        )
    ranked_df = ordered_groups(df, keys, order, rank_col).filter(F.col(rank_col) <= n)
    return ranked_df.withColumn(rank_col, F.col(rank_col).cast("int"))


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order``."""
    return top_n_per_group(df, keys, order, 1, "_place").drop("_place")


def ordered_groups(
    df: DataFrame | MaterializedResult,
    keys: Sequence[str],
    order: Order,
    position_col: str = "position",
) -> DataFrame:
    """Add each row's number within its group as the bigint column ``position_col``."""
    return apply_window_measures(
        df, keys, Scan(order, **{position_col: windows.position()})
    )


def analytic_functions(
    df: DataFrame, keys: Sequence[str], order: Order, value_col: str
) -> DataFrame:
    """Add common window functions over ``value_col`` within each group.

    ``rank`` and ``dense_rank`` order by descending value. ``previous``, ``next`` and
    ``running_sum`` follow ``order``, whose last column must be unique within a group.
    """
    return apply_window_measures(
        df,
        keys,
        Ranks(
            Descending(value_col),
            key_name(order[-1]),
            rank="rank",
            dense_rank="dense_rank",
        ),
        Scan(
            order,
            previous=windows.previous(value_col),
            next=windows.lead_value(value_col),
            running_sum=windows.running_sum(value_col),
        ),
    )


def row_index_in_partition(row_id: Column) -> Column:
    """Extract the zero-based index within a partition from a ``monotonically_increasing_id``."""
    return row_id.bitwiseAND(2**_ROW_INDEX_BITS - 1)


def number_rows(
    df: DataFrame, order: Order = (), position_col: str = "position"
) -> DataFrame:
    """Assign global row numbers from 1 without moving the data to a single partition.

    Numbering follows ``order``, or input order if omitted. Each partition numbers its own rows and
    offsets them by the row counts of earlier partitions. The result is sorted by row number across
    partitions, so it can be written without another sort.
    """
    ordered_df = df.orderBy(*sort_columns(order)) if order else df
    indexed_df = materialize(
        ordered_df.withColumn("_id", F.monotonically_increasing_id())
    ).rows
    partition_id = F.shiftright("_id", _ROW_INDEX_BITS).cast("int")
    row_index = row_index_in_partition(F.col("_id"))
    # Collects only one count per partition, regardless of table size.
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    offset = F.get(
        F.from_json(F.lit(str(list(offsets))), "array<bigint>"), partition_id
    )
    return indexed_df.select((offset + row_index).alias(position_col), *df.columns)


def secondary_sort(
    df: DataFrame, order: Order, tie_breaker: Order, collapse_ties: bool = True
) -> DataFrame:
    """Sort globally by multiple columns and add the row number as ``position``.

    Ties in ``order`` are resolved by ``tie_breaker``. With ``collapse_ties``, only the first of
    the tied rows is kept.
    """
    if collapse_ties:
        return number_rows(
            dedup_by_key(df, [key_name(key) for key in order], tie_breaker), order
        )
    return number_rows(df, [*order, *tie_breaker])
