"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in one task, which becomes a straggler when one key holds a large
share of the rows. ``apply_window_measures`` splits skewed groups into contiguous slices, evaluates
the window within each slice, and adjusts the results with carry values from the other slices: a
count, a sum or a boundary value. The results are exact regardless of the slice boundaries. Small
groups are not split and need no adjustment.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from linemill.operators.ordering import (
    Order,
    SortKey,
    key_name,
    sort_columns,
    sort_struct,
)
from linemill.operators.skew import (
    SAMPLES_PER_SLICE,
    null_safe_broadcast_join,
    sample_for_planning,
    max_rows_per_slice,
)
from linemill.scratch import MaterializedResult, materialize

_SLICE = "_slice"
_CARRY = "_carry"

Carry = Callable[[str], Column]


@dataclass(frozen=True)
class Measure:
    """A window function decomposed into four steps so that it can be computed per slice.

    For a running sum, ``within_slice`` is the running sum over the rows of one slice, and
    ``summarize_slice`` is that slice's total. ``across_slices`` sums the totals of the preceding
    slices, and ``correct`` adds this carry value to each row. The carry is null for unsliced groups.
    """

    within_slice: Callable[[WindowSpec], Column]
    summarize_slice: Callable[[Column], Column]
    across_slices: Callable[[Column, WindowSpec], Column]
    correct: Callable[[Column, Column], Column]


def position() -> Measure:
    """Return a measure for the 1-based row number within the group, as a bigint."""
    return Measure(
        within_slice=lambda window: F.row_number().over(window).cast("long"),
        summarize_slice=lambda _: F.count("*"),
        across_slices=lambda row_count, window: F.sum(row_count).over(
            _preceding_frame(window)
        ),
        correct=_null_safe_add,
    )


def group_size() -> Measure:
    """Return a measure for the row count of the group."""
    return Measure(
        within_slice=lambda window: F.count("*").over(_unbounded_frame(window)),
        summarize_slice=lambda _: F.count("*"),
        across_slices=lambda row_count, window: F.sum(row_count).over(
            _unbounded_frame(window)
        ),
        correct=lambda local, carried: F.coalesce(carried, local),
    )


def running_sum(column: Column | str) -> Measure:
    """Return a measure for the sum of ``column`` up to and including the current row."""
    return Measure(
        within_slice=lambda window: F.sum(column).over(_cumulative_frame(window)),
        summarize_slice=lambda _: F.sum(column),
        across_slices=lambda slice_sum, window: F.sum(slice_sum).over(
            _preceding_frame(window)
        ),
        correct=_null_safe_add,
    )


def running_max(column: Column | str) -> Measure:
    """Return a measure for the maximum of ``column`` up to and including the current row."""
    return Measure(
        within_slice=lambda window: F.max(column).over(_cumulative_frame(window)),
        summarize_slice=lambda _: F.max(column),
        across_slices=lambda slice_max, window: F.max(slice_max).over(
            _preceding_frame(window)
        ),
        correct=F.greatest,
    )


def group_sum(column: Column | str) -> Measure:
    """Return a measure for the sum of ``column`` over the entire group."""
    return Measure(
        within_slice=lambda window: F.sum(column).over(_unbounded_frame(window)),
        summarize_slice=lambda _: F.sum(column),
        across_slices=lambda slice_sum, window: F.sum(slice_sum).over(
            _unbounded_frame(window)
        ),
        correct=lambda local, carried: F.coalesce(carried, local),
    )


def previous(column: str) -> Measure:
    """Return a lag measure: ``column`` from the previous row, or null for the first row."""
    return _offset_measure(column, F.lag, F.max_by)


def lead_value(column: str) -> Measure:
    """Return a lead measure: ``column`` from the next row, or null for the last row."""
    return _offset_measure(column, F.lead, F.min_by)


class Scan:
    """Named measures that share a sort order, which must have no ties within a group."""

    def __init__(self, order: Order, **measures: Measure):
        self.order = list(order)
        self._measures = measures

    def carries(self, sliced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute each slice's carry values from the other slices in its group."""
        sort_key = sort_struct(self.order, sliced_df.schema)
        window = Window.partitionBy(*keys).orderBy(_SLICE)
        measures = self._measures.items()
        slice_stats_df = sliced_df.groupBy(*keys, _SLICE).agg(
            *(
                measure.summarize_slice(sort_key).alias(name)
                for name, measure in measures
            )
        )
        carry_struct = F.struct(
            *(
                measure.across_slices(F.col(name), window).alias(name)
                for name, measure in measures
            )
        )
        return slice_stats_df.select(*keys, _SLICE, carry_struct.alias(_CARRY))

    def columns(self, partition: WindowSpec, get_carry: Carry) -> dict[str, Column]:
        """Build the output columns from a slice's window partition and carry values."""
        window = partition.orderBy(*sort_columns(self.order))
        return {
            name: measure.correct(measure.within_slice(window), get_carry(name))
            for name, measure in self._measures.items()
        }


class Ranks:
    """Rank and dense rank by one column, as bigints.

    ``tiebreaker`` names a column that uniquely identifies rows. It does not affect the ranks; it
    allows a long run of ties to be split across slices.
    """

    def __init__(self, by: SortKey, tiebreaker: str, *, rank: str, dense_rank: str):
        self.order = [by, tiebreaker]
        self._by = by
        self._rank = rank
        self._dense_rank = dense_rank

    def carries(self, sliced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Count the rows and distinct values that precede each slice.

        If a slice starts with the last value of the previous slice, its carry also includes the
        rank assigned at the start of that run of ties.
        """
        sort_key = sort_struct([self._by], sliced_df.schema)
        ties_df = sliced_df.groupBy(*keys, _SLICE, key_name(self._by)).agg(
            F.count("*").alias("_ties")
        )
        slice_stats_df = ties_df.groupBy(*keys, _SLICE).agg(
            F.sum("_ties").alias("_rows"),
            F.count("*").alias("_values"),
            F.min(sort_key).alias("_first"),
            F.max(sort_key).alias("_last"),
            F.max_by("_ties", sort_key).alias("_last_ties"),
        )
        window = Window.partitionBy(*keys).orderBy(_SLICE)
        offsets_df = slice_stats_df.withColumns(
            {
                "_rows_before": F.zeroifnull(
                    F.sum("_rows").over(_preceding_frame(window))
                ),
                "_continues": F.col("_first").eqNullSafe(F.lag("_last").over(window)),
            }
        )
        rows_before = F.col("_rows_before")
        continues_tie = F.col("_continues")
        n_new_values = F.col("_values") - continues_tie.cast("long")
        last_rank = F.when(
            n_new_values > 0, rows_before + F.col("_rows") - F.col("_last_ties") + 1
        )
        carry_struct = F.struct(
            rows_before.alias("rows_before"),
            (
                F.sum(n_new_values).over(_cumulative_frame(window)) - F.col("_values")
            ).alias("values_before"),
            F.when(
                continues_tie, F.max(last_rank).over(_preceding_frame(window))
            ).alias("continued_rank"),
        )
        return offsets_df.select(*keys, _SLICE, carry_struct.alias(_CARRY))

    def columns(self, partition: WindowSpec, get_carry: Carry) -> dict[str, Column]:
        """Build the output columns from a slice's window partition and carry values."""
        window = partition.orderBy(*sort_columns([self._by]))
        local_rank = F.rank().over(window).cast("long")
        continued_rank = F.when(local_rank == 1, get_carry("continued_rank"))
        return {
            self._rank: F.coalesce(
                continued_rank, _null_safe_add(local_rank, get_carry("rows_before"))
            ),
            self._dense_rank: _null_safe_add(
                F.dense_rank().over(window).cast("long"), get_carry("values_before")
            ),
        }


def apply_window_measures(
    df: DataFrame | MaterializedResult, keys: Sequence[str], *passes: Scan | Ranks
) -> DataFrame:
    """Add the output columns of each window pass, partitioned by ``keys``.

    The input is materialized once. Unsliced groups are shuffled once, and skewed groups once per
    pass. The slice boundaries and carry values, at most one of each per slice, are broadcast.
    """
    if not keys:
        raise ValueError(
            "groups need at least one key; number_rows orders a whole table"
        )
    table = materialize(df)
    boundaries = _compute_slice_boundaries(table, keys, passes)
    if not boundaries:
        return _apply_unsliced_windows(table.rows, keys, *passes)
    if len(passes) == 1:
        return _apply_sliced_window(table.rows, table.rows, boundaries[0], passes[0])
    hot_keys_df = boundaries[0].points.select(*keys)
    skewed_df = materialized_df = materialize(
        null_safe_broadcast_join(table.rows, hot_keys_df, keys, "left_semi")
    ).rows
    for pass_boundaries, window_pass in zip(boundaries, passes):
        skewed_df = _apply_sliced_window(
            skewed_df, materialized_df, pass_boundaries, window_pass
        )
    unskewed_df = null_safe_broadcast_join(table.rows, hot_keys_df, keys, "left_anti")
    return _apply_unsliced_windows(unskewed_df, keys, *passes).unionByName(skewed_df)


def slice_groups(df: DataFrame, keys: Sequence[str], scan: Scan) -> DataFrame:
    """Split skewed groups as ``apply_window_measures`` does, for custom per-slice processing.

    Adds each row's ``slice`` and a ``carried`` struct with the carry value of each measure. The
    struct is null for unsliced groups. A slice never spans partitions.
    """
    table = materialize(df)
    if boundaries := _compute_slice_boundaries(table, keys, [scan]):
        sliced_df = boundaries[0].dealt(table.rows, table.rows, scan)
    else:
        single_slice_df = table.rows.withColumn(_SLICE, F.lit(0))
        null_carry = F.lit(None).cast(
            scan.carries(single_slice_df, keys).schema[_CARRY].dataType
        )
        sliced_df = single_slice_df.repartition(*keys).withColumn(_CARRY, null_carry)
    return sliced_df.withColumnsRenamed({_SLICE: "slice", _CARRY: "carried"})


@dataclass(frozen=True)
class _SliceBoundaries:
    """For each hot key, the ordered values of the sort key ``place`` that start a new slice."""

    keys: Sequence[str]
    place: Column
    points: DataFrame
    longest: int

    def dealt(
        self, df: DataFrame, materialized_df: DataFrame, window_pass: Scan | Ranks
    ) -> DataFrame:
        """Repartition ``df`` by slice, with carries from the hot-key rows in ``materialized_df``."""
        carries_df = window_pass.carries(
            self._numbered(materialized_df, "inner"), self.keys
        )
        sliced_df = self._numbered(df, "left").repartition(*self.keys, _SLICE)
        return null_safe_broadcast_join(
            sliced_df, carries_df, [*self.keys, _SLICE], "left"
        )

    def _numbered(self, df: DataFrame, how: str) -> DataFrame:
        """Assign each row's slice by binary search, unrolled to stay in whole-stage codegen."""
        sliced_df = null_safe_broadcast_join(
            df, self.points, self.keys, how
        ).withColumn(_SLICE, F.lit(0))
        for bit in reversed(range(self.longest.bit_length())):
            reached_boundary = (
                F.get("_cuts", F.col(_SLICE) + (2**bit - 1)) <= self.place
            )
            sliced_df = sliced_df.withColumn(
                _SLICE, F.col(_SLICE) + F.when(reached_boundary, 2**bit).otherwise(0)
            )
        return sliced_df.drop("_cuts")


def _apply_unsliced_windows(
    df: DataFrame, keys: Sequence[str], *passes: Scan | Ranks
) -> DataFrame:
    for window_pass in passes:
        df = df.withColumns(
            window_pass.columns(Window.partitionBy(*keys), lambda _: F.lit(None))
        )
    return df


def _apply_sliced_window(
    df: DataFrame,
    materialized_df: DataFrame,
    boundaries: _SliceBoundaries,
    window_pass: Scan | Ranks,
) -> DataFrame:
    columns = window_pass.columns(
        Window.partitionBy(*boundaries.keys, _SLICE), F.col(_CARRY).getField
    )
    return (
        boundaries.dealt(df, materialized_df, window_pass)
        .withColumns(columns)
        .drop(_SLICE, _CARRY)
    )


def _compute_slice_boundaries(
    table: MaterializedResult, keys: Sequence[str], passes: Sequence[Scan | Ranks]
) -> list[_SliceBoundaries]:
    """Return each pass's slice boundaries from one bounded sample, or ``[]`` if no key is hot."""
    if table.count <= max_rows_per_slice(table):
        return []

    def collect_boundaries(sort_key: Column) -> Column:
        sorted_samples = F.sort_array(F.collect_list(sort_key))
        return F.filter(
            sorted_samples, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
        )

    sort_keys = {
        f"_cuts_{i}": sort_struct(p.order, table.rows.schema)
        for i, p in enumerate(passes)
    }
    grouped_sample = sample_for_planning(table).groupBy(*keys)
    boundaries_df = grouped_sample.agg(
        *(
            collect_boundaries(sort_key).alias(name)
            for name, sort_key in sort_keys.items()
        )
    )
    hot_keys = materialize(
        boundaries_df.filter(F.size("_cuts_0") > 0), longest=F.max(F.size("_cuts_0"))
    )
    max_boundaries = hot_keys.measures["longest"]
    return [
        _SliceBoundaries(
            keys,
            sort_key,
            hot_keys.rows.select(*keys, F.col(name).alias("_cuts")),
            max_boundaries,
        )
        for name, sort_key in sort_keys.items()
        if hot_keys.count
    ]


def _offset_measure(
    column: str, offset_fn: Callable, boundary_agg: Callable
) -> Measure:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    value_struct = F.struct(F.col(column).alias("value"))
    return Measure(
        within_slice=lambda window: offset_fn(value_struct).over(window),
        summarize_slice=lambda sort_key: boundary_agg(value_struct, sort_key),
        across_slices=lambda value, window: offset_fn(value).over(window),
        correct=lambda local, carried: F.coalesce(local, carried)["value"],
    )


def _null_safe_add(local: Column, carried: Column) -> Column:
    """Add with SQL ``sum`` semantics: the result is null only if both operands are null."""
    return F.coalesce(local + F.zeroifnull(carried), carried)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
