"""Exact percentiles and ranks, computed from value counts instead of sorting every row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.skew import lookup_join
from linemill.operators.windows import (
    Scan,
    group_sum,
    apply_window_measures,
    running_sum,
)
from linemill.scratch import materialize


def value_distribution(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the cumulative distribution of non-null values in each group.

    Each distinct value has its cumulative count ``at_or_below`` and its group's ``n`` and ``mean``.
    """
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    totals = Scan(
        [value_col],
        at_or_below=running_sum("_rows"),
        n=group_sum("_rows"),
        _total=group_sum(F.col(value_col).cast("double") * F.col("_rows")),
    )
    mean = (F.col("_total") / F.col("n")).alias("mean")
    return apply_window_measures(counts, keys, totals).select(
        *keys, value_col, "at_or_below", "n", mean
    )


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``n``, ``mean`` and the value at rank ceil(p * n) for each quantile p."""

    def compute_quantile(quantile: float) -> Column:
        meets_rank = F.col("at_or_below") >= F.col("n") * Decimal(str(quantile))
        return F.min(F.when(meets_rank, F.col(value_col)))

    return (
        value_distribution(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.max("n").alias("n"),
            F.max("mean").alias("mean"),
            *(
                compute_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            ),
        )
    )


def with_rank_stats(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add each row's descending ``rank``, its ``share_at_or_below`` and its group's ``mean``.

    Rows with a null key or value get nulls.
    """
    table = materialize(df)
    rank_stats = value_distribution(table.rows, keys, value_col).select(
        *keys,
        value_col,
        (F.col("n") - F.col("at_or_below") + 1).alias("rank"),
        (F.col("at_or_below") / F.col("n")).alias("share_at_or_below"),
        "mean",
    )
    return lookup_join(table, rank_stats, [*keys, value_col], "left")
