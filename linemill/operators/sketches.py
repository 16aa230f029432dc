"""Approximate aggregates with known error bounds, using sketches to avoid a full shuffle."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.ranking import number_rows
from linemill.scratch import materialize

# 2**14 registers give a standard error of 0.8% in about 8 KB.
DISTINCT_SKETCH_BITS = 14

# Merge partial sketches in this many groups first, so no single task has to merge them all.
_MERGE_GROUPS = 256


def build_daily_sketches(events: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """Return each day's ``n_events`` and a mergeable HyperLogLog ``sketch`` of ``value_col``."""
    # Hash first so empty strings are counted; the sketch would otherwise skip them.
    value_hash = F.when(F.isnotnull(value_col), F.xxhash64(value_col))
    return events.groupBy(date_col).agg(
        F.count("*").alias("n_events"),
        F.hll_sketch_agg(value_hash, DISTINCT_SKETCH_BITS).alias("sketch"),
    )


def estimate_rolling_distinct(
    sketches_df: DataFrame, date_col: str, days: int
) -> DataFrame:
    """Estimate distinct counts per day (``on_day``) and over trailing ``days`` (``in_period``).

    Takes the output of ``build_daily_sketches``. A day may have multiple sketches, such as an
    additional one for late-arriving events.
    """
    exploded_df = sketches_df.withColumn(
        "_age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    is_same_day = F.col("_age") == 0
    daily_sketch = F.hll_union_agg(F.when(is_same_day, F.col("sketch")))
    return (
        exploded_df.groupBy(F.date_add(date_col, "_age").alias(date_col))
        .agg(
            F.sum(F.when(is_same_day, F.col("n_events"))).alias("n_events"),
            F.hll_sketch_estimate(daily_sketch).alias("on_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("in_period"),
        )
        .filter(F.isnotnull("n_events"))
    )


def frequent_items(
    df: DataFrame, item_col: str, share: float, tolerance: float
) -> DataFrame:
    """Return items with a frequency of at least ``share``, with ``n_estimate`` and ``n_total``.

    There are no false negatives, no item below ``share - tolerance`` is returned, and each estimate
    is accurate to ``n_total * tolerance / 2``. These bounds are deterministic, not probabilistic.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError("tolerance must be above 0 and below share")
    # A frequent-items sketch tracking m items has an error below 3.5 / m of the total count.
    max_items_tracked = math.ceil(3.5 / (tolerance / 2))
    threshold = share - tolerance / 2
    top_k = math.ceil(1 / (share - tolerance))
    items_df = df.select(F.col(item_col).alias("item")).dropna()
    partial_sketches_df = (
        items_df.withColumn(
            "group", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
        )
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so empty input yields no rows; an empty sketch cannot be combined.
    merged_df = partial_sketches_df.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    return (
        merged_df.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})")), "n_total"
        )
        .toDF(item_col, "n_estimate", "n_total")
        .filter(F.col("n_estimate") >= F.col("n_total") * threshold)
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
    rank_error: float = 0.001,
) -> DataFrame:
    """Return each group's count ``n`` and named approximate quantiles, without interpolation."""
    quantiles = F.percentile_approx(
        value_col, list(probabilities.values()), math.ceil(1 / rank_error)
    )
    summary_df = df.groupBy(*keys).agg(
        F.count(value_col).alias("n"), quantiles.alias("_found")
    )
    return summary_df.select(
        *keys,
        "n",
        *(F.get("_found", i).alias(name) for i, name in enumerate(probabilities)),
    )


def split_points(
    df: DataFrame, key: str, regions: int, rank_error: float = 0.01
) -> DataFrame:
    """Return ``regions - 1`` existing keys that split the distinct keys into roughly equal ranges.

    Split points come from a hash-based sample of the keys, so frequent keys are not favored. The
    sample is large enough that a split point's rank error exceeds ``rank_error`` with probability
    below 1e-9 (Dvoretzky-Kiefer-Wolfowitz inequality).
    """
    if regions < 1:
        raise ValueError("there must be at least one region")
    keys_df = df.select(key).dropna()
    sample_size = math.log(2 / 1e-9) / (2 * rank_error**2)
    approx_cardinality = keys_df.agg(F.approx_count_distinct(key)).first()[0]
    if sample_size < approx_cardinality:
        keys_df = keys_df.filter(
            F.shiftrightunsigned(F.xxhash64(key), 1)
            < 2**63 * sample_size / approx_cardinality
        )
    sample = materialize(keys_df.distinct())

    # The key at position p is split point s if p - 1 <= s * count / regions < p.
    first_split = F.greatest(
        F.ceil((F.col("position") - 1) * regions / sample.count), F.lit(1)
    )
    last_split = F.ceil(F.col("position") * regions / sample.count) - 1
    split_numbers = F.explode(
        F.sequence(first_split.cast("int"), last_split.cast("int"))
    )
    numbered_df = number_rows(sample.rows, [key]).filter(first_split <= last_split)
    return numbered_df.select(
        split_numbers.alias("split_no"), F.col(key).alias("split_key")
    )
