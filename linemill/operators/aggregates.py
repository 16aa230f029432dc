"""Counts and other aggregates. All of them use map-side partial aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.text import split_fields


def explode_words(lines: DataFrame, separator: str = "#") -> DataFrame:
    """Explode each ``line`` into one row per ``word``, keeping empty leading and inner words."""
    words = F.explode(split_fields(F.col("line"), separator))
    return lines.withColumn("word", words).drop("line")


def word_count(lines: DataFrame, separator: str = "#") -> DataFrame:
    """Count the occurrences of each distinct ``word`` as ``n``. Words are matched exactly."""
    return explode_words(lines, separator).groupBy("word").agg(F.count("*").alias("n"))


def count_by_field(
    lines: DataFrame,
    index: int,
    output_col: str,
    separator: str = "\t",
    strict: bool = False,
) -> DataFrame:
    """Count lines as ``n`` for each value of the field at the zero-based ``index``.

    A line too short to have the field is skipped, or fails the job if ``strict``.
    """
    field = F.get(split_fields(F.col("line"), separator), index)
    if strict:
        error = F.raise_error(
            F.format_string(f"no field {index + 1} in line: %s", "line")
        )
        field = F.coalesce(field, error)
    counts = (
        lines.filter("line IS NOT NULL")
        .groupBy(field.alias(output_col))
        .agg(F.count("*").alias("n"))
    )
    return counts.dropna()


def distinct_rows(df: DataFrame, columns: Sequence[str], id_col: str) -> DataFrame:
    """Deduplicate on ``columns``, adding the count ``copies`` and lowest id ``first_<id_col>``."""
    return df.groupBy(*columns).agg(
        F.count("*").alias("copies"), F.min(id_col).alias(f"first_{id_col}")
    )


def group_values(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each key's non-null values into the ascending array ``output_col``, of length ``n``.

    Equal values are shuffled as one (value, count) pair and expanded only in the result, so the
    cost of a hot key depends on its distinct values. Its output array must still fit in one row.
    """
    non_null = df.filter(F.isnotnull(value_col))
    value_counts = non_null.groupBy(*keys, value_col).agg(F.count("*").alias("_copies"))
    run = F.struct(
        F.col(value_col).alias("value"), F.col("_copies").cast("int").alias("copies")
    )
    runs = F.sort_array(F.collect_list(run))
    values = F.flatten(
        F.transform(runs, lambda r: F.array_repeat(r["value"], r["copies"]))
    )
    return value_counts.groupBy(*keys).agg(
        values.alias(output_col), F.sum("_copies").alias("n")
    )


def partial_totals(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute mergeable partial aggregates for a mean: the ``total`` and count ``n`` per key."""
    return df.groupBy(*keys).agg(
        F.sum(value_col).alias("total"), F.count(value_col).alias("n")
    )


def merge_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up ``partial_totals`` to coarser keys, dividing last to weight the ``mean`` correctly."""
    merged = partials.groupBy(*keys).agg(
        F.count("*").alias("n_partials"),
        F.sum("total").alias("total"),
        F.sum("n").alias("n"),
    )
    return merged.withColumn("mean", F.try_divide("total", "n"))
