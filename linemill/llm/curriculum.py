"""Curriculum mixing: interleave sources using weights that change over the course of training.

Training runs from position 0 to position 1. A source's *schedule* gives its weight at evenly spaced
positions, with linear interpolation between them. Its integral sets the source's share of the mix,
and its normalised cumulative integral (CDF) is the fraction of the source's target words consumed
by each position. Inverting the CDF assigns each document a position for every epoch in which it is
sampled. Sorting the samples of all sources by position gives the training order.

Only built-in Spark functions are used, and a skewed source is spread across many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.llm.tables import document_key, key_by_document
from linemill.llm.words import WORD_PATTERN
from linemill.operators.skew import lookup_join
from linemill.operators.windows import (
    Scan,
    apply_window_measures,
    position,
    running_sum,
)
from linemill.scratch import materialize

Schedule = Sequence[float]


@dataclass(frozen=True)
class Curriculum:
    """Configuration for mixing sources.

    A source uses its schedule in ``by_source`` if it has one. Otherwise it is assigned one from
    ``rotation``, round-robin by its rank among all sources (sorted by code point, nulls last).
    The target size of the mix is ``budget`` times the corpus word count. Each source is capped at
    ``max_epochs`` epochs, and any shortfall is redistributed to the other sources by weight.
    """

    rotation: Sequence[Schedule] = ((1.0, 1.0),)
    by_source: Mapping[str, Schedule] = field(default_factory=dict)
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self):
        for schedule in (*self.rotation, *self.by_source.values()):
            if len(schedule) < 2 or min(schedule) < 0 or max(schedule) == 0:
                raise ValueError(
                    f"{schedule} needs two weights or more, none below 0, not all 0"
                )


def plan_curriculum(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the sampling plan, one row per document. The input also needs a ``source`` column.

    The output columns are ``doc_id``, its ``size`` in words, its source's ``source_size`` and
    ``target``, ``taken`` (words sampled, including repeats), ``source``, and the scheduled
    ``positions``. For each position, ``steps`` holds the one-based rank in the training order and
    ``offsets`` the number of preceding words.

    Documents are never split, so a source misses its target by at most half a document. Documents
    with no words are never sampled, and a null source is treated as its own source. Rows with the
    same id, text and source are all counted and sampled together. The plan does not depend on
    partitioning. Other columns are ignored, and empty input returns no rows.
    """
    copy_index = F.explode(F.sequence(F.lit(1), "rows")).alias("copy")
    columns = ["key", copy_index, "size", "source_size", "target", "positions"]
    plan = materialize(_build_plan(documents, curriculum).select(*columns)).rows
    sample_stats = (
        _compute_training_order(plan)
        .groupBy("key", "copy", "size")
        .agg(
            F.sum("size").alias("taken"),
            F.sort_array(F.collect_list("step")).alias("steps"),
            F.sort_array(F.collect_list("offset")).alias("offsets"),
        )
    )
    empty_array = F.array().cast("array<bigint>")
    return plan.join(
        sample_stats.hint("merge"), ["key", "copy", "size"], "left"
    ).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "key.source",
        "positions",
        *(F.coalesce(name, empty_array).alias(name) for name in ("steps", "offsets")),
    )


def mix_documents(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Return the rows sampled by ``plan_curriculum``, once per position, in training order.

    The result has the input's columns. It is range-partitioned and sorted, so output files preserve
    the order. Ties on position are broken by id.
    """
    sampled = (
        _build_plan(documents, curriculum)
        .filter(F.size("positions") > 0)
        .select("key", "positions")
    )
    join_key = F.col("key").withField("source", F.col("row.source"))
    joined = (
        key_by_document(documents)
        .withColumn("key", join_key)
        .join(sampled.hint("merge"), "key")
    )
    exploded = joined.select("key", "row", F.explode("positions").alias("position"))
    return exploded.orderBy("position", "key").select("row.*")


def _compute_training_order(plan: DataFrame) -> DataFrame:
    """Return one row per document occurrence, with its global ``step`` and word ``offset``.

    Rows are split into ranges that are sorted independently, so no single task holds them all.
    """
    position_col = F.explode("positions").alias("position")
    samples = plan.select("key", "copy", "size", position_col, F.lit(0).alias("stream"))
    global_scan = Scan(
        ["position", "key", "copy"], step=position(), so_far=running_sum("size")
    )
    ordered = apply_window_measures(samples, ["stream"], global_scan)
    return ordered.withColumn("offset", F.col("so_far") - F.col("size"))


def _build_plan(documents: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Build the sampling plan for each distinct ``key``, with its input row count in ``rows``."""
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    key = document_key().withField("source", F.col("source"))
    document_sizes = documents.select(key.alias("key"), word_count.alias("size"))
    key_counts = document_sizes.groupBy("key", "size").agg(F.count("*").alias("rows"))
    columns = {
        # Wrap the source in a struct to make the join key null-safe.
        "group": F.struct("key.source"),
        "words": F.col("size") * F.col("rows"),
        "lot": F.xxhash64("key", F.lit(curriculum.seed)),
    }
    table = materialize(key_counts.withColumns(columns))
    sources = table.rows.groupBy("group").agg(F.sum("words").alias("source_size"))
    running_totals = apply_window_measures(
        table, ["group"], Scan(["lot", "key"], so_far=running_sum("words"))
    )
    joined = lookup_join(
        running_totals, _add_source_targets(sources, curriculum), ["group"]
    )

    # In each epoch, schedule a document where its source's cumulative demand reaches its midpoint.
    midpoint = F.col("so_far") - F.col("words") / 2
    epoch_midpoints = F.array(
        *(
            midpoint + epoch * F.col("source_size")
            for epoch in range(curriculum.max_epochs)
        )
    )
    sampled_midpoints = F.filter(
        epoch_midpoints, lambda offset: (offset < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        sampled_midpoints,
        lambda offset: _invert_cumulative_demand(
            F.col("phases"), offset / F.col("target")
        ),
    )
    return joined.withColumn("positions", positions)


def _add_source_targets(sources: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add each source's ``phases`` and ``target``. The global windows hold one row per source."""
    source_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("group.source"))) - 1
    )
    schedule = F.array(*map(_integrate_schedule, curriculum.rotation))[
        source_index % len(curriculum.rotation)
    ]
    for name, source_schedule in curriculum.by_source.items():
        schedule = F.when(
            F.col("group.source") == name, _integrate_schedule(source_schedule)
        ).otherwise(schedule)
    weighted = sources.withColumn("schedule", schedule).select(
        *sources.columns, "schedule.*"
    )

    # Water-filling: order sources by when they hit their cap. A source's level is the words per
    # unit of weight, assuming all earlier sources are capped. The level rises while that
    # assumption holds and then falls, so use its maximum.
    max_words = F.col("source_size") * curriculum.max_epochs
    saturation_window = Window.orderBy(max_words / F.col("weight"), "group")
    first = Window.unboundedPreceding
    last = Window.unboundedFollowing
    full_window = saturation_window.rowsBetween(first, last)
    budget = F.sum("source_size").over(full_window) * float(curriculum.budget)
    preceding_words = F.zeroifnull(
        F.sum(max_words).over(saturation_window.rowsBetween(first, -1))
    )
    preceding_weight = F.zeroifnull(
        F.sum("weight").over(saturation_window.rowsBetween(first, -1))
    )
    level = (budget - preceding_words) / (
        F.sum("weight").over(full_window) - preceding_weight
    )
    target = F.least(
        max_words.cast("double"), F.col("weight") * F.max("level").over(full_window)
    )
    with_level = weighted.withColumn("level", level)
    return with_level.select("group", "source_size", "phases", target.alias("target"))


def _integrate_schedule(schedule: Schedule) -> Column:
    """Return a struct of the schedule's mean ``weight`` and its ``phases`` with non-zero demand.

    Each phase has a ``start`` position, the cumulative fraction of demand ``before`` it, and the
    initial ``rate`` and ``slope`` of its normalised weight.
    """
    width = 1 / (len(schedule) - 1)
    areas = [
        width * (start_weight + end_weight) / 2
        for start_weight, end_weight in pairwise(schedule)
    ]
    total_area = sum(areas)
    phases = (
        F.struct(
            F.lit(i * width).alias("start"),
            F.lit(preceding_area / total_area).alias("before"),
            F.lit(start_weight / total_area).alias("rate"),
            F.lit((end_weight - start_weight) / width / total_area).alias("slope"),
        )
        for i, (preceding_area, (start_weight, end_weight)) in enumerate(
            zip(accumulate(areas, initial=0.0), pairwise(schedule))
        )
        if start_weight or end_weight
    )
    return F.struct(F.lit(total_area).alias("weight"), F.array(*phases).alias("phases"))


def _invert_cumulative_demand(phases: Column, fraction: Column) -> Column:
    """Return the position where cumulative demand reaches ``fraction``, which must be positive."""
    phase = F.element_at(F.filter(phases, lambda phase: phase["before"] < fraction), -1)
    remainder = fraction - phase["before"]
    rate = phase["rate"]
    # Solve rate * t + slope * t^2 / 2 = remainder, in a form that also works when the slope is 0.
    sqrt_discriminant = F.sqrt(
        F.greatest(rate * rate + 2 * phase["slope"] * remainder, F.lit(0.0))
    )
    return phase["start"] + 2 * remainder / (rate + sqrt_discriminant)
