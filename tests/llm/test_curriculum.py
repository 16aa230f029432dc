"""Test curriculum mixing against iterative target redistribution and closed-form schedule CDFs."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate

import pytest

from linemill.llm.curriculum import Curriculum, mix_documents, plan_curriculum
from linemill.llm.queries import ANNEALED_MIX, curriculum_mix
from linemill.session import session_settings
from tests.event_log import EventLog
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, split_words

CURRICULUM = Curriculum(rotation=((6, 5, 4), (2, 2), (0, 2)))

# Sorted by source. "B" and "c" are too small for their weights, and "a" has most of the rows.
SOURCE_COUNTS = {"B": 4, "a": 400, "b": 90, "c": 50, "é": 80, None: 60}
ROWS = [
    (1_000 * index + n, "w " * (1 + n % 9), source)
    for index, (source, count) in enumerate(SOURCE_COUNTS.items())
    for n in range(count)
]
EDGE_CASE_ROWS = [
    *((-n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS, 1)),
    *[(None, "w w", "b")] * 2,
]


def redistribute_targets(sizes: dict) -> dict:
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(SOURCE_COUNTS)
    }
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_sources_meet_targets_regardless_of_partitioning(spark, as_if_large):
    plan = plan_curriculum(
        documents(spark, ROWS + EDGE_CASE_ROWS), CURRICULUM
    ).collect()
    sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in ROWS + EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.size) for row in plan) == sizes

    totals = {
        s: sum(row.size for row in plan if row.source == s) for s in SOURCE_COUNTS
    }
    targets = redistribute_targets(totals)
    assert targets["B"] == 3 * totals["B"] and targets["c"] == 3 * totals["c"]
    for row in plan:
        assert row.source_size == totals[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.size * len(row.positions) <= 3 * row.size
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in plan if row.source == source) - target) <= 4.5
        )

    repartitioned_plan = plan_curriculum(
        documents(spark, (ROWS + EDGE_CASE_ROWS)[::-1], partitions=3), CURRICULUM
    )
    assert sorted(map(str, repartitioned_plan.collect())) == sorted(map(str, plan))


def test_positions_follow_inverse_schedule_cdf(spark):
    schedules = {"fading": (2, 0), "late": (0, 0, 4), "paused": (3, 0, 0, 3)}
    cdfs = {
        "fading": lambda t: 2 * t - t * t,
        "late": lambda t: 4 * max(t - 0.5, 0) ** 2,
        "paused": lambda t: 0.5
        - 4.5 * max(1 / 3 - t, 0) ** 2
        + 4.5 * max(t - 2 / 3, 0) ** 2,
        "steady": lambda t: t,
    }
    rows = [(n, "word", list(cdfs)[n % 4]) for n in range(200)]
    plan = plan_curriculum(
        documents(spark, rows), Curriculum(by_source=schedules)
    ).collect()
    for source, cdf in cdfs.items():
        positions = sorted(
            t for row in plan if row.source == source for t in row.positions
        )
        assert list(map(cdf, positions)) == pytest.approx(
            [(n + 0.5) / 50 for n in range(50)]
        )


def test_mix_returns_rows_in_planned_order(spark):
    df = documents(spark, ROWS + EDGE_CASE_ROWS)
    plan = plan_curriculum(df, CURRICULUM).collect()
    expected = sorted(
        ((t, row.doc_id) for row in plan for t in row.positions),
        key=lambda pair: pair[0],
    )
    mixed_df = mix_documents(df, CURRICULUM)
    assert mixed_df.columns == df.columns
    actual = [
        (t, row.doc_id)
        for (t, _), row in zip(expected, mixed_df.collect(), strict=True)
    ]
    assert Counter(actual) == Counter(expected)


def test_plan_assigns_global_order_to_all_occurrences(spark, as_if_large):
    plan = plan_curriculum(
        documents(spark, ROWS + EDGE_CASE_ROWS), CURRICULUM
    ).collect()
    occurrences = sorted(
        (*occurrence, row.size)
        for row in plan
        for occurrence in zip(row.steps, row.offsets, row.positions, strict=True)
    )
    steps, offsets, positions, sizes = map(list, zip(*occurrences))
    assert steps == list(range(1, len(occurrences) + 1))
    assert positions == sorted(positions)
    assert [*offsets, sum(row.taken for row in plan)] == list(
        accumulate(sizes, initial=0)
    )


def test_curriculum_mix_query_steps_match_mix_order(spark, tmp_path):
    df = documents(spark, ROWS + EDGE_CASE_ROWS)
    df.write.parquet(str(tmp_path / "documents.parquet"))
    plan = curriculum_mix(spark, str(tmp_path)).collect()
    mixed_ids = (row.doc_id for row in mix_documents(df, ANNEALED_MIX).collect())
    assert {step: row.doc_id for row in plan for step in row.steps} == dict(
        enumerate(mixed_ids, 1)
    )


def test_global_ordering_avoids_single_partition_sort(spark, as_if_large, many_tasks):
    df = documents(spark, [(n, "word", "a") for n in range(4_000)], partitions=8)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 16}):
        with EventLog(spark).recording() as metrics:
            plan = plan_curriculum(df, CURRICULUM).collect()
    assert max(step for row in plan for step in row.steps) == 4_000
    assert max(map(max, metrics.fetched.values())) < 2_000


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_words_has_zero_targets(spark, rows):
    plan = plan_curriculum(documents(spark, rows), CURRICULUM).collect()
    assert [(row.target, row.taken) for row in plan] == [(0, 0)] * len(rows)


@pytest.mark.parametrize("schedule", [(1,), (0, 0), (2, -1)])
def test_rejects_invalid_schedules(schedule):
    with pytest.raises(ValueError, match="weights"):
        Curriculum(rotation=[schedule])
