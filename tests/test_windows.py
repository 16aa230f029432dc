"""Tests that window measures, top-N and row numbering match native Spark, even for split groups."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linemill.operators import ranking, windows
from linemill.operators.ordering import Descending, sort_columns
from linemill.session import session_settings
from tests.support import (
    assert_same_rows,
    make_df,
    max_partition_fraction,
    get_executed_plan,
    collect_tuples,
)


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with two hot keys (one null) and many tied and null values."""
    rng = random.Random(3)

    def make_row(row_id: int) -> tuple:
        key = rng.choice(["hot", None, f"cold{rng.randrange(200)}"])
        level = rng.choice([None, 5, 5, 5, -(2**31), rng.randrange(40)])
        return row_id, key, level, None if level is None else rng.choice([None, 1, 7])

    return make_df(
        spark,
        map(make_row, range(3000)),
        "id bigint, key string, level int, amount bigint",
    )


@pytest.mark.parametrize("first", ["level", Descending("level")])
def test_measures_on_split_groups_match_native_window_functions(
    rows, as_if_large, first
):
    sort_keys = [first, "id"]
    scan = windows.Scan(
        sort_keys,
        place=windows.position(),
        size=windows.group_size(),
        so_far=windows.running_sum("amount"),
        total=windows.group_sum("amount"),
        before=windows.previous("amount"),
        after=windows.lead_value("amount"),
    )
    ranks = windows.Ranks(first, "id", rank="rank", dense_rank="dense_rank")
    group_window = Window.partitionBy("key")
    ordered_window, rank_window = (
        group_window.orderBy(*sort_columns(keys)) for keys in (sort_keys, [first])
    )
    expected_df = rows.select(
        "*",
        F.row_number().over(ordered_window),
        F.count("*").over(group_window),
        F.sum("amount").over(ordered_window),
        F.sum("amount").over(group_window),
        F.lag("amount").over(ordered_window),
        F.lead("amount").over(ordered_window),
        F.rank().over(rank_window),
        F.dense_rank().over(rank_window),
    )
    assert_same_rows(
        windows.apply_window_measures(rows, ["key"], scan, ranks),
        collect_tuples(expected_df),
    )


def test_skewed_group_is_distributed_across_partitions(
    spark, rows, as_if_large, many_tasks
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 32}):
        assert (
            max_partition_fraction(ranking.ordered_groups(rows, ["key"], ["id"])) < 0.1
        )


def test_ordered_groups_rejects_descending_string_sort_key(rows):
    with pytest.raises(TypeError, match="key is not a number"):
        ranking.ordered_groups(rows, ["level"], [Descending("key"), "id"])


def test_top_n_assigns_distinct_positions_to_ties(spark):
    totals_df = make_df(
        spark, [("a", 10), ("a", 10), ("a", 10), ("b", 1)], "key string, total int"
    )
    top_df = ranking.top_n_per_group(totals_df, ["key"], [Descending("total")], 2)
    assert_same_rows(top_df, [("a", 10, 1), ("a", 10, 2), ("b", 1, 1)])


def test_top_n_applies_partial_limit_before_shuffle(rows):
    plan = get_executed_plan(ranking.top_n_per_group(rows, ["key"], ["id"], 2))
    assert "row_number(), 2, Partial" in plan.split("Exchange")[1]


def test_top_n_splits_groups_above_window_group_limit_threshold(
    spark, rows, as_if_large
):
    sort_keys = [Descending("level"), "id"]
    expected = collect_tuples(ranking.top_n_per_group(rows, ["key"], sort_keys, 400))
    with session_settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": 10}):
        assert_same_rows(
            ranking.top_n_per_group(rows, ["key"], sort_keys, 400), expected
        )


def test_global_row_numbering_is_distributed_across_partitions(rows, many_tasks):
    sort_keys = [Descending("key"), "id"]
    numbered_df = ranking.number_rows(rows, sort_keys)
    sorted_rows = collect_tuples(rows.orderBy(*sort_columns(sort_keys)))
    assert collect_tuples(numbered_df) == [
        (position, *row) for position, row in enumerate(sorted_rows, 1)
    ]
    assert max_partition_fraction(numbered_df) < 0.25


def test_row_numbering_skips_empty_partitions(spark):
    sparse_df = spark.range(0, 100, 1, 10).filter("id BETWEEN 25 AND 34 OR id = 77")
    assert [row.position for row in ranking.number_rows(sparse_df).collect()] == list(
        range(1, 12)
    )
