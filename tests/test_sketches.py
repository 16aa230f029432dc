"""Tests that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from linemill.operators import sketches
from linemill.plans.carts.queries import approx_split_points
from linemill.plans.orders.queries import approx_order_quantiles
from linemill.plans.orders.sql import ORDERS
from linemill.plans.searches.queries import approx_daily_searchers
from linemill.plans.searches.sql import PARSE_SEARCHES
from linemill.plans.words.queries import approx_frequent_words
from linemill.plans.words.sql import TAG_COUNTS
from tests.support import assert_same_rows, make_df, run_sql, collect_tuples


def assert_even_splits(splits: list[tuple], keys: list[str], num_regions: int) -> None:
    assert sorted(index for index, _ in splits) == list(range(1, num_regions))
    for index, key in splits:
        rank = bisect_left(keys, key)
        assert keys[rank] == key
        assert abs(rank - index * len(keys) / num_regions) <= 0.01 * len(keys) + 1


def test_daily_and_weekly_distinct_searchers_are_within_error_bounds(spark, data_dir):
    users_by_day = defaultdict(list)
    for _, time, user, *_ in collect_tuples(run_sql(data_dir, PARSE_SEARCHES)):
        users_by_day[time.date()].append(user)
    estimates = collect_tuples(approx_daily_searchers(spark, str(data_dir)))
    assert sorted(row[0] for row in estimates) == sorted(users_by_day)
    for day, n_searches, daily_estimate, weekly_estimate in estimates:
        weekly_users = {
            user
            for d in users_by_day
            if 0 <= (day - d).days < 7
            for user in users_by_day[d]
        }
        assert n_searches == len(users_by_day[day])
        assert daily_estimate == pytest.approx(
            len(set(users_by_day[day])), rel=0.05, abs=2
        )
        assert weekly_estimate == pytest.approx(len(weekly_users), rel=0.05, abs=2)


def test_same_day_sketches_merge_and_count_empty_string(spark):
    day_1 = date(2024, 3, 1)
    day_7 = date(2024, 3, 7)
    day_8 = date(2024, 3, 8)
    events = [(day_1, ""), (day_1, "a"), (day_7, "a"), (day_8, "b")]
    daily_df = sketches.build_daily_sketches(
        make_df(spark, events, "d date, m string"), "d", "m"
    )
    estimates = sketches.estimate_rolling_distinct(
        daily_df.union(daily_df), "d", days=7
    )
    assert_same_rows(estimates, [(day_1, 4, 2, 2), (day_7, 2, 1, 2), (day_8, 2, 1, 2)])


def test_frequent_word_counts_are_within_error_bounds(spark, data_dir):
    counts = {
        word: n for word, n in collect_tuples(run_sql(data_dir, TAG_COUNTS)) if word
    }
    total = sum(counts.values())
    estimates = collect_tuples(approx_frequent_words(spark, str(data_dir)))
    assert {word for word, n in counts.items() if n >= 0.002 * total} <= {
        r[0] for r in estimates
    }
    for word, estimate, n_total in estimates:
        assert n_total == total and counts[word] >= 0.001 * total
        assert abs(estimate - counts[word]) <= 0.001 * total


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 500 = 0 THEN 'at' WHEN id % 1002 = 1 THEN 'under' ELSE string(id) END"
    df = spark.range(0, 400_000, 1, 4).select(F.expr(item_expr).alias("item"))
    ((item, estimate, total),) = collect_tuples(
        sketches.frequent_items(df, "item", 0.002, 0.001)
    )
    assert (item, total) == ("at", 400_000) and abs(estimate - 800) <= 200


def test_order_quantiles_are_within_error_bounds(spark, data_dir):
    totals_sql = f"SELECT month, list(total_price ORDER BY total_price) FROM ({ORDERS}) GROUP BY 1"
    totals = dict(collect_tuples(run_sql(data_dir, totals_sql)))
    estimates = collect_tuples(approx_order_quantiles(spark, str(data_dir)))
    assert sorted(row[0] for row in estimates) == sorted(totals)
    for month, n, *quantiles in estimates:
        assert n == len(totals[month])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(totals[month], value) + 1
            max_rank = bisect_right(totals[month], value)
            tolerance = 0.005 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def test_split_points_divide_keys_evenly(spark, data_dir):
    keys = run_sql(data_dir, "SELECT DISTINCT row_key FROM cell_store ORDER BY 1")[
        0
    ].to_pylist()
    assert_even_splits(
        collect_tuples(approx_split_points(spark, str(data_dir))), keys, 16
    )


def test_sampled_split_points_ignore_key_frequency(spark):
    df = spark.range(600_000).selectExpr("string(if(id < 400000, id, 7)) AS key")
    keys = sorted(map(str, range(400_000)))
    assert_even_splits(collect_tuples(sketches.split_points(df, "key", 16)), keys, 16)


def test_split_points_repeat_with_fewer_keys_than_regions(spark):
    df = make_df(spark, [("a",), ("b",), ("b",)], "key string")
    assert_even_splits(
        collect_tuples(sketches.split_points(df, "key", 16)), ["a", "b"], 16
    )
