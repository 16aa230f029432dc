"""Tests for user-defined Python functions: mappers, reducers, combiners and SQL UDFs."""

from itertools import islice

from linemill.operators.ordering import Descending
from linemill.operators.user_code import (
    Aggregate,
    register_aggregate_udf,
    map_records,
    reduce_groups,
    register_scalar_udf,
    register_table_udf,
)
from linemill.operators.windows import running_sum
from linemill.session import session_settings
from tests.support import assert_same_rows, make_df, collect_tuples


def test_map_records_emits_zero_or_many_rows_per_record(spark):
    def emit_numbers(record):
        for number in range(record.n or 0):
            yield record.name, [number]

    df = make_df(
        spark, [("none", 0), (None, 25_000), ("null", None)], "name string, n int"
    )
    mapped_df = map_records(df, emit_numbers, "name string, numbers array<int>")
    assert collect_tuples(mapped_df) == [(None, [number]) for number in range(25_000)]


def test_reducer_receives_complete_sorted_groups_across_arrow_batches(spark):
    def summarize_group(group):
        first, second = islice(group, 2)
        yield first.key, first.id, second.id, 2 + sum(1 for _ in group)

    df = spark.range(1000).selectExpr("id", "nullif(id % 3, 0) AS key")
    schema = "key bigint, first bigint, second bigint, size int"
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        reduced_df = reduce_groups(
            df, ["key"], [Descending("id")], summarize_group, schema
        )
        assert_same_rows(
            reduced_df, [(None, 999, 996, 334), (1, 997, 994, 333), (2, 998, 995, 333)]
        )


def test_combiner_preaggregates_skewed_group_before_shuffle(spark):
    def compute_subtotal(records):
        yield "hot", sum(record.n for record in records)

    def merge_subtotals(group):
        subtotals = [record.n for record in group]
        yield sum(subtotals), len(subtotals)

    df = spark.range(0, 10_000, 1, 4).selectExpr("'hot' AS key", "1L AS n")
    reduced_df = reduce_groups(
        df, ["key"], [], merge_subtotals, "n bigint, inputs int", compute_subtotal
    )
    assert collect_tuples(reduced_df) == [(10_000, 4)]


def test_scalar_udf_is_callable_from_sql(spark):
    register_scalar_udf(
        spark, "scaled", lambda n, text: None if n is None else n * len(text), "bigint"
    )
    result_df = spark.sql(
        "SELECT scaled(n, 'abc') FROM VALUES (3000000000000000001), (NULL) t(n)"
    )
    assert collect_tuples(result_df) == [(9000000000000000003,), (None,)]


def test_reduce_groups_with_carry_splits_skewed_group(spark, as_if_large):
    def compute_running_totals(records):
        total = 0
        for record in records:
            total += record.id
            yield record.id, (record.earlier or 0) + total, record.earlier

    df = spark.range(2_000).selectExpr("id", "'hot' AS key")
    schema = "id long, sum long, start long"
    carry = {"earlier": running_sum("id")}
    actual = collect_tuples(
        reduce_groups(df, ["key"], ["id"], compute_running_totals, schema, carry=carry)
    )
    assert_same_rows(
        [row[:2] for row in actual], [(n, n * (n + 1) // 2) for n in range(2_000)]
    )
    assert len({row[2] for row in actual}) > 16


def test_table_udf_is_callable_from_sql(spark):
    def enumerate_letters(text, first):
        return enumerate(text or "", first)

    register_table_udf(
        spark,
        "letters",
        enumerate_letters,
        "text string, first int",
        "n int, letter string",
    )
    result_df = spark.sql(
        "SELECT * FROM VALUES ('ab'), (''), (NULL) t(s), LATERAL letters(s, 5)"
    )
    assert collect_tuples(result_df) == [("ab", 5, "a"), ("ab", 6, "b")]


def test_aggregate_udf_matches_merged_partial_aggregates(spark):
    register_aggregate_udf(
        spark, "variety", Aggregate(lambda value: {value}, set.union, len), "int"
    )
    partial_query = (
        "SELECT variety_partial(id % 7) AS part FROM range(100) GROUP BY id % 14"
    )
    assert collect_tuples(spark.sql("SELECT variety(id % 7) FROM range(100)")) == [(7,)]
    assert collect_tuples(
        spark.sql(f"SELECT variety_merge(part) FROM ({partial_query})")
    ) == [(7,)]
