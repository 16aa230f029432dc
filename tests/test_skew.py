"""Tests that joins broadcast only tables measured to be small, and otherwise salt hot keys."""

import pytest
from pyspark.sql import functions as F

from linemill.operators import sharding
from linemill.operators.skew import (
    MIN_SLICE_ROWS_SETTING,
    SaltedRows,
    find_hot_keys,
    bitmap_prefilter,
    lookup_join,
    prepare_lookup_join,
)
from linemill.scratch import materialize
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
    """Return a skewed DataFrame: a third of the rows are identical and a sixth have a null key."""
    cold_rows = [(f"k{i % 500}", i) for i in range(1500)]
    return make_df(
        spark,
        cold_rows + [("hot", 0)] * 1000 + [(None, 1)] * 500,
        "key string, value int",
    )


@pytest.fixture
def lookup(spark):
    unique_rows = [(f"k{i}", "once") for i in range(400)]
    return make_df(
        spark,
        [*unique_rows, ("hot", "a"), ("hot", "b"), (None, "c")],
        "key string, tag string",
    )


def test_find_hot_keys_returns_only_high_frequency_keys(rows, as_if_large):
    assert {row.key for row in find_hot_keys(materialize(rows), ["key"]).collect()} == {
        "hot",
        None,
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, as_if_large, how):
    joined_df = lookup_join(rows, lookup, ["key"], how)
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, collect_tuples(rows.join(lookup, "key", how)))


def test_salting_spreads_duplicate_rows_across_partitions(
    spark, rows, lookup, as_if_large, many_tasks
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 32}):
        assert max_partition_fraction(lookup_join(rows, lookup, ["key"], "left")) < 0.12


def test_small_lookup_is_broadcast(rows, lookup):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        lookup_join(rows, lookup, ["key"])
    )


def test_wide_rows_are_not_broadcast_despite_low_row_count(spark):
    wide_df = spark.range(20).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    assert not materialize(wide_df).fits_broadcast


@pytest.mark.parametrize(
    ("limit", "most_rows"), [("10m", 510), ("24k", 1_000), ("24b", 20_000)]
)
def test_bitmap_prefilter_has_no_false_negatives_at_any_size(spark, limit, most_rows):
    df = spark.range(20_000).selectExpr("concat('key', id) AS key", "id")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        filtered_df = bitmap_prefilter(df, df.filter("id % 40 = 0"), "key")
    ids = [row.id for row in filtered_df.collect()]
    assert set(ids) >= set(range(0, 20_000, 40))
    assert len(set(ids)) == len(ids) <= most_rows


def test_salted_right_join_is_rejected(rows, lookup):
    with pytest.raises(ValueError, match="cannot be salted"):
        SaltedRows(rows, ["key"]).join(lookup, "right")


@pytest.mark.parametrize("limit", [-1, "10m"])
def test_prepared_join_is_reusable_across_lookups(spark, rows, lookup, limit):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": limit,
        MIN_SLICE_ROWS_SETTING: 1,
    }
    with session_settings(spark, settings):
        join = prepare_lookup_join(materialize(rows), ["key"])
        for lookup_df in (lookup, lookup.filter("tag != 'a'")):
            assert_same_rows(
                join(materialize(lookup_df)),
                collect_tuples(rows.join(lookup_df, "key")),
            )


def test_key_equal_to_split_point_is_assigned_to_higher_shard(spark):
    shards = {
        "": 0,
        "Z": 0,
        "d": 1,
        "dz": 1,
        "mk": 2,
        "～": 2,
        "\U0001f600": 3,
        None: None,
    }
    keys_df = make_df(spark, [(key,) for key in shards], "key string")
    assert (
        dict(
            collect_tuples(
                sharding.range_shard(keys_df, "key", ["mk", "\U0001f600", "d"])
            )
        )
        == shards
    )


def test_bucket_samples_cover_all_rows_with_disjoint_keys(rows):
    non_null_df = rows.dropna()
    samples = [
        collect_tuples(sharding.bucket_sample(non_null_df, "key", bucket, 3))
        for bucket in range(3)
    ]
    assert_same_rows(non_null_df, [row for sample in samples for row in sample])
    assert sum(len({key for key, _ in sample}) for sample in samples) == 501


def test_hot_key_threshold_is_inclusive(spark):
    keys = ["at"] * 10 + ["below"] * 9 + [f"k{i}" for i in range(981)]
    writes_df = make_df(spark, list(enumerate(keys)), "seq bigint, key string")
    salted = sharding.salt_keys(writes_df, "key", by="seq").collect()
    assert {row.key for row in salted if row.salt} == {"at"}
    assert all(row.salted_key == f"{row.salt:02d}|{row.key}" for row in salted)
