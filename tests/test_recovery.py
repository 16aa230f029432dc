"""Tests that results stay correct after task retries and executor loss."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linemill.named_queries import named_queries
from linemill.operators.ranking import number_rows
from linemill.operators.records import clean_records
from linemill.scratch import materialize
from linemill.sources.text import write_text
from linemill.streaming.tables import word_counts
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_tuples,
    read_output_lines,
)

NUM_ROWS = 4_000


@pytest.fixture
def shaky_ids(spark) -> DataFrame:
    """Return IDs below ``NUM_ROWS`` from tasks that fail once after emitting all their rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    return spark.range(NUM_ROWS, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )


@pytest.fixture
def lose_executors(spark):
    """Return a function that discards all shuffle outputs and cached blocks."""
    context = spark._jsc.sc()

    def simulate_executor_loss() -> None:
        context.env().mapOutputTracker().removeOutputsOnExecutor(
            context.env().executorId()
        )
        for rdd_id in spark._jsc.getPersistentRDDs():
            context.env().blockManager().master().removeRdd(rdd_id, True)

    return simulate_executor_loss


def test_retried_tasks_write_and_count_each_line_once(shaky_ids, tmp_path):
    lines = shaky_ids.select(
        F.expr("if(id % 4 = 0, 'short', concat(id, '\tx')) AS line")
    )
    counters = Observation()
    write_text(
        clean_records(lines, 2, counters=counters), str(tmp_path / "out"), ["line"]
    )
    assert counters.get == {"total": NUM_ROWS, "kept": 3_000, "malformed": 1_000}
    assert read_output_lines(tmp_path / "out") == [
        f"{i}\tx" for i in range(NUM_ROWS) if i % 4
    ]


def test_retried_tasks_do_not_double_count_metrics(shaky_ids):
    materialized = materialize(shaky_ids, total=F.sum("id"))
    assert (materialized.count, materialized.rows.count()) == (NUM_ROWS, NUM_ROWS)
    assert materialized.measures == {"total": sum(range(NUM_ROWS))}


def test_retried_tasks_produce_consecutive_row_numbers(shaky_ids, many_tasks):
    assert collect_tuples(number_rows(shaky_ids, ["id"])) == [
        (i + 1, i) for i in range(NUM_ROWS)
    ]


def test_retried_tasks_merge_each_batch_once(spark, shaky_ids, tmp_path):
    table = word_counts(spark, str(tmp_path / "counts"))
    for _ in range(2):
        table.merge(shaky_ids.selectExpr("string(id) AS word", "1L AS n"))
    assert_same_rows(table.read(), [(str(i), 2) for i in range(NUM_ROWS)])


def test_materialized_rows_are_not_recomputed_after_executor_loss(
    spark, lose_executors
):
    random_uuid = F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
    materialized_df = materialize(
        spark.range(50).repartition(4).select(random_uuid.alias("token"))
    ).rows
    before = collect_tuples(materialized_df)
    lose_executors()
    assert collect_tuples(materialized_df) == before


@pytest.mark.parametrize("name", ["order_analytics", "salary_full_sort", "cells_get"])
def test_queries_recover_from_executor_loss_after_each_checkpoint(
    spark, odd_dir, as_if_large, lose_executors, monkeypatch, name
):
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint

    def checkpoint_then_lose_executors(df: DataFrame) -> DataFrame:
        checkpointed_df = checkpoint(df)
        lose_executors()
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_then_lose_executors)
    query = named_queries()[name]
    result = query.run(spark, str(odd_dir))
    for _ in range(2):
        assert_matches_sql(result, odd_dir, query.sql)
        lose_executors()
