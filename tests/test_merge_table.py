"""Tests that merge tables apply each batch atomically and exactly once."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from linemill.named_queries import named_queries
from linemill.streaming.tables import word_counts
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    get_executed_plan,
    write_text_files,
    collect_tuples,
)


@pytest.fixture
def table(spark, tmp_path):
    return word_counts(spark, str(tmp_path / "counts"))


@pytest.fixture
def batch(spark):
    return lambda *words: make_df(
        spark, Counter(words).items(), "word string, n bigint"
    )


def test_new_table_is_empty(table):
    assert table.read().dtypes == [("word", "string"), ("n", "bigint")]
    assert table.read().isEmpty()


def test_duplicate_batch_id_is_ignored(table, batch):
    for batch_id in (0, 0, 1, 0, 1):
        table.merge(batch("a", "a", f"batch {batch_id}"), batch_id)
    assert_same_rows(table.read(), [("a", 4), ("batch 0", 1), ("batch 1", 1)])


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(table, batch):
    table.merge(batch("a"))
    with pytest.raises(Exception, match="stopped"):
        table.merge(batch("b").withColumn("n", F.raise_error("stopped").cast("long")))
    # Simulate partial output from a merge that was killed before committing.
    write_text_files(
        Path(table.path), {"batches-00000000-00000001-dead/part-00000.parquet": "half"}
    )
    assert collect_tuples(table.read()) == [("a", 1)]

    table.merge(batch("b"))
    assert_same_rows(table.read(), [("a", 1), ("b", 1)])

    # Until a later batch commits, the folder could still have an active writer.
    assert not any(folder.endswith("dead") for folder in table.obsolete_folders())
    table.merge(batch("c"))
    assert any(folder.endswith("dead") for folder in table.obsolete_folders())


def test_small_batches_do_not_rewrite_large_table(spark, table, batch):
    word_col = F.sha1(F.col("id").cast("string")).alias("word")
    table.merge(spark.range(20_000).select(word_col, F.lit(1).cast("long").alias("n")))
    base_files = set(table.read().inputFiles())
    existing_word = table.read().first().word
    for _ in range(3):
        table.merge(batch(existing_word, "new"))
    assert base_files < set(table.read().inputFiles())
    assert_same_rows(table.read().filter("n > 1"), [(existing_word, 4), ("new", 3)])

    pre_compaction_df = table.read()
    table.compact()
    assert "Exchange" not in get_executed_plan(table.read())
    assert_same_rows(table.read(), collect_tuples(pre_compaction_df))
    active_folders = {Path(file).parent.name for file in table.read().inputFiles()}
    assert active_folders.isdisjoint(
        Path(folder).name for folder in table.obsolete_folders()
    )


def test_folder_count_and_write_amplification_are_bounded(spark, table):
    for batch_index in range(10):
        ids_df = spark.range(
            3_000 * batch_index, 3_000 * (batch_index + 1), numPartitions=1
        )
        table.merge(ids_df.selectExpr("sha1(string(id)) AS word", "1L AS n"))
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 6
    rows_written = sum(
        spark.read.parquet(str(folder)).count() for folder in Path(table.path).iterdir()
    )
    assert table.read().count() == 30_000
    assert 30_000 < rows_written <= 60_000


def test_in_progress_folders_are_not_obsolete(table, batch):
    table.merge(batch("a"))
    table.merge(batch("b"))
    # Simulate a rewrite and a batch write that are still in progress.
    in_progress = ["batches-00000000-00000001-aaaa", "batches-00000002-00000002-bbbb"]
    write_text_files(
        Path(table.path), {f"{name}/part-00000.parquet": "half" for name in in_progress}
    )
    assert table.obsolete_folders() == []


def test_streaming_and_batch_merges_can_interleave(table, batch):
    for stream_batch_id in (None, 0, None, 0, 1):
        table.merge(batch("a"), stream_batch_id)
    table.compact()
    table.merge(batch("a"), 1)
    assert collect_tuples(table.read()) == [("a", 4)]
    assert table.unstreamed_batches() == 2


def test_replace_is_atomic(table, batch):
    table.merge(batch("a", "b"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn("n", F.raise_error("stopped").cast("long"))
        )
    table.replace(table.read().filter("word = 'b'"))
    table.merge(batch("b"))
    assert collect_tuples(table.read()) == [("b", 2)]


@pytest.mark.parametrize("name", ["ratings_upsert", "stream_top_orders"])
def test_completed_jobs_leave_no_superseded_rows_in_active_files(spark, odd_dir, name):
    query = named_queries()[name]
    (folder,) = {
        file.rpartition("/")[0] for file in query.run(spark, str(odd_dir)).inputFiles()
    }
    assert_matches_sql(spark.read.parquet(folder), odd_dir, query.sql)
