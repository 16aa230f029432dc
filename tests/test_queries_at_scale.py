"""Tests that queries return correct results on skewed data and distribute hot keys across tasks."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linemill.named_queries import named_queries
from linemill.plans.files import jobs as file_jobs
from linemill.plans.orders.rankings import find_record_high_orders
from linemill.session import session_settings
from linemill.sources.catalog import StorageSpec, save_table, create_scratch_database
from linemill.sources.tables import read_table
from tests.event_log import ExecutionMetrics, EventLog
from tests.odd_tables import write_tables
from tests.skewed_tables import NUM_ROWS, skewed_tables
from tests.support import assert_matches_sql, write_text_files

pytestmark = pytest.mark.usefixtures("as_if_large", "many_tasks", "many_splits")

CROSS_JOIN_OPERATORS = {"CartesianProduct", "BroadcastNestedLoopJoin"}
PYTHON_OPERATORS = {
    "MapInArrow",
    "ArrowEvalPython",
    "ArrowAggregatePython",
    "BatchEvalPython",
}

SHUFFLE_FREE_QUERIES = {
    "bucket_sample",
    "clean_search_log",
    "convert_format",
    "export_directory",
    "format_orders",
    "json_path_extract",
    "map_records",
    "order_quarantine",
    "parse_orders",
    "parse_ratings",
    "parse_searches",
    "ratings_json_to_warehouse",
    "ratings_sql_function",
    "score_partition_repair",
    "sequence_file_io",
    "sql_table_function",
}

PYTHON_OPERATOR_QUERIES = {
    "archive_text_files",
    "map_records",
    "offset_sorted_lines",
    "query_click_components",
    "ratings_sql_function",
    "reduce_groups",
    "sql_aggregate_function",
    "sql_table_function",
    "stream_ratings_ingest",
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("skewed-tables")
    return write_tables(folder, skewed_tables(), row_group_size=NUM_ROWS // 8)


@pytest.fixture
def many_splits(spark):
    """Force scans and rebalances to use multiple tasks, as they would for a large table."""
    settings = {
        "spark.sql.files.minPartitionNum": 8,
        "spark.sql.files.openCostInBytes": 2048,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2048,
    }
    with session_settings(spark, settings):
        yield


def find_skewed_stages(metrics: ExecutionMetrics) -> list[list[int]]:
    """Return per-task shuffle read row counts for each skewed stage.

    A stage is skewed if one task reads over 30% of both the stage total and NUM_ROWS.
    """
    return [
        counts
        for counts in metrics.fetched.values()
        if max(counts) > 0.3 * max(sum(counts), NUM_ROWS)
    ]


def test_detects_skew_in_naive_window(spark, skewed_dir):
    cells_df = read_table(spark, str(skewed_dir), "cell_store")
    with EventLog(spark).recording() as metrics:
        cells_df.select(
            F.lag("value").over(Window.partitionBy("row_key").orderBy("ts"))
        ).collect()
    assert find_skewed_stages(metrics)
    assert "Window" in metrics.operators


def test_large_insert_coalesces_small_partitions_and_splits_skewed_partition(spark):
    day_expr = "if(id % 3 = 0, 0, id % 11) AS day"
    df = spark.range(5 * NUM_ROWS, numPartitions=12).selectExpr(
        "sha1(string(id)) AS token", day_expr
    )
    table = f"{create_scratch_database(spark, 'large')}.tokens"
    storage = StorageSpec(partition_by=["day"])
    config_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    with session_settings(spark, dict(zip(config_keys, ["20k", "220k"]))):
        with EventLog(spark).recording() as metrics:
            saved_df = save_table(df, table, storage)
    file_counts = Counter(Path(file).parent.name for file in saved_df.inputFiles())
    assert saved_df.count() == 5 * NUM_ROWS
    # Any day in the same shuffle partition as the skewed day is split along with it.
    assert file_counts["day=0"] > 1 and set(file_counts.values()) == {
        1,
        file_counts["day=0"],
    }
    assert not find_skewed_stages(metrics)


def test_record_high_orders_avoid_skew_for_hot_key_with_increasing_prices(spark):
    orders_df = spark.range(NUM_ROWS).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS user_id",
        "id AS line_id",
        "TIMESTAMP_NTZ '2024-01-01' AS order_time",
        "double(id) AS total_price",
    )
    with EventLog(spark).recording() as metrics:
        record_numbers = {
            row.line_id: row.record_no
            for row in find_record_high_orders(orders_df).collect()
        }
    assert record_numbers == {n: 1 if n % 3 else n // 3 + 1 for n in range(NUM_ROWS)}
    assert not find_skewed_stages(metrics)


@pytest.mark.parametrize(
    ("job", "shuffles"), [(file_jobs.archive_folder, 0), (file_jobs.sort_by_offset, 1)]
)
def test_lines_are_shuffled_only_for_sorting(spark, tmp_path, job, shuffles):
    source = write_text_files(
        tmp_path / "in", {"large": "line\n" * NUM_ROWS, "small": "line\n"}
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        with EventLog(spark).recording() as metrics:
            job(spark, source, str(tmp_path / "out"))
    assert sum(map(sum, metrics.fetched.values())) // NUM_ROWS == shuffles


@pytest.mark.parametrize("name", named_queries())
def test_query_avoids_task_skew(spark, skewed_dir, name):
    query = named_queries()[name]
    with EventLog(spark).recording() as metrics:
        result_df = query.run(spark, str(skewed_dir))
        if query.sql:
            assert_matches_sql(result_df, skewed_dir, query.sql)
        else:
            assert result_df.collect()
    assert not find_skewed_stages(metrics)
    assert not metrics.operators & CROSS_JOIN_OPERATORS
    assert bool(metrics.operators & PYTHON_OPERATORS) == (
        name in PYTHON_OPERATOR_QUERIES
    )
    assert any(map(any, metrics.fetched.values())) == (name not in SHUFFLE_FREE_QUERIES)
