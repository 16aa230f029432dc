"""Tests for catalog tables: storage layout and behavior on reruns and drops."""

from collections import defaultdict
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from linemill.cli import main
from linemill.plans.orders import warehouse as order_tables
from linemill.plans.orders.records import parse_order_lines
from linemill.plans.ratings import queries as rating_queries
from linemill.plans.ratings import warehouse as rating_tables
from linemill.plans.scores.records import create_score_table, register_scores
from linemill.session import session_settings
from linemill.sources import catalog
from linemill.sources.archive import split_into_file_batches
from linemill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_df,
    make_line_table,
    get_executed_plan,
    write_text_files,
    collect_tuples,
)


@pytest.fixture
def database(spark):
    return catalog.create_scratch_database(spark, "test")


def rating(uid: str, timestamp: int = 978300760) -> str:
    return f'{{"movie":"7","rate":"5","timeStamp":"{timestamp}","uid":"{uid}"}}'


def order(month: int, user: str = "u") -> str:
    return f"{user}\t2023-{month:02d}-01 00:00:00.000\ttitle\t30\t2\tp"


def test_external_table_is_empty_until_repaired_and_keeps_files_on_drop(
    spark, database, tmp_path
):
    files = {
        "exam_month=0101/a.tsv": "01\t02\t80\n",
        "exam_month=0102/a.tsv": '"1\t\tabsent\n',
    }
    location = write_text_files(tmp_path / "it's here", files)
    table = f"{database}.scores"
    create_score_table(spark, table, location)
    assert spark.table(table).isEmpty()

    assert main(["register-scores", table, location]) == 0
    scores_df = register_scores(spark, table, location)
    assert_same_rows(scores_df, [("0101", "01", "02", 80), ("0102", '"1', None, None)])
    assert "PartitionFilters: [isnotnull(exam_month" in get_executed_plan(
        scores_df.filter("exam_month = '0101'")
    )

    spark.sql(f"DROP TABLE {table}")
    assert {name: (Path(location) / name).read_text() for name in files} == files


def test_redeclaring_external_table_at_different_location_raises(
    spark, database, tmp_path
):
    create_score_table(spark, f"{database}.scores", str(tmp_path / "one"))
    with pytest.raises(ValueError, match="already declared"):
        create_score_table(spark, f"{database}.scores", str(tmp_path / "other"))


def test_load_ratings_overwrites_staging_and_appends_to_final_table(
    spark, database, tmp_path
):
    export_dir = tmp_path / "export"
    for uid in ("first", "second"):
        source_dir = write_text_files(tmp_path / uid, {"ratings.json": rating(uid)})
        assert main(["load-ratings", source_dir, database, str(export_dir)]) == 0

    assert collect_tuples(spark.table(f"{database}.ratings_json")) == [
        (rating("second"),)
    ]
    assert collect_tuples(spark.read.text(str(export_dir))) == [
        ("7,5,1970-01-12 07:45:00.76,second",)
    ]
    ratings_df = spark.table(f"{database}.ratings").select("uid", "year")
    assert_same_rows(ratings_df, [("first", "1970"), ("second", "1970")])
    table_types = {
        table.name: table.tableType
        for table in spark.catalog.listTables(database, "rat*")
    }
    assert table_types == {
        "ratings_json": "EXTERNAL",
        "ratings_typed": "MANAGED",
        "ratings": "MANAGED",
    }


def test_ratings_are_partitioned_by_year_and_bucketed_by_user(
    spark, database, tmp_path
):
    lines = [
        rating(f"u{i}", timestamp)
        for i in range(30)
        for timestamp in (0, 10**9, 10**15)
    ]
    location = tmp_path / "ratings"
    ratings_df = rating_tables.insert_by_year(
        make_line_table(spark, lines), f"{database}.r", str(location)
    )
    partition_dirs = {path.name for path in location.glob("year=*")}
    assert partition_dirs == {
        "year=1970",
        "year=2001",
        "year=__HIVE_DEFAULT_PARTITION__",
    }
    bucket_col = F.regexp_extract(F.input_file_name(), r"_(\d{5})\.c000", 1)
    user_buckets = set(collect_tuples(ratings_df.select("uid", bucket_col)))
    assert len(user_buckets) == 30 and {bucket_id for _, bucket_id in user_buckets} == {
        "00000",
        "00001",
        "00002",
    }


def test_bucket_sizes_match_uid_hash_distribution(spark, odd_dir):
    ratings_df = rating_queries.dynamic_partition_insert(spark, str(odd_dir))
    uids_by_bucket = defaultdict(list)
    for year, uid, uid_hash in collect_tuples(
        ratings_df.select("year", "uid", F.hash("uid"))
    ):
        uids_by_bucket[year, uid_hash % 3].append(uid)
    expected = [
        (*bucket_key, len(uids), len(set(uids)))
        for bucket_key, uids in uids_by_bucket.items()
    ]
    assert_same_rows(rating_queries.ratings_bucket_sizes(spark, str(odd_dir)), expected)


def test_insert_overwrite_casts_by_position_and_removes_old_partitions(spark, database):
    table = f"{database}.numbers"
    storage = catalog.StorageSpec(partition_by=["part"])
    catalog.create_managed_table(spark, table, "n int, part string", storage)
    catalog.append_to_partition(make_df(spark, [(1,)], "n int"), table, {"part": "old"})
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        catalog.insert_overwrite(
            make_df(spark, [("2", 2024)], "a string, b int"), table
        )
    assert collect_tuples(spark.table(table)) == [(2, "2024")]


def test_restatement_preserves_files_in_other_month_partitions(spark, database):
    orders_df = parse_order_lines(
        make_line_table(spark, [order(month) for month in (1, 2, 9, 10, 11)] * 2)
    )
    table = f"{database}.orders"
    order_tables.load_by_month(orders_df, table)
    original_files = set(spark.table(table).inputFiles())
    for _ in range(2):
        restated_months = order_tables.restate_latest_months(orders_df, table)
        assert restated_months == ["2023-09", "2023-10", "2023-11"]
        counts = sorted(collect_tuples(spark.table(table).groupBy("month").count()))
        assert [count for _, count in counts] == [2, 2, 1, 1, 1]
    unchanged_files = original_files & set(spark.table(table).inputFiles())
    assert {Path(urlparse(f).path).parent.name for f in unchanged_files} == {
        "month=2023-01",
        "month=2023-02",
    }


def test_failed_restatement_leaves_table_unchanged(spark, database):
    table = f"{database}.orders"
    lines = [order(1), order(1)]
    order_tables.load_by_month(parse_order_lines(make_line_table(spark, lines)), table)
    # Inject a malformed price to make the job fail.
    malformed_df = parse_order_lines(
        make_line_table(spark, [*lines, order(1).replace("30", "?")]), strict=True
    )
    with pytest.raises(Exception, match="malformed record"):
        order_tables.restate_latest_months(malformed_df, table)
    assert spark.table(table).count() == 2


def test_build_layers_is_idempotent(spark, database):
    lines_df = make_line_table(
        spark, [order(1), order(1), order(1, "other"), "broken", None]
    )
    for _ in range(2):
        report_df = order_tables.build_layers(lines_df, database)
        assert collect_tuples(report_df) == [
            (datetime(2023, 1, 1).date(), 2, 2, 1, 4, 120.0)
        ]
    assert_same_rows(spark.table(f"{database}.order_source"), collect_tuples(lines_df))


def test_report_parameters_are_safe_from_sql_injection(spark, database):
    injection_payload = "x' OR '1'='1"
    lines = [order(1), order(1, injection_payload), order(2)]
    table = f"{database}.orders"
    catalog.save_table(parse_order_lines(make_line_table(spark, lines)), table)
    january_range = datetime(2023, 1, 1), datetime(2023, 2, 1)
    report_df = order_tables.run_product_report(
        spark, table, *january_range, 60, excluded_user=injection_payload
    )
    assert collect_tuples(report_df) == [("p", 1, 1, 60.0)]
    assert collect_tuples(
        order_tables.run_product_report(spark, table, *january_range)
    ) == [("p", 2, 2, 120.0)]


def test_upserts_are_idempotent_and_independent_of_batch_order(
    spark, odd_dir, tmp_path
):
    lines_df = read_table(spark, str(odd_dir), "rating_json")
    single_batch_table = rating_tables.current_ratings_table(
        spark, str(tmp_path / "at-once")
    )
    rating_tables.upsert_batches(single_batch_table, [lines_df])
    incremental_table = rating_tables.current_ratings_table(
        spark, str(tmp_path / "piecemeal")
    )
    first_batch, second_batch = split_into_file_batches(lines_df, 2)
    rating_tables.upsert_batches(
        incremental_table, [second_batch, first_batch, second_batch]
    )
    assert_same_rows(
        incremental_table.read(), collect_tuples(single_batch_table.read())
    )
