"""End-to-end tests for the table, cell and model CLI commands."""

import json
import random

import pytest

from linemill.cli import main
from linemill.sources.catalog import create_scratch_database
from linemill.sources.cell_table import CellTable
from linemill.sources.tables import REQUEST_SCHEMA
from tests.support import (
    assert_same_rows,
    make_df,
    write_text_files,
    collect_tuples,
    read_output_lines,
)

ORDERS = {
    "may.txt": "ann\t2024-05-02 10:00:00.000\ttea\t2.5\t2\tp1\n" * 2 + "no order\n",
    "june.txt": "o'b\t2024-06-03 11:00:00.000\tpot\t40\t1\tp2\r\n" * 2,
}


def rating(uid: str, movie: int, rate: int, timestamp: int) -> str:
    return (
        json.dumps({"movie": movie, "rate": rate, "timeStamp": timestamp, "uid": uid})
        + "\n"
    )


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def orders(tmp_path):
    return write_text_files(tmp_path / "orders", ORDERS)


def test_load_restate_and_export_orders(spark, run, orders, tmp_path):
    table = f"{create_scratch_database(spark, 'shop')}.orders"
    sql_path = tmp_path / "report.sql"
    run("load-orders", orders, table)
    assert run("restate-orders", orders, table, "--months", 1) == "2024-06\n"

    sql_path.write_text(
        "SELECT month, count(*) FROM IDENTIFIER(:t) WHERE user_id <> :u GROUP BY 1"
    )
    for user, expected_line in (("ann", "2024-06,1"), ("o'b", "2024-05,2")):
        run(
            "export-sql",
            sql_path,
            tmp_path / "out",
            "--set",
            f"t={table}",
            "--set",
            f"u={user}",
        )
        assert read_output_lines(tmp_path / "out") == [expected_line]


def test_build_order_layers_and_quarantine_invalid_rows(spark, run, orders):
    database = create_scratch_database(spark, "shop")
    run("order-layers", orders, database)
    run("quarantine-orders", orders, f"{database}.rejected")
    assert spark.table(f"{database}.order_source").count() == 5
    assert_same_rows(
        spark.table(f"{database}.daily_sales").select("revenue"), [(5.0,), (40.0,)]
    )
    assert collect_tuples(spark.table(f"{database}.rejected")) == [
        ("may.txt", "no order", "field_count")
    ]


def test_converted_orders_can_be_queried_as_a_view(run, orders, tmp_path):
    run(
        "convert-orders",
        orders,
        tmp_path / "typed",
        "--format",
        "parquet",
        "--codec",
        "zstd",
    )
    sql_path = tmp_path / "report.sql"
    view = f"sold={tmp_path}/typed/parquet"
    sql_path.write_text("SELECT min(title), sum(purchase_num) FROM sold")
    run("export-sql", sql_path, tmp_path / "out", "--view", view, "--separator", "|")
    assert read_output_lines(tmp_path / "out") == ["pot|6"]
    assert (
        main(["export-sql", str(sql_path), str(tmp_path / "typed"), "--view", view])
        == 1
    )


def test_index_pack_and_unpack_archive(spark, run, tmp_path):
    lines_dir = tmp_path / "lines"
    packed_dir = tmp_path / "packed"
    run(
        "archive",
        write_text_files(tmp_path / "in", {"a": "x y\nx\n", "b": "y\n"}),
        lines_dir,
    )
    run("index-words", lines_dir, tmp_path / "index")
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert_same_rows(
        index_df, [("x", "a", 2, 1, 1), ("y", "a", 1, 1, 2), ("y", "b", 1, 3, 2)]
    )

    run("pack-lines", lines_dir, packed_dir, "--codec", "deflate")
    run("unpack-lines", packed_dir, tmp_path / "out")
    assert sorted(read_output_lines(tmp_path / "out")) == ["1\tx y", "2\tx", "3\ty"]


def test_insert_ratings_by_year_and_upsert(spark, run, tmp_path):
    table = f"{create_scratch_database(spark, 'movies')}.ratings"
    batches = {
        "new": rating("ann", 1, 5, 1_700_000_000),
        "late": rating("ann", 1, 2, 0),
    }
    for name, line in batches.items():
        source = write_text_files(tmp_path / name, {"ratings.json": line})
        run("insert-ratings", source, table, tmp_path / "by-year", "--buckets", 2)
        run("archive", source, tmp_path / f"{name}-lines")
        run("upsert-ratings", tmp_path / f"{name}-lines", tmp_path / "current")
    assert_same_rows(
        spark.table(table).select("year", "rate"), [("1970", 2), ("2023", 5)]
    )
    run("snapshot", "current-ratings", tmp_path / "current", tmp_path / "out")
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "out")).select("uid", "rate")
    ) == [("ann", 5)]


def test_compact_and_snapshot_streaming_table(spark, run, tmp_path):
    input_dir = tmp_path / "in"
    counts_dir = tmp_path / "counts"
    for name, words in (("first", "a#b"), ("second", "a")):
        run(
            "stream",
            "word-count",
            write_text_files(input_dir, {name: words}),
            counts_dir,
        )
    assert len(run("compact", "word-count", counts_dir).split()) == 2
    run(
        "stream",
        "word-count",
        write_text_files(input_dir, {"third": "b#c"}),
        counts_dir,
    )
    run("snapshot", "word-count", counts_dir, tmp_path / "out")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), [("a", 2), ("b", 2), ("c", 1)]
    )


def test_load_copy_read_and_split_cells(spark, run, tmp_path):
    table_dir = tmp_path / "table"
    copy_dir = tmp_path / "copy"
    run("create-cells", table_dir, "a=2", "b=1")
    for ts, lines, num_rejected in (
        (1, "k1,old,1\nk2,,2\n", 0),
        (2, "k1,new\n,no key\n", 1),
    ):
        source = write_text_files(tmp_path / f"in{ts}", {"rows.csv": lines})
        stdout = run(
            "load-cells",
            source,
            table_dir,
            "a:x",
            "b:y",
            "--ts",
            ts,
            "--separator",
            ",",
        )
        assert json.loads(stdout) == {"rejected": num_rejected}

    requests = [(1, "k1", "a", None, 5), (2, "k2", None, None, None)]
    make_df(spark, requests, REQUEST_SCHEMA).write.parquet(str(tmp_path / "requests"))
    run("get-cells", table_dir, tmp_path / "requests", tmp_path / "answers")
    result_df = spark.read.parquet(str(tmp_path / "answers")).select(
        "get_id", "version", "value"
    )
    assert_same_rows(result_df, [(1, 1, b"new"), (1, 2, b"old"), (2, 1, b"2")])

    assert len(run("compact", "cells", table_dir).split()) == 4
    run("create-cells", copy_dir, "a=2")
    run("copy-cells", table_dir, copy_dir, "a:x")
    assert collect_tuples(CellTable(spark, str(copy_dir)).read().drop("seq")) == [
        ("k1", "a", "x", 2, b"new")
    ]
    run("diff-cells", table_dir, copy_dir, tmp_path / "diff")
    diff_df = spark.read.parquet(str(tmp_path / "diff")).select(
        "old_value", "new_value"
    )
    assert_same_rows(diff_df, [(b"1", None), (b"2", None)])

    assert json.loads(
        run("split-cells", table_dir, tmp_path / "regions", "--regions", 2)
    ) == ["k2"]
    regions_df = spark.read.parquet(str(tmp_path / "regions"))
    assert_same_rows(regions_df.groupBy("shard").count(), [(0, 3), (1, 1)])


def test_train_and_reuse_rating_model(spark, run, tmp_path):
    # Every user rates even movie IDs high and odd ones low, leaving one of each unrated.
    rng = random.Random(3)
    lines_dir = tmp_path / "lines"
    model_dir = tmp_path / "model"
    rated = [
        (user, movie)
        for user in range(30)
        for movie in range(12)
        if movie // 2 != user % 6
    ]
    ratings = (
        rating(str(u), m, 1 if m % 2 else 5, rng.randrange(999)) for u, m in rated
    )
    run(
        "archive",
        write_text_files(tmp_path / "in", {"ratings.json": "".join(ratings)}),
        lines_dir,
    )
    metrics = json.loads(run("train-ratings", lines_dir, model_dir, "--hold-out", 5))
    assert metrics["root_mean_squared_error"] < 0.5

    make_df(spark, [("0", 0), ("0", 1)], "uid string, movie int").write.parquet(
        f"{tmp_path}/pairs"
    )
    run("predict-ratings", tmp_path / "pairs", model_dir, tmp_path / "predicted")
    predictions_df = spark.read.parquet(f"{tmp_path}/predicted").selectExpr(
        "movie", "round(predicted)"
    )
    assert_same_rows(predictions_df, [(0, 5.0), (1, 1.0)])

    run("recommend-movies", lines_dir, model_dir, tmp_path / "offers", "-n", 1)
    recommendations_df = spark.read.parquet(f"{tmp_path}/offers").select("uid", "movie")
    assert_same_rows(
        recommendations_df, [(str(user), user % 6 * 2) for user in range(30)]
    )


def test_learn_and_assign_segments(spark, run, orders, tmp_path):
    run("learn-segments", orders, tmp_path / "model.json", "--segments", 2)
    run("assign-segments", orders, tmp_path / "model.json", tmp_path / "out")
    buyers_df = spark.read.parquet(str(tmp_path / "out"))
    assert_same_rows(buyers_df.select("user_id", "segment"), [("ann", 0), ("o'b", 1)])


def test_list_prints_full_query_description(run):
    assert len(run("list", "search_sessions").splitlines()) > 2
