"""Tests for streaming jobs, covering restarts, failures and late-arriving data."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from linemill.cli import main
from linemill.sources.cell_table import CellTable
from linemill.sources.merge_table import MergeTable
from linemill.sources.tables import CELL_SCHEMA, LINE_SCHEMA
from linemill.streaming import jobs, tables
from linemill.streaming.runner import (
    read_text_stream,
    foreach_batch_sink,
    replay,
    run_streams,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    write_text_files,
    collect_tuples,
)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def deliver(spark, tmp_path, target):
    """Return a function that adds an input file and restarts the job to process pending data."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def add_file_and_run(job: str, rows: list, schema: str | None = None) -> int:
        file_name = f"file-{len(list(input_dir.iterdir()))}"
        if schema:
            pq.write_table(make_arrow_table(rows, schema), input_dir / file_name)
        else:
            write_text_files(input_dir, {file_name: "\n".join(rows)})
        return main(["stream", job, str(input_dir), target])

    return add_file_and_run


def search(time: str, user: str = "u") -> str:
    return f"{time}\t{user}\tquery\t1\t1\turl"


def test_replay_emits_all_rows_across_multiple_micro_batches(spark, target):
    batches = []
    stream = replay(spark.range(0, 100, 1, 1))
    run_streams(
        foreach_batch_sink(
            stream, target, lambda batch_df, _: batches.append(batch_df.collect())
        )
    )
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch) == list(range(100))


def test_batch_replayed_after_crash_is_counted_once(
    spark, deliver, target, monkeypatch
):
    assert deliver("word-count", ["a#b"]) == 0
    original_merge = MergeTable.merge

    def merge_then_crash(*args):
        original_merge(*args)
        raise RuntimeError("stopped before the progress was saved")

    with monkeypatch.context() as patch:
        patch.setattr(MergeTable, "merge", merge_then_crash)
        assert deliver("word-count", ["a#c"]) == 1
    assert deliver("word-count", ["a"]) == 0
    assert_same_rows(
        tables.word_counts(spark, target).read(), [("a", 3), ("b", 1), ("c", 1)]
    )


def test_cleansing_resumes_and_reports_all_malformed_lines(
    spark, tmp_path, target, caplog
):
    caplog.set_level("INFO", "linemill")
    line = search("20240301000000")
    for file_name in ("first", "second"):
        input_dir = write_text_files(
            tmp_path / "logs", {file_name: f"{line}\nbroken\n"}
        )
        valid_df = jobs.clean_searches(read_text_stream(spark, input_dir), target)
    assert_same_rows(valid_df, [("first", line), ("second", line)])
    assert "2 lines have been malformed so far" in caplog.text
    assert (
        "batch 1: {'rows': 2," in caplog.text
        and caplog.text.count("'malformed': 1}") == 2
    )


def test_very_late_event_updates_its_hourly_count(spark, deliver, target):
    assert (
        deliver("hourly-searches", [search("20200310025959"), search("20240310030000")])
        == 0
    )
    assert deliver("hourly-searches", [search("20200310020000")]) == 0
    expected = [("u", datetime(2020, 3, 10, 2), 2), ("u", datetime(2024, 3, 10, 3), 1)]
    assert_same_rows(tables.hourly_searches(spark, target).read(), expected)


def test_late_event_merges_two_sessions(spark, deliver, target):
    times = ["20240301233000", "20240302003000", "20240302010001"]
    assert deliver("search-sessions", [search(time) for time in times]) == 0
    assert tables.search_sessions(spark, target).read().count() == 3
    assert deliver("search-sessions", [search("20240302000000")]) == 0
    isolated_ts = datetime(2024, 3, 2, 1, 0, 1)
    merged = ("u", datetime(2024, 3, 1, 23, 30), datetime(2024, 3, 2, 0, 30), 3)
    assert_same_rows(
        tables.search_sessions(spark, target).read(),
        [merged, ("u", isolated_ts, isolated_ts, 1)],
    )


def test_late_order_replaces_lower_value_order_in_top_n(spark, deliver, target):
    def make_order_row(line_id: int, price: int) -> tuple:
        return line_id, "f", f"u\t2023-02-01 00:00:00.000\tt\t{price}\t1\tp"

    assert (
        deliver(
            "top-orders", [make_order_row(5, 10), make_order_row(6, 3)], LINE_SCHEMA
        )
        == 0
    )
    assert (
        deliver(
            "top-orders", [make_order_row(1, 10), make_order_row(7, 10)], LINE_SCHEMA
        )
        == 0
    )
    expected = [("u", "20232", 1, 1, 10.0), ("u", "20232", 2, 5, 10.0)]
    assert_same_rows(tables.dearest_orders(spark, target).read(), expected)


def test_ratings_are_deduplicated_regardless_of_json_formatting(
    spark, deliver, target, tmp_path
):
    assert (
        deliver(
            "ingest-ratings", ['{"movie":"1","rate":"5","timeStamp":"0","uid":"7"}']
        )
        == 0
    )
    duplicate = '{"uid":7, "timeStamp":0, "rate":5, "movie":1}'
    assert deliver("ingest-ratings", [duplicate, "{", "{"]) == 0
    stored_df = spark.read.parquet(target)
    valid_df = stored_df.filter("verdict = 'valid'")
    invalid_df = stored_df.filter("verdict = 'quarantined'")
    assert collect_tuples(valid_df.select("uid", "movie", "rate", "time_stamp")) == [
        ("7", 1, 5, 0)
    ]
    assert (tmp_path / "target" / "verdict=valid" / "year=1970").is_dir()
    assert (
        collect_tuples(invalid_df.select("file_name", "line")) == [("file-1", "{")] * 2
    )


def test_streamed_puts_override_batch_writes_and_resolve_conflicts_by_seq(
    spark, deliver, target
):
    def make_put(seq: int, family: str = "col1") -> tuple:
        return "r", family, "q", 1, seq, str(seq).encode()

    table = CellTable.create(spark, target, {"col1": 2})
    table.load(spark.createDataFrame(make_arrow_table([make_put(900)], CELL_SCHEMA)))
    assert (
        deliver("cell-puts", [make_put(20), make_put(21, "unknown")], CELL_SCHEMA) == 0
    )
    assert deliver("cell-puts", [make_put(10)], CELL_SCHEMA) == 0
    assert collect_tuples(table.read()) == [make_put(20)]
    assert collect_tuples(table.rejected()) == [
        (*make_put(21, "unknown"), "undeclared_family")
    ]

    table.put(spark.createDataFrame(make_arrow_table([make_put(2)], CELL_SCHEMA)))
    assert collect_tuples(table.read()) == [make_put(2)]
    assert deliver("cell-puts", [make_put(1)], CELL_SCHEMA) == 0
    assert collect_tuples(table.read()) == [make_put(1)]
