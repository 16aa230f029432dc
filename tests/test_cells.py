"""Tests for wide-column table storage and exports."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from linemill.cli import main
from linemill.operators import cell_deletes, cells
from linemill.plans.carts import jobs
from linemill.session import session_settings
from linemill.sources.cell_table import CellTable
from linemill.sources.tables import (
    CELL_SCHEMA,
    MARKER_SCHEMA,
    REQUEST_SCHEMA,
    read_table,
)
from tests.event_log import EventLog
from tests.support import (
    assert_same_rows,
    make_df,
    get_executed_plan,
    collect_tuples,
    read_output_lines,
)

FAMILIES = {"col1": 3, "col2": 1}


@pytest.fixture
def writes(spark):
    def make_cells_df(*puts: tuple, first_seq: int = 0):
        rows = [
            (row_key, *column.split(":"), ts, seq, value and value.encode())
            for seq, (row_key, column, ts, value) in enumerate(puts, first_seq)
        ]
        return make_df(spark, rows, CELL_SCHEMA)

    return make_cells_df


@pytest.fixture
def table(spark, tmp_path):
    return CellTable.create(spark, str(tmp_path / "table"), FAMILIES)


def test_create_put_read_and_export(spark, writes, tmp_path):
    path = str(tmp_path / "table")
    puts_path = str(tmp_path / "puts")
    writes(
        ("cart1", "col1:oid", 1, "order-a"),
        ("cart1", "col2:proid", 2, "product"),
        ("cart1", "col1:oid", 3, "order-b"),
    ).write.parquet(puts_path)
    assert main(["create-cells", path, "col1=3", "col2=1"]) == 0
    assert main(["create-cells", path, "col1=1"]) == 1
    assert main(["put-cells", puts_path, path]) == 0

    latest_df = CellTable(spark, path).newest(["col1:oid"], versions=2)
    assert_same_rows(
        latest_df.select("version", "value"), [(1, b"order-b"), (2, b"order-a")]
    )
    assert main(["export-cells", path, str(tmp_path / "out"), "--strict"]) == 0
    assert read_output_lines(tmp_path / "out") == ["cart1\torder-b\tproduct"]
    assert main(["export-cells", path, str(tmp_path / "out")]) == 1


def test_partitions_by_family_and_enforces_max_versions(table, writes):
    history = [
        ("r", column, ts, "v") for column in ("col1:a", "col2:b") for ts in (4, 1, 3, 2)
    ]
    table.put(writes(*history))
    expected = [("col1", 4), ("col1", 3), ("col1", 2), ("col2", 4)]
    assert_same_rows(table.read().select("family", "ts"), expected)
    partition_dirs = {file.split("/")[-2] for file in table.read().inputFiles()}
    assert partition_dirs == {"family=col1", "family=col2"}


def test_later_put_overwrites_earlier_regardless_of_seq(table, writes):
    table.load(writes(("r", "col1:a", 1, "loaded"), first_seq=900))
    table.put(writes(("r", "col1:a", 1, "first put"), first_seq=500))
    table.put(writes(("r", "col1:a", 1, "overwritten"), ("r", "col1:a", 1, "last")))
    assert collect_tuples(table.read().select("seq", "value")) == [(1, b"last")]


def test_invalid_puts_are_quarantined_with_reason(spark, table, writes, tmp_path):
    puts_df = writes(
        ("r", "col1:", 1, "accepted"),
        ("r", "col1:a", None, "v"),
        ("", "col1:a", 1, "v"),
        ("r", "COL1:a", 1, "v"),
    )
    reasons = [(1, "null_field"), (2, "empty_row_key"), (3, "undeclared_family")]
    table.put(puts_df)
    assert_same_rows(table.rejected().select("seq", "reason"), reasons)
    assert table.read().count() == 1

    assert (
        jobs.apply_puts(writes(), puts_df, FAMILIES, str(tmp_path / "history")).count()
        == 1
    )
    rejected_df = spark.read.parquet(str(tmp_path / "history" / "rejected"))
    assert_same_rows(rejected_df.select("seq", "reason"), reasons)


def test_export_sorts_deduplicates_and_requires_both_cells_when_strict(
    writes, tmp_path, many_tasks
):
    carts = [("b", "1"), ("\U0001f600", "1"), ("～", "1"), ("a\tb", "c"), ("a", "b\tc")]
    puts = [(key, "col1:oid", 1, oid) for key, oid in carts]
    puts += [(key, "col2:proid", 1, "p") for key, _ in carts]
    path = str(tmp_path / "cells")
    writes(*puts, ("neither", "col1:status", 1, "new")).write.parquet(path)

    assert main(["export-cells", path, str(tmp_path / "out")]) == 0
    expected = ["a\tb\tc\tp", "b\t1\tp", "～\t1\tp", "\U0001f600\t1\tp"]
    assert read_output_lines(tmp_path / "out") == expected
    assert main(["export-cells", path, str(tmp_path / "strict"), "--strict"]) == 1
    assert not (tmp_path / "strict" / "_SUCCESS").exists()


def test_export_can_emit_nulls_for_missing_cells(writes):
    columns = jobs.cart_columns("oid", "proid")
    exported_df = cells.export_cells(
        writes(("r", "col1:oid", 1, "o")), columns, on_missing="null"
    )
    assert collect_tuples(exported_df) == [("r", "o", None, "r\to\t\\N")]


def test_regions_are_sorted_by_cell_key_then_latest_first(
    spark, odd_dir, tmp_path, many_tasks
):
    cells_df = read_table(spark, str(odd_dir), "cell_store")
    jobs.store_in_regions(cells_df, ["mk-1", "w"], str(tmp_path / "regions"))
    part_files = sorted((tmp_path / "regions").glob("shard=*/part-*"))
    stored_rows = [
        row
        for file in part_files
        for row in collect_tuples(pq.ParquetFile(file).read())
    ]
    assert len(part_files) >= 8
    assert stored_rows == sorted(
        set(collect_tuples(cells_df)), key=lambda row: (*row[:3], -row[3], -row[4])
    )


def test_column_and_timestamp_filters_are_pushed_down(spark, odd_dir):
    cells_df = read_table(spark, str(odd_dir), "cell_store")
    assert "EqualTo(qualifier,oid)" in get_executed_plan(
        cells.select_current_cells(cells_df, ["col1:oid"])
    )
    assert "LessThanOrEqual(ts,5)" in get_executed_plan(
        cells.get_cells_as_of(cells_df, 5)
    )


def test_deletes_up_to_marker_timestamp_and_quarantines_invalid_markers(
    spark, table, writes, tmp_path
):
    table.put(
        writes(
            *((row_key, "col1:a", ts, "v") for row_key in "vcfr" for ts in (1, 2, 3))
        )
    )
    markers = [
        ("version", "v", "col1", "a", 2),
        ("cell", "c", "col1", "a", 2),
        ("cell", "c", "col1", "", 9),
        ("family", "f", "col1", "ignored", 1),
        ("row", "r", "ignored", None, 2**63 - 1),
        ("Row", "v", None, None, 9),
        ("family", "v", None, None, 9),
        ("cell", "v", "col1", None, 9),
    ]
    path = str(tmp_path / "markers")
    marker_rows = [(seq, *marker) for seq, marker in enumerate(markers)]
    make_df(spark, marker_rows, MARKER_SCHEMA).write.parquet(path)
    for _ in range(2):
        assert main(["delete-cells", path, table.path]) == 0
    expected = [("v", 1), ("v", 3), ("c", 3), ("f", 2), ("f", 3)]
    assert_same_rows(table.read().select("row_key", "ts"), expected)
    reasons = [(5, "unknown_kind"), (6, "undeclared_family"), (7, "no_qualifier")]
    assert_same_rows(table.rejected_markers().select("seq", "reason"), reasons)


@pytest.mark.parametrize("limit", [-1, "10m"])
def test_deletes_distinguish_null_from_empty_and_ignore_duplicates(spark, limit):
    # The rows with null fields are synthetic test cases.
    retained_rows = [
        (None, "col1", "a", 1, 0, b"no row key"),
        ("r", "col1", "a", None, 1, b"no time"),
        ("r", "col1", "a", 3, 2, b"after the row marker"),
        ("f", None, "a", 1, 3, b"no family"),
        ("f", "", "", 1, 4, b"empty family"),
        ("c", "col1", None, 1, 5, b"no qualifier"),
        ("c", "col1", "a", 1, 6, None),
        ("v", "col1", None, 2, 7, b"no qualifier"),
        ("v", "col1", "", 1, 9, b"rewrite"),
    ]
    removed_rows = [
        ("v", "col1", "", 1, 8, b"rewritten"),
        ("v", "col1", "", 2, 10, b""),
        ("r", None, None, 2, 11, b""),
        ("r", "undeclared", "a", -(2**63), 12, b""),
        ("r", "col1", "b", 3, 13, b""),
        ("r", "col2", "a", 4, 14, b""),
        ("f", "col1", None, 2, 15, b""),
        ("c", "col1", "", 2, 16, b""),
    ]
    markers = [
        (0, "row", "r", "ignored", "ignored", 2),
        (1, "cell", "r", "col1", "b", 3),
        (2, "family", "r", "col2", None, 4),
        (3, "family", "f", "col1", "ignored", 2),
        (4, "cell", "c", "col1", "", 2),
        (5, "version", "v", "col1", "", 2),
        (6, "version", "unmatched", "col1", "a", 1),
        (7, "row", None, None, None, 9),
    ]
    cells_df = make_df(spark, 2 * (retained_rows + removed_rows), CELL_SCHEMA)
    valid_markers_df, _ = cell_deletes.validate_markers(
        make_df(spark, 2 * markers, MARKER_SCHEMA), FAMILIES
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert_same_rows(
            cell_deletes.cells_delete(cells_df, valid_markers_df), retained_rows
        )
        version_markers_df = valid_markers_df.filter("kind = 'version'")
        assert_same_rows(
            cell_deletes.cells_delete(cells_df, version_markers_df),
            retained_rows + removed_rows[2:],
        )


def test_large_delete_batch_shuffles_unmatched_row_keys_once(spark, as_if_large):
    num_rows = 2_000
    cells_df = make_df(
        spark,
        [(f"r{i}", "col1", "a", 1, i, b"v") for i in range(num_rows)],
        CELL_SCHEMA,
    )
    markers = [
        (i, kind, f"r{i}", "col1", "a", 1)
        for i, kind in enumerate(cell_deletes.REQUIRED_FIELDS_BY_KIND)
    ]
    with EventLog(spark).recording() as metrics:
        retained_rows = collect_tuples(
            cell_deletes.cells_delete(cells_df, make_df(spark, markers, MARKER_SCHEMA))
        )
    assert len(retained_rows) == num_rows - len(markers)
    # Expect two shuffles: keys to join with the markers, and full rows to deduplicate overwrites.
    assert sum(map(sum, metrics.fetched.values())) // num_rows == 2


def test_scans_and_gets_prune_region_partitions(spark, writes, tmp_path):
    path = str(tmp_path / "table")
    assert main(["create-cells", path, "col1=1", "--at", "m", "d"]) == 0
    table = CellTable(spark, path)
    for keys in ("zeam", "ldc"):
        table.put(writes(*((key, "col1:a", 1, key) for key in keys)))
    scan_df = table.scan(stop="e").select("region", "row_key")
    assert_same_rows(scan_df, [(0, "a"), (0, "c"), (1, "d")])
    assert_same_rows(
        table.scan(start="m").select("region", "row_key"), [(2, "m"), (2, "z")]
    )

    table.compact()
    files = [
        Path(file.removeprefix("file://")) for file in sorted(table.read().inputFiles())
    ]
    stored_keys = [
        row[0] for file in files for row in collect_tuples(pq.ParquetFile(file).read())
    ]
    assert stored_keys == list("acdelmz")
    # Intentionally corrupt the other regions so that reads fail unless they are pruned.
    for file in (file for file in files if file.parent.name != "region=1"):
        file.write_text("damaged")
    assert (
        main(["scan-cells", path, str(tmp_path / "out"), "--start", "d", "--stop", "m"])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
    request_df = make_df(spark, [(1, "e", None, None, None)], REQUEST_SCHEMA)
    assert collect_tuples(table.get(request_df).select("value")) == [(b"e",)]
