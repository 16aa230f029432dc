"""Round-trip tests for files, the raw layer and databases."""

import zlib
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from linemill.cli import main
from linemill.plans.files import queries
from linemill.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_dir,
    get_shared_dir,
)
from linemill.session import get_broadcast_threshold, session_settings
from linemill.sources import archive, columnar, raw_layer, text
from linemill.sources.sequence_files import (
    CODECS,
    read_sequence_files,
    write_sequence_files,
)
from linemill.sources.tables import read_table
from tests.event_log import EventLog
from tests.odd_tables import EDGE_CASE_TEXT
from tests.support import (
    assert_same_rows,
    make_df,
    write_text_files,
    collect_tuples,
    read_output_lines,
)


def expected_manifest(lines: list[tuple[str, str, str]]) -> list[tuple]:
    lines_by_file = defaultdict(list)
    for source, file_name, line in lines:
        lines_by_file[source, file_name].append(line.encode())
    return [
        (
            *file_key,
            len(file_lines),
            sum(map(len, file_lines)),
            sum(map(zlib.crc32, file_lines)),
        )
        for file_key, file_lines in lines_by_file.items()
    ]


def test_archive_round_trip_preserves_file_names_and_line_order(
    spark, odd_dir, tmp_path
):
    lines = read_table(spark, str(odd_dir), "text_lines")
    reloaded_df = archive.read_archive_lines(
        spark, archive.restore_files(lines, str(tmp_path / "a b"))
    )
    original_df = (
        lines.dropna().orderBy("file_name", "line_id").select("file_name", "line")
    )
    assert collect_tuples(
        reloaded_df.orderBy("line_id").select("file_name", "line")
    ) == collect_tuples(original_df)


def test_manifest_describes_every_file(spark, odd_dir):
    ingested_lines = [
        (source, file_name, line)
        for source in queries.RAW_SOURCES
        for _, file_name, line in collect_tuples(
            read_table(spark, str(odd_dir), source).dropna()
        )
    ]
    assert_same_rows(
        queries.raw_ingest(spark, str(odd_dir)), expected_manifest(ingested_lines)
    )


def test_raw_layer_ingests_each_file_once(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    input_dir = write_text_files(
        tmp_path / "inbox", {"day 1.log": "a\r\n\r\na\r\n", "empty.log": ""}
    )
    assert main(["raw-ingest", raw_dir, f"logs={input_dir}"]) == 0
    write_text_files(tmp_path / "inbox", {"late/day+2.log": "b"})
    raw_layer.land_sources(spark, {"logs": input_dir}, raw_dir)
    resent_dir = write_text_files(
        tmp_path / "resent", {"day 1.log": "a\n\na\n", "day 3.log": "c\n"}
    )

    lines = [
        ("day 1.log", "a"),
        ("day 1.log", ""),
        ("day 1.log", "a"),
        ("late/day+2.log", "b"),
    ]
    expected = expected_manifest(
        [("logs", *line) for line in [*lines, ("day 3.log", "c")]]
    )
    assert_same_rows(
        raw_layer.raw_ingest(spark, {"logs": resent_dir}, raw_dir), expected
    )


def test_rerun_on_same_directory_reads_only_new_files(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    input_dir = tmp_path / "inbox"
    raw_layer.land_sources(
        spark, {"logs": write_text_files(input_dir, {"a": "a\n"})}, raw_dir
    )
    with EventLog(spark).recording() as activity:
        raw_layer.land_sources(
            spark, {"logs": write_text_files(input_dir, {"b": "b\n"})}, raw_dir
        )
    assert {name.strip() for name in activity.operators if "Scan" in name} == {
        "Scan text"
    }
    assert_same_rows(
        raw_layer.read_raw_layer(spark, raw_dir),
        [("logs", "a", "a"), ("logs", "b", "b")],
    )


def test_failed_ingestion_completes_on_next_run(spark, tmp_path):
    # The second file is deliberately corrupt until it is rewritten below.
    input_dir = write_text_files(
        tmp_path / "inbox", {"a.log": "a\n", "b.log.deflate": "not compressed"}
    )
    raw_dir = str(tmp_path / "raw")
    assert main(["raw-ingest", raw_dir, f"logs={input_dir}"]) == 1
    assert raw_layer.read_raw_layer(spark, raw_dir).isEmpty()
    (tmp_path / "inbox" / "b.log.deflate").write_bytes(zlib.compress(b"b\n"))
    expected = expected_manifest(
        [("logs", "a.log", "a"), ("logs", "b.log.deflate", "b")]
    )
    assert_same_rows(
        raw_layer.raw_ingest(spark, {"logs": input_dir}, raw_dir), expected
    )


def test_export_overwrites_output_directory(spark, tmp_path):
    output_dir = write_text_files(tmp_path / "export", {"part-old": "stale\n"})
    timestamps = [
        datetime(1970, 1, 12, 7, 45, 0, 760_000),
        datetime(2023, 3, 12, 2, 30),
    ]
    df = make_df(
        spark,
        zip([None, 1], timestamps, ['"a"', ""]),
        "n int, t timestamp_ntz, s string",
    )
    text.export_directory(df, output_dir, "|")
    expected = ['\\N|1970-01-12 07:45:00.76|"a"', "1|2023-03-12 02:30:00|"]
    assert read_output_lines(tmp_path / "export") == expected


def test_format_and_codec_are_configurable(spark, tmp_path):
    df = make_df(spark, [(word,) for word in EDGE_CASE_TEXT], "word string")
    converted_dfs = columnar.convert_format(
        df, str(tmp_path), ["orc", "parquet"], codec="zstd"
    )
    for converted_df in converted_dfs.values():
        assert_same_rows(converted_df, collect_tuples(df))
    metadata = pq.read_metadata(max((tmp_path / "parquet").glob("part-*")))
    assert metadata.row_group(0).column(0).compression == "ZSTD"
    assert list((tmp_path / "orc").glob("part-*.zstd.orc"))


@pytest.mark.parametrize("codec", CODECS)
def test_sequence_files_are_block_compressed_with_64_bit_keys(spark, tmp_path, codec):
    pairs = [(-(2**63), "a\tb"), (2**40, "line\nbreak"), *enumerate(EDGE_CASE_TEXT)]
    df = make_df(spark, [*pairs, (99, None)], "id bigint, text string")
    path = tmp_path / "pairs"
    write_sequence_files(df, str(path), "id", "text", codec)
    reloaded_df = read_sequence_files(spark, str(path), "id", "text")
    assert_same_rows(reloaded_df, pairs)
    assert "PythonRDD" not in reloaded_df._jdf.rdd().toDebugString()
    header = min(path.glob("part-*")).read_bytes()
    assert b"io.LongWritable" in header and CODECS[codec].encode() in header
    assert b"io.Text\x01\x01" in header


@pytest.mark.parametrize(
    ("types", "record"),
    [
        (("string", "int"), ("a\tword", -(2**31))),
        (("binary", "double"), (b"\xff\x00", 0.1)),
        (("tinyint", "float"), (-128, 0.5)),
        (("boolean", "binary"), (False, b"")),
        (("int", "array<bigint>"), (1, [*range(40, 0, -1), None, 2**40])),
        (("int", "map<string,binary>"), (1, [("é", b"\xff")])),
    ],
)
def test_sequence_file_round_trip_preserves_data_types(spark, tmp_path, types, record):
    path = str(tmp_path / "records")
    schema = "k {}, v {}".format(*types)
    df = make_df(spark, [record, (record[0], None)], schema)
    write_sequence_files(df, path, "k", "v")
    reloaded_df = read_sequence_files(spark, path, "k", "v", types)
    assert (reloaded_df.dtypes, collect_tuples(reloaded_df)) == (df.dtypes, [record])


def test_sequence_file_type_mismatch_fails_instead_of_returning_nulls(spark, tmp_path):
    write_sequence_files(
        make_df(spark, [("a", 1)], "k string, v int"), f"{tmp_path}/in", "k", "v"
    )
    arguments = ["unpack-lines", f"{tmp_path}/in"]
    assert main([*arguments, f"{tmp_path}/wrong"]) == 1
    assert main([*arguments, f"{tmp_path}/out", "--types", "string", "int"]) == 0
    assert read_output_lines(tmp_path / "out") == ["a\t1"]


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    """Create an embedded Derby database in the test JVM and return its JDBC URL and seed rows."""
    db_dir = tmp_path_factory.mktemp("database")
    spark._jvm.System.setProperty("derby.stream.error.file", str(db_dir / "derby.log"))
    url = f"jdbc:derby:{db_dir}/shop;create=true"
    keys = [None, -8, 0, 8, *range(14)]
    rows = [
        (key, word, datetime(2023, 3, 12, 2, 30))
        for key, word in zip(keys, EDGE_CASE_TEXT)
    ]
    rows += [(3, None, None), (3, None, None)]
    df = make_df(spark, rows, "K bigint, note string, at timestamp_ntz")
    df.write.jdbc(url, "notes")
    df.limit(0).write.jdbc(url, "nothing")
    return url, rows


def test_import_handles_empty_table(spark, database, tmp_path):
    assert (
        main(["import-table", database[0], "nothing", "K", str(tmp_path / "copy")]) == 0
    )
    assert spark.read.parquet(str(tmp_path / "copy")).isEmpty()


def test_intermediate_results_are_written_to_shared_directory(spark):
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or ""
    assert configured_dir in get_shared_dir(spark)
    assert create_scratch_dir(spark, "test").startswith(get_shared_dir(spark))
    lineage = materialize(spark.range(5)).rows.rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage


def test_checkpoint_setting_overrides_previous_shared_directory(
    spark, tmp_path, monkeypatch
):
    get_shared_dir(spark)
    monkeypatch.setattr(spark.conf, "get", {CHECKPOINT_DIR_KEY: str(tmp_path)}.get)
    shared_dir = get_shared_dir(spark)
    assert shared_dir.startswith(f"file:{tmp_path}/")
    assert get_shared_dir(spark) == shared_dir


def test_cluster_requires_configured_shared_directory(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(spark)


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -1), ("64MB", 64 << 20), ("1g", 1 << 30)]
)
def test_session_settings_are_applied_and_restored(spark, setting, limit):
    original_threshold = get_broadcast_threshold(spark)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": setting}):
        assert get_broadcast_threshold(spark) == limit
    assert get_broadcast_threshold(spark) == original_threshold
