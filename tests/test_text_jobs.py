"""End-to-end tests that run the text jobs through the CLI and check their output files."""

import json
import random

import pytest

from linemill.cli import main
from linemill.session import session_settings
from linemill.sources.text import scan_text, write_text
from tests.support import (
    assert_same_rows,
    make_df,
    write_text_files,
    read_output_lines,
    read_output_shards,
)

STAFF = "ann\t22\t8000\r\nzed\t19\t10000\r\ntim\t20\t8000\r\nbea\t19\t10000\r\nmax\t29\t40000"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def run(spark, tmp_path, out):
    def run_command(command: str, files: dict[str, str], *options: str) -> int:
        return main(
            [command, write_text_files(tmp_path / "in", files), str(out), *options]
        )

    return run_command


def order(user: str, month: str, price: str, quantity: int = 1) -> str:
    return f"{user}\t{month}-01 10:00:00.000\ttitle\t{price}\t{quantity}\tproduct\r\n"


def test_word_count_writes_sorted_hash_shards(run, out):
    assert (
        run("word-count", {"a": "Dear#Bear#River\r\nCar#Car##\n", "sub/b": "Dear#Car"})
        == 0
    )
    assert read_output_shards(out) == {
        0: ["Car\t3", "Dear\t2"],
        1: ["Bear\t1"],
        2: ["River\t1"],
    }
    assert (out / "_SUCCESS").exists()


def test_shards_written_by_many_tasks_are_sorted_by_bytes(run, out, many_tasks):
    rng = random.Random(4)
    words = {"".join(rng.choices("aZ0é～\U0001f600", k=5)) for _ in range(2000)}
    assert run("word-count", {"a": "#".join(words)}) == 0
    shards = [
        [line.split("\t")[0] for line in lines]
        for lines in read_output_shards(out).values()
    ]
    assert all(shard == sorted(shard, key=str.encode) for shard in shards)
    assert sorted(word for shard in shards for word in shard) == sorted(words)
    assert len(list(out.glob("shard=*/part-*"))) >= 8


def test_word_count_overwrites_partial_output_of_interrupted_run(spark, run, out):
    write_text_files(
        out, {"shard=2/part-00000": "stale\t1\n", "_temporary/0/part-00001": "half"}
    )
    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        assert run("word-count", {"a": "Car"}) == 0
    assert read_output_shards(out) == {0: ["Car\t1"]}


def test_word_count_does_not_overwrite_its_input(spark, tmp_path):
    input_dir = write_text_files(tmp_path / "a folder" / "in", {"a": "Car"})
    assert main(["word-count", input_dir, str(tmp_path / "a folder")]) == 1
    assert (tmp_path / "a folder" / "in" / "a").read_text() == "Car"


def test_mapped_words_are_routed_to_assigned_shards(run, out):
    assert run("routed-word-count", {"a": "Dear Bear River\nCar Car \n"}) == 0
    assert read_output_shards(out) == {
        0: ["Dear\t1"],
        1: ["Bear\t1"],
        2: ["River\t1"],
        3: ["Car\t2"],
    }


def test_unmapped_words_are_routed_to_default_shard(run, out):
    assert (
        run(
            "routed-word-count",
            {"a": "b a  c"},
            "--route",
            "c=0",
            "--default-shard",
            "7",
        )
        == 0
    )
    assert read_output_shards(out) == {0: ["c\t1"], 7: ["\t1", "a\t1", "b\t1"]}


def test_cleansing_reports_its_counters(run, out, capsys):
    valid_line = ' a\t"b"\t\td\te\tf\t'
    assert (
        run(
            "clean-search-log",
            {"a": f"{valid_line}\r\n\na\tb\tc\td\te\t\n{valid_line}"},
        )
        == 0
    )
    assert read_output_lines(out) == [valid_line, valid_line]
    assert json.loads(capsys.readouterr().out) == {
        "total": 4,
        "kept": 2,
        "malformed": 2,
    }


def test_searches_are_counted_by_the_second_field(run, out):
    assert run("searches-per-user", {"a": "t\tCar\nt\tCar\tq\nt\t\tq\nt\t\n\n"}) == 0
    assert read_output_shards(out) == {1: ["\t1"], 4: ["Car\t2"]}


def test_salary_sort_deduplicates_ties_keeping_alphabetically_first_name(
    run, out, many_tasks
):
    assert (
        run(
            "salary-sort",
            {"a": STAFF, "b": "name\tage\tsalary\nlow\t30\t-2147483648\tx"},
        )
        == 0
    )
    names = [line.split("\t")[0] for line in read_output_lines(out)]
    assert names == ["max", "bea", "tim", "ann", "low"]
    assert read_output_lines(out)[-1] == "low\t30\t-2147483648"


def test_salary_sort_can_keep_ties(run, out, many_tasks):
    assert run("salary-sort", {"a": STAFF, "b": "zed\t+19\t010000"}, "--keep-ties") == 0
    names = [line.split("\t")[0] for line in read_output_lines(out)]
    assert names == ["max", "bea", "zed", "zed", "tim", "ann"]


def test_top_orders_are_sorted_lexicographically_by_user_and_month(run, out):
    december = [order("u1", "2014-12", price, 2) for price in ("19.8", "20", "19.98")]
    lines = [
        *december,
        order("u1", "2014-02", "5"),
        *[order("U2", "2014-11", "10")] * 3,
    ]
    assert run("top-orders", {"a": "".join(lines)}, "--shards", "1") == 0
    assert read_output_shards(out)[0] == [
        "U2 201411\t10.0",
        "U2 201411\t10.0",
        "u1 201412\t40.0",
        "u1 201412\t39.96",
        "u1 20142\t5.0",
    ]


def test_top_orders_are_sharded_by_user(run, out):
    lines = [
        order(user, f"2014-{m:02d}", "1")
        for user in ("Dear", "Car")
        for m in range(1, 13)
    ]
    assert run("top-orders", {"a": "".join(lines)}) == 0
    users = {
        shard: {line.split()[0] for line in rows}
        for shard, rows in read_output_shards(out).items()
    }
    assert users == {2125970 % 8: {"Dear"}, 67508 % 8: {"Car"}}


def test_byte_offsets_are_per_file_and_include_line_terminators(run, out):
    assert run("offset-sort", {"a": "é\r\n\r\nlast", "b": "four\nx\ty\n"}) == 0
    assert read_output_lines(out) == ["0\té", "0\tfour", "4\t", "5\tx\ty", "6\tlast"]


def test_offsets_continue_across_file_splits(spark, run, out, as_if_large, many_tasks):
    lines = ["x" * (i % 7) + str(i) for i in range(2000)]
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": 1000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
    }
    with session_settings(spark, small_split_settings):
        assert run("offset-sort", {"a": "\n".join(lines)}) == 0
    text = "\n" + "\n".join(lines) + "\n"
    offsets = [text.index("\n" + line + "\n") for line in lines]
    assert read_output_lines(out) == [
        f"{offset}\t{line}" for offset, line in zip(offsets, lines)
    ]


def test_compaction_preserves_line_boundaries_between_files(run, out, tmp_path):
    files = {f"small-{i}": f"first {i}\n\nunterminated {i}" for i in range(30)}
    assert run("compact-files", files, "--min-files", "2") == 0
    assert len(list(out.glob("part-*"))) == 2
    assert sorted(read_output_lines(out)) == sorted(
        "\n".join(files.values()).split("\n")
    )
    assert {
        path.name: path.read_text() for path in (tmp_path / "in").iterdir()
    } == files


def test_compaction_uses_target_file_size(run, out):
    files = {f"small-{i}": "x" * 99 + "\n" for i in range(30)}
    assert run("compact-files", files, "--file-bytes", "1000") == 0
    assert len(list(out.glob("part-*"))) == 3


@pytest.mark.parametrize("option", [("--min-files", "20"), ("--file-bytes", "5000")])
def test_compaction_can_write_more_files_than_input_splits(run, out, option):
    files = {f"small-{i}": "123456789\n" * 100 for i in range(100)}
    assert run("compact-files", files, *option) == 0
    assert [part.stat().st_size for part in out.glob("part-*")] == [
        pytest.approx(5_000, 0.1)
    ] * 20


@pytest.mark.parametrize("tasks", [1, 8])
@pytest.mark.parametrize("folders", [[], ["folder"]])
def test_text_round_trip_preserves_leading_bom_characters(spark, out, tasks, folders):
    lines = [
        ("\ufeff" * (1 + i % 2) + str(i), [None, "", "a"][i % 3]) for i in range(60)
    ]
    df = make_df(spark, lines, "line string, folder string").repartition(tasks)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        write_text(df, str(out), ["line"], folders=folders)
    assert_same_rows(scan_text(spark, str(out)), [line[:1] for line in lines])


def test_input_file_bom_is_stripped(run, out):
    assert run("offset-sort", {"a": "\ufeffa\n\ufeffb\n"}) == 0
    assert read_output_lines(out) == ["0\ta", "2\t\ufeffb"]


# The invalid lines are synthetic test data.
@pytest.mark.parametrize(
    ("command", "text", "options"),
    [
        ("routed-word-count", "Dear Deer", []),
        ("routed-word-count", "Dear  Bear", []),
        ("searches-per-user", "time\tuser\ntime\t\n", ["--strict"]),
        ("salary-sort", "ann\t22\n", ["--strict"]),
        ("salary-sort", "ann\t22\t8,000\n", ["--strict"]),
        ("top-orders", order("u", "2014-12", "abc"), ["--strict"]),
    ],
)
def test_failed_job_does_not_write_success_marker(run, out, command, text, options):
    assert run(command, {"a": text}, *options) == 1
    assert not (out / "_SUCCESS").exists()


@pytest.mark.parametrize(
    "command",
    [
        "routed-word-count",
        "clean-search-log",
        "searches-per-user",
        "salary-sort",
        "top-orders",
        "offset-sort",
        "compact-files",
    ],
)
def test_existing_output_directory_is_not_overwritten(run, out, command):
    write_text_files(out, {"part-00000": "precious\n"})
    assert run(command, {"a": "Dear"}) == 1
    assert read_output_lines(out) == ["precious"]


def test_missing_input_fails(spark, tmp_path, out):
    assert main(["word-count", str(tmp_path / "nowhere"), str(out)]) == 1


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["word-count", "only-one"],
        ["word-count", "in", "out", "--shards", "0"],
        ["routed-word-count", "in", "out", "--route", "Dear"],
        ["query", "no_such_query", "in", "out"],
    ],
)
def test_invalid_arguments_exit_with_status_2(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_named_query_runs_on_archived_directory(spark, tmp_path, out, capsys):
    input_dir = write_text_files(tmp_path / "in", {"staff.txt": STAFF})
    assert (
        main(["archive", input_dir, str(tmp_path / "data" / "salary_lines.parquet")])
        == 0
    )
    assert (
        main(["query", "salary_percentiles_by_age", str(tmp_path / "data"), str(out)])
        == 0
    )
    assert spark.read.parquet(str(out)).filter("age = 19").first().n == 2
    assert main(["list"]) == 0
    assert "salary_percentiles_by_age: The exact" in capsys.readouterr().out
