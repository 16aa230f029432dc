"""Commands that process a folder of text files and write to an output folder."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from linemill.cli.arguments import (
    LINE_TABLE_HELP,
    NEW_FOLDER_HELP,
    OVERWRITE_FOLDER_HELP,
    TEXT_FOLDER_HELP,
    CommandRegistry,
    KeyValueAction,
    positive,
)
from linemill.plans.files.jobs import (
    archive_folder,
    pack_lines,
    sort_by_offset,
    unpack_lines,
)
from linemill.plans.orders.rankings import write_top_orders
from linemill.plans.searches.jobs import clean_log, count_searches
from linemill.plans.staff.jobs import sort_staff
from linemill.plans.words.jobs import count_words, index_words, route_words
from linemill.sources.sequence_files import CODECS, RECORD_TYPES
from linemill.sources.text import compact_files

_TO_NEW_FOLDER = {"source": TEXT_FOLDER_HELP, "target": NEW_FOLDER_HELP}


def add_commands(commands: CommandRegistry) -> None:
    """Register the commands that count, clean, sort, compact and convert text."""
    _add_record_commands(commands)
    _add_file_commands(commands)


def _add_record_commands(commands: CommandRegistry) -> None:
    command = commands.add(
        "word-count", count_words, source=TEXT_FOLDER_HELP, target=OVERWRITE_FOLDER_HELP
    )
    command.add_argument("--separator", help="between words")
    command.add_argument("--shards", type=positive)

    command = commands.add("routed-word-count", route_words, **_TO_NEW_FOLDER)
    command.add_argument(
        "--route", dest="routes", action=KeyValueAction, const=int, metavar="WORD=SHARD"
    )
    command.add_argument(
        "--default-shard", type=int, help="for the words that have no route"
    )

    commands.add(
        "index-words", index_words, source=LINE_TABLE_HELP, target=NEW_FOLDER_HELP
    )

    commands.add("clean-search-log", _clean_log, **_TO_NEW_FOLDER)

    command = commands.add("searches-per-user", count_searches, **_TO_NEW_FOLDER)
    command.add_argument("--shards", type=positive)
    command.add_argument(
        "--strict", action="store_true", help="fail on a line without a user"
    )

    command = commands.add("salary-sort", sort_staff, **_TO_NEW_FOLDER)
    command.add_argument(
        "--keep-ties", action="store_true", help="keep all of equal pay and age"
    )
    command.add_argument(
        "--strict", action="store_true", help="fail on a short line or bad number"
    )

    command = commands.add("top-orders", write_top_orders, **_TO_NEW_FOLDER)
    command.add_argument(
        "-n", type=positive, help="orders to keep for each user and month"
    )
    command.add_argument("--shards", type=positive)
    command.add_argument(
        "--strict", action="store_true", help="fail on a bad price or quantity"
    )


def _add_file_commands(commands: CommandRegistry) -> None:
    commands.add("offset-sort", sort_by_offset, **_TO_NEW_FOLDER)

    command = commands.add("compact-files", compact_files, **_TO_NEW_FOLDER)
    command.add_argument("--min-files", type=positive)
    command.add_argument("--file-bytes", type=positive)

    command = commands.add("archive", archive_folder, **_TO_NEW_FOLDER)
    command.add_argument(
        "--first-id", type=int, help="to continue the ids of an earlier archive"
    )

    command = commands.add(
        "pack-lines", pack_lines, source=LINE_TABLE_HELP, target=NEW_FOLDER_HELP
    )
    command.add_argument("--codec", choices=CODECS)

    command = commands.add(
        "unpack-lines", unpack_lines, source="SequenceFiles", target=NEW_FOLDER_HELP
    )
    command.add_argument(
        "--types", nargs=2, choices=RECORD_TYPES, metavar=("KEY", "VALUE")
    )


def _clean_log(spark: SparkSession, source: str, target: str) -> None:
    """Copy the search log lines that have all six fields and print the counters as JSON."""
    print(json.dumps(clean_log(spark, source, target)))
