"""Commands that list and run the named queries."""

from __future__ import annotations

import inspect

from pyspark.sql import SparkSession

from linemill.cli.arguments import (
    NEW_FOLDER_HELP,
    CommandRegistry,
    get_docstring_summary,
)
from linemill.named_queries import named_queries
from linemill.sources import filesystem
from linemill.sources.columnar import write_columnar


def add_commands(commands: CommandRegistry) -> None:
    """Register the ``list`` and ``query`` commands."""
    name_kwargs = {"choices": named_queries(), "metavar": "NAME"}

    command = commands.add("list", list_queries)
    command.add_argument(
        "name", nargs="?", default=None, **name_kwargs, help="describe just this query"
    )

    command = commands.add("query", _run_query)
    command.add_argument(
        "name", **name_kwargs, help="a name that the list command prints"
    )
    command.add_argument("data_dir", help="the folder of the input tables")
    command.add_argument("target", help=NEW_FOLDER_HELP)


def list_queries(name: str | None = None) -> None:
    """List the named queries, or print the full description of one query."""
    if name is not None:
        print(inspect.getdoc(named_queries()[name].run))
        return
    for query_name, query in named_queries().items():
        print(f"{query_name}: {get_docstring_summary(query.run)}")


def _run_query(spark: SparkSession, name: str, data_dir: str, target: str) -> None:
    """Run a named query on a folder of input tables and write the result as Parquet."""
    filesystem.require_absent(spark, target)
    write_columnar(named_queries()[name].run(spark, data_dir), target)
