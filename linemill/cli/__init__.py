"""Command-line interface. Exits with 0 on success, 1 on job failure and 2 on invalid arguments."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from types import ModuleType

from linemill.cli import cells, models, queries, streams, text, warehouse
from linemill.cli.arguments import CommandRegistry, KeyValueAction
from linemill.session import build_session

_COMMAND_GROUPS = (text, warehouse, cells, models, streams, queries)

_log = logging.getLogger("linemill")


def main(
    argv: Sequence[str] | None = None, groups: Sequence[ModuleType] = _COMMAND_GROUPS
) -> int:
    """Run a command registered by one of the modules in ``groups`` and return its exit code."""
    args = vars(_build_parser(groups).parse_args(argv))
    command = args.pop("command")
    job = args.pop("run")
    spark_conf = args.pop("conf", None)
    if job is queries.list_queries:
        job(**args)
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        job(build_session(f"linemill {command}", spark_conf), **args)
    except Exception:
        _log.exception("%s failed", command)
        return 1
    return 0


def _build_parser(groups: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linemill", argument_default=argparse.SUPPRESS
    )
    parser.add_argument(
        "--conf",
        action=KeyValueAction,
        const=str,
        metavar="KEY=VALUE",
        help="for Spark",
    )
    commands = CommandRegistry(parser)
    for group in groups:
        group.add_commands(commands)
    return parser
