"""Helpers for registering CLI commands and parsing their arguments."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

TEXT_FOLDER_HELP = "a folder of text files"
LINE_TABLE_HELP = "a line table, as the archive command writes it"
NEW_FOLDER_HELP = "the output folder, which must not exist"
OVERWRITE_FOLDER_HELP = "the output folder, which is replaced if it exists"
CATALOG_TABLE_HELP = "a catalog table, written [DATABASE.]TABLE"


class CommandRegistry:
    """Registry of subcommands, each of which calls a job with a SparkSession and keyword arguments.

    Omitted options are not passed to the job, so defaults are defined only in the job itself.
    """

    def __init__(self, parser: argparse.ArgumentParser):
        self._parsers = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )

    def add(
        self, name: str, job: Callable, /, **positionals: str
    ) -> argparse.ArgumentParser:
        """Register a command, using the job's docstring as its description.

        ``positionals`` maps each positional argument name to its help text.
        """
        command = self._parsers.add_parser(
            name,
            help=get_docstring_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        command.set_defaults(run=job)
        for arg_name, help_text in positionals.items():
            command.add_argument(arg_name, help=help_text)
        return command


class KeyValueAction(argparse.Action):
    """Parse NAME=VALUE arguments into a dict, converting each value with ``const``."""

    def __call__(self, parser, namespace, values, option_string=None):
        pairs = dict(getattr(namespace, self.dest, {}))
        for pair in values if isinstance(values, list) else [values]:
            try:
                name, value = pair.split("=", 1)
                pairs[name] = self.const(value)
            except ValueError:
                raise argparse.ArgumentError(
                    self, f"{pair!r} is not {self.metavar}"
                ) from None
        setattr(namespace, self.dest, pairs)


def positive(text: str) -> int:
    """Parse a command-line argument as a positive integer."""
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]
