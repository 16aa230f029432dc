"""Functions for formatting values as unquoted delimited records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null representation in delimited warehouse files.
NULL_MARKER = "\\N"


def format_record(fields: Sequence[Column | str], separator: str = "\t") -> Column:
    """Concatenate fields without quoting or trimming. Nulls are written as ``NULL_MARKER``."""
    columns = (F.col(field) if isinstance(field, str) else field for field in fields)
    return F.concat_ws(
        separator,
        *(F.coalesce(column.cast("string"), F.lit(NULL_MARKER)) for column in columns),
    )


def escape_field(text: Column, separator: str) -> Column:
    """Replace characters that would break a delimited record with octal escape sequences.

    Unlike quoting, this keeps every record on one line, so the file remains splittable.
    """
    for character, escape in _get_escape_sequences(separator):
        text = F.replace(text, F.lit(character), F.lit(escape))
    return text


def unescape_field(text: Column, separator: str) -> Column:
    """Decode the escape sequences written by ``escape_field``."""
    for character, escape in reversed(_get_escape_sequences(separator)):
        text = F.replace(text, F.lit(escape), F.lit(character))
    return text


def _get_escape_sequences(separator: str) -> list[tuple[str, str]]:
    if len(separator) != 1 or not separator.isascii() or separator in '\\"01234567':
        raise ValueError(f"fields cannot be escaped for the separator {separator!r}")
    return [
        (character, f"\\{ord(character):03o}") for character in f'\\"\n\r{separator}'
    ]
