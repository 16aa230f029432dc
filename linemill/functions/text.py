"""Functions for splitting, decoding and normalising text."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from linemill.functions.arrays import let


def split_fields(line: Column, separator: str = "\t") -> Column:
    """Split a line on a literal ``separator`` and drop trailing empty fields.

    Leading and interior empty fields are preserved. An empty line yields one empty field, a line
    of only separators yields an empty array, and a null line yields null. Quotes are treated as
    ordinary characters and fields are not trimmed.
    """
    if not separator:
        raise ValueError("the separator must not be empty")
    if len(separator) > 1:
        # Lines never contain a newline, so it is a safe substitute for a multi-character separator.
        line = F.replace(line, F.lit(separator), F.lit("\n"))
        separator = "\n"
    pattern = separator if separator.isalnum() else "\\" + separator
    stripped = F.rtrim(line, F.lit(separator))
    return (
        F.when(~line.endswith(separator), F.split(line, pattern))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern))
    )


def decode_utf8(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # F.translate is slow, so skip it in the common case of text with no uppercase letters.
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike("[A-Z]"), lowered).otherwise(text)


def url_host(url: Column) -> Column:
    """Extract the lowercased host from a URL, which may lack a scheme or be otherwise malformed."""
    return ascii_lower(F.regexp_extract(url, r"(?s)\A(?:.*?://)?([^/?#:]*)", 1))


def before_last(text: Column, separator: str) -> Column:
    """Return the substring before the last ``separator``, including any earlier separators."""
    return F.left(
        text, F.length(text) - F.length(after_last(text, separator)) - len(separator)
    )


def after_last(text: Column, separator: str) -> Column:
    """Return the substring after the last ``separator``."""
    return F.substring_index(text, separator, -1)


def lookup_int(key: Column, mapping: Mapping[str, int]) -> Column:
    """Look up the integer for ``key`` in a small dictionary, or return null if it is missing."""
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(lookup_map.cast("map<string, int>"), key)


def count_occurrences(words: Column) -> Column:
    """Return a word-to-count map for an array, computed by sorting and run-length encoding."""

    def count_runs(sorted_words: Column) -> Column:
        def get_run_end(word: Column, i: Column) -> Column:
            return F.when(~word.eqNullSafe(F.get(sorted_words, i + 1)), i + 1)

        run_ends = F.array_compact(F.transform(sorted_words, get_run_end))
        return let(run_ends, lambda ends: build_count_map(sorted_words, ends))

    def build_count_map(sorted_words: Column, ends: Column) -> Column:
        counts = F.transform(
            ends, lambda end, i: end - F.zeroifnull(F.get(ends, i - 1))
        )
        return F.map_from_arrays(
            F.transform(ends, lambda end: sorted_words[end - 1]), counts
        )

    return let(F.sort_array(words), count_runs)
