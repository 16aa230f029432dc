"""Parsing for JSON rating lines with the keys ``movie``, ``rate``, ``timeStamp`` and ``uid``."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.functions.numbers import to_int, to_long
from linemill.functions.times import epoch_to_timestamp
from linemill.operators.json_records import extract_json_scalars
from linemill.operators.ordering import Descending
from linemill.operators.ranking import dedup_by_key
from linemill.operators.records import compute_once

EXPECTED_KEYS = ("movie", "rate", "timeStamp", "uid")
LOWEST_RATE, HIGHEST_RATE = 1, 5

RATING_COLUMNS = ["uid", "movie", "rate", "time_stamp"]
LATEST_FIRST = [Descending("time_stamp"), Descending("line_id")]

# Entry count and line length limits for the per-worker decode cache. They do not affect results.
_MAX_RECENT_LINES, _MAX_RECENT_CHARS = 32_768, 512


def validate_ratings(lines: DataFrame) -> DataFrame:
    """Add typed rating columns (null if unparseable) and an ``is_valid`` flag to each line.

    Numbers may be quoted or unquoted. A valid rating has all four fields and an in-range ``rate``.
    """
    column_to_key = {
        "_movie": "movie",
        "_rate": "rate",
        "_stamp": "timeStamp",
        "_uid": "uid",
    }
    parsed = compute_once(
        extract_json_scalars(lines, column_to_key, EXPECTED_KEYS),
        {
            "movie": to_int(F.col("_movie")),
            "rate": to_int(F.col("_rate")),
            "time_stamp": to_long(F.col("_stamp")),
            "uid": F.col("_uid"),
        },
    )
    rate_in_range = F.col("rate").between(LOWEST_RATE, HIGHEST_RATE).eqNullSafe(True)
    is_valid = (
        rate_in_range
        & F.isnotnull("movie")
        & F.isnotnull("time_stamp")
        & F.isnotnull("uid")
    )
    return parsed.drop(*column_to_key).withColumn("is_valid", is_valid)


def parse_rating_lines(lines: DataFrame, timestamp_unit: str = "ms") -> DataFrame:
    """Parse each non-null line, deriving ``rated_at`` from epoch time in ``"ms"`` or ``"s"``."""
    parsed = validate_ratings(lines.filter("line IS NOT NULL")).drop("line", "is_valid")
    return parsed.withColumn(
        "rated_at", epoch_to_timestamp(F.col("time_stamp"), timestamp_unit)
    )


def get_valid_ratings(lines: DataFrame) -> DataFrame:
    """Return all valid ratings, including duplicates and later updates."""
    return validate_ratings(lines).filter("is_valid").drop("line", "is_valid")


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate ratings, keeping the latest for each user and movie."""
    return dedup_by_key(
        ratings.select(*RATING_COLUMNS, "line_id"), ["uid", "movie"], LATEST_FIRST
    )


class JsonField:
    """Scalar UDF that returns a top-level JSON string or integer field as a string, else None."""

    # Class-level cache: each call in a SQL statement gets its own copy of the UDF, and the copies
    # process the same batch one after another.
    _recent: ClassVar[dict[str, dict]] = {}

    @cached_property
    def _decoder(self) -> json.JSONDecoder:
        # Keep integers as strings. int() raises on non-standard constants such as NaN.
        return json.JSONDecoder(parse_int=str, parse_constant=int)

    def __call__(self, line: str | None, key: str) -> str | None:
        value = (self._recent.get(line) or self._decode(line)).get(key)
        return _sanitize_surrogates(value) if isinstance(value, str) else None

    def _decode(self, line: str | None) -> dict:
        try:
            fields = self._decoder.decode(line)
        except (TypeError, ValueError, RecursionError):
            return {}
        if not isinstance(fields, dict):
            return {}
        if len(self._recent) >= _MAX_RECENT_LINES:
            self._recent.clear()
        if len(line) <= _MAX_RECENT_CHARS:
            self._recent[line] = fields
        return fields


def rating_tags(line: str | None) -> Iterator[tuple[int, str]]:
    """Yield the 1-based position and value of each string in a line's ``tags`` array (SQL UDTF)."""
    # Skip parsing for most lines: the key must either appear literally or contain an escape.
    if line is None or ("tags" not in line and "\\" not in line):
        return
    try:
        tags = json.loads(line, parse_int=float, parse_constant=int)["tags"]
    except (KeyError, TypeError, ValueError, RecursionError):
        return
    for position, tag in enumerate(tags if isinstance(tags, list) else (), start=1):
        if isinstance(tag, str):
            yield position, _sanitize_surrogates(tag)


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text if text.isascii() else text.encode(errors="replace").decode()
