"""Extract values from JSON lines. The input is any DataFrame with a ``line`` column."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemill.operators.records import compute_once

# Spark's JSON functions also accept single quotes, and control characters inside strings.
_STANDARD_QUOTING_PATTERN = r"""\A(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\.)*+")*+\z"""

# Capture everything up to the next string or numeric field value, then the string body or number.
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NEXT_SCALAR_PATTERN = rf'\G((?:"{_STRING_BODY_PATTERN}"|[^":]++|:(?!\s*+["0-9-]))*+):\s*+(?:"({_STRING_BODY_PATTERN})"|([0-9eE.+-]++))'


def json_extract(
    lines: DataFrame, paths: Mapping[str, str], fast_path_keys: Sequence[str] = ()
) -> DataFrame:
    """Add a string column for each JSON path, such as ``$.uid``, ``$.client.os`` or ``$.tags[0]``.

    Keys are case-sensitive. Strings are returned unquoted and other values as JSON. The result is
    null for a missing path, a JSON null, or a line that is not exactly one complete JSON object.

    ``fast_path_keys`` only affects performance. A line with exactly these keys in this order,
    quoted alphanumeric values and no whitespace is split on quotes, which is far cheaper than
    parsing it.
    """
    line = F.col("line")
    root_keys = {name: _get_root_key(path) for name, path in paths.items()}
    parsed, fields = _parse_top_level_fields(
        lines, line, root_keys.values(), fast_path_keys
    )

    def extract_value(path: str, key: str) -> Column:
        if path != f"$.{key}":
            return F.when(F.isnotnull(fields[key]), _extract_nested_value(line, path))
        return F.coalesce(_get_fast_path_value(key, fast_path_keys), fields[key])

    values = (
        extract_value(paths[name], key).alias(name) for name, key in root_keys.items()
    )
    return parsed.select(*lines.columns, *values)


def extract_json_scalars(
    lines: DataFrame, keys: Mapping[str, str], fast_path_keys: Sequence[str] = ()
) -> DataFrame:
    """Add a string column for each top-level key, unescaping strings and keeping numbers verbatim.

    Other value types return null. Otherwise behaves like ``json_extract``.
    """
    # The parser would rewrite 1.50 as 1.5 and cannot distinguish true from "true". Quote numbers
    # first, and prefix both numbers and strings with "=", which no other JSON value starts with.
    tagged = F.regexp_replace("line", _NEXT_SCALAR_PATTERN, '$1:"=$2$3"')
    parsed, fields = _parse_top_level_fields(
        lines, tagged, keys.values(), fast_path_keys
    )

    def extract_scalar(key: str) -> Column:
        untagged = F.when(fields[key].startswith("="), F.substr(fields[key], F.lit(2)))
        return F.coalesce(_get_fast_path_value(key, fast_path_keys), untagged)

    return parsed.select(
        *lines.columns, *(extract_scalar(key).alias(name) for name, key in keys.items())
    )


def json_keys(lines: DataFrame) -> DataFrame:
    """Explode each line that is a JSON object into one row per distinct top-level ``key``."""
    document = F.when(is_json_object(F.col("line")), F.col("line"))
    return lines.withColumn(
        "key", F.explode(F.array_distinct(F.json_object_keys(document)))
    )


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one complete JSON object."""
    # The parser ignores trailing content after the first value. Wrapping the text in an array
    # forces it to keep parsing.
    is_single_value = F.json_array_length(
        F.concat(F.lit("["), text, F.lit(",0]"))
    ).eqNullSafe(2)
    return (
        text.rlike(r"(?s)\A\s*\{.*\}\s*\z")
        & text.rlike(_STANDARD_QUOTING_PATTERN)
        & is_single_value
    )


def _parse_top_level_fields(
    lines: DataFrame,
    document: Column,
    keys: Iterable[str],
    fast_path_keys: Sequence[str],
) -> tuple[DataFrame, dict[str, Column]]:
    """Split fast-path lines into ``_pieces``, and parse ``keys`` from ``document`` for the rest."""
    line = F.col("line")
    aliases = {key: f"_slot_{i}" for i, key in enumerate(dict.fromkeys(keys))}
    fast_path_pattern = ",".join(rf'"{re.escape(key)}":"\w*"' for key in fast_path_keys)
    tokens = F.when(line.rlike(rf"\A\{{{fast_path_pattern}\}}\z"), F.split(line, '"'))
    fallback_document = F.when(F.isnull("_pieces") & is_json_object(line), document)
    top_level = F.json_tuple(fallback_document, *aliases).alias(*aliases.values())
    parsed = compute_once(lines, {"_pieces": tokens}).select("*", top_level)
    return parsed, {key: F.col(alias) for key, alias in aliases.items()}


def _get_fast_path_value(key: str, fast_path_keys: Sequence[str]) -> Column:
    if key not in fast_path_keys:
        return F.lit(None)
    # Each field produces four tokens: a brace or comma, the key, a colon and the value.
    return F.get("_pieces", 4 * list(fast_path_keys).index(key) + 3)


def _get_root_key(path: str) -> str:
    match = re.match(r"\$\.([^.\[]+)", path)
    if match is None:
        raise ValueError(f"a path must begin with '$.' and a key: {path!r}")
    return match[1]


def _extract_nested_value(document: Column, path: str) -> Column:
    # get_json_object returns the string "null" for a null array element and concatenates the values
    # of duplicate keys. A variant does neither, but cannot be parsed from JSON with duplicate keys.
    variant = F.try_parse_json(document)
    variant_value = F.try_variant_get(variant, path, "string")
    return F.coalesce(
        variant_value, F.when(F.isnull(variant), F.get_json_object(document, path))
    )
