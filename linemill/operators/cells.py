"""Operators for versioned wide-column data, stored as one row per write.

A *cell* is identified by ``row_key``, ``family`` and ``qualifier``, and a *column* is named
``family:qualifier``. Each distinct ``ts`` of a cell is a *version*, whose ``value`` comes from the
write with the highest ``seq``. ``families`` maps each declared column family to the maximum number
of versions retained per cell.

Writes may be heavily skewed towards one row key, so no operator here collects the full history of
a row or cell in a single task.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linemill.functions.formats import format_record
from linemill.functions.text import decode_utf8, lookup_int, split_fields
from linemill.operators import windows
from linemill.operators.ordering import Descending
from linemill.operators.ranking import dedup_by_key, top_n_per_group
from linemill.operators.records import Parser, cast_fields, compute_once
from linemill.operators.skew import SaltedRows, bitmap_prefilter
from linemill.operators.windows import Scan, apply_window_measures

CELL_KEY = ["row_key", "family", "qualifier"]
VERSION_KEY = [*CELL_KEY, "ts"]
WRITE_COLUMNS = [*VERSION_KEY, "seq", "value"]

MAX_FAMILIES = 1_000
_HOT_CELL_VERSION_THRESHOLD = 1_000

Families = Mapping[str, int]


def collect_families(families_df: DataFrame) -> dict[str, int]:
    """Collect ``max_versions`` per ``family`` to the driver. This metadata table must be small."""
    rows = families_df.select("family", "max_versions").take(MAX_FAMILIES + 1)
    if len(rows) > MAX_FAMILIES:
        raise ValueError(f"a table can have at most {MAX_FAMILIES} families")
    return dict(rows)


def in_columns(columns: Iterable[str]) -> Column:
    """Build a predicate matching writes to any of ``columns``. Supports predicate pushdown."""
    parsed_columns = (_parse_column_name(column) for column in columns)
    predicates = (
        (F.col("family") == f) & (F.col("qualifier") == q) for f, q in parsed_columns
    )
    return reduce(operator.or_, predicates, F.lit(False))


def validate_puts(puts: DataFrame, families: Families) -> tuple[DataFrame, DataFrame]:
    """Split puts into valid and rejected DataFrames. Rejected rows include a ``reason``."""
    reason = (
        F.when(reduce(operator.or_, map(F.isnull, WRITE_COLUMNS)), "null_field")
        .when(F.col("row_key") == "", "empty_row_key")
        .when(~F.col("family").isin(*families), "undeclared_family")
    )
    checked = puts.select(*WRITE_COLUMNS, reason.alias("reason"))
    return checked.filter(F.isnull("reason")).drop("reason"), checked.filter(
        F.isnotnull("reason")
    )


def deduplicate_versions(
    writes: DataFrame, precedence: Sequence[str] = ("seq",)
) -> DataFrame:
    """Keep one write per version, choosing the highest by the ``precedence`` columns."""
    return dedup_by_key(
        writes, VERSION_KEY, [Descending(column) for column in precedence]
    )


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write for each cell."""
    return dedup_by_key(
        writes.select(*WRITE_COLUMNS), CELL_KEY, [Descending("ts"), Descending("seq")]
    )


def cells_put(stored: DataFrame, valid_puts: DataFrame) -> DataFrame:
    """Upsert ``valid_puts`` and return all versions. Puts take precedence regardless of ``seq``."""
    existing = stored.select(*WRITE_COLUMNS, F.lit(0).alias("_generation"))
    updates = valid_puts.select(*WRITE_COLUMNS, F.lit(1).alias("_generation"))
    return deduplicate_versions(existing.union(updates), ["_generation", "seq"]).drop(
        "_generation"
    )


def get_retained_versions(
    writes: DataFrame, families: Families, precedence: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the versions within each family's retention limit, ranked newest first in ``version``.

    Versions are deduplicated first, in a shuffle that ``ts`` keeps evenly distributed. The ranking
    can then prune each cell within each task. Single-version families skip deduplication, since a
    duplicate cannot displace an older version there.
    """
    is_single_version = F.col("family").isin(
        [name for name, limit in families.items() if limit == 1]
    )
    is_multi_version = F.col("family").isin(
        [name for name, limit in families.items() if limit > 1]
    )
    versions = deduplicate_versions(writes.filter(is_multi_version), precedence)
    return get_latest_versions(
        versions.union(writes.filter(is_single_version)), families, precedence
    )


def get_latest_versions(
    versions: DataFrame, families: Families, precedence: Sequence[str] = ()
) -> DataFrame:
    """Like ``get_retained_versions``, for writes already deduplicated by version."""
    max_versions = max(families.values(), default=1)
    newest_first = [Descending(column) for column in ("ts", *precedence)]
    ranked = top_n_per_group(versions, CELL_KEY, newest_first, max_versions, "version")
    return ranked.filter(F.col("version") <= lookup_int(F.col("family"), families))


def merge_retained_versions(
    writes: DataFrame, families: Families, precedence: Sequence[str]
) -> DataFrame:
    """Like ``get_retained_versions``, for the union of a few already compacted tables.

    Unless a family's retention limit is very high, no cell can be hot and one shuffle is enough.
    """
    if any(limit > _HOT_CELL_VERSION_THRESHOLD for limit in families.values()):
        return get_retained_versions(writes, families, precedence)
    newest_first = Window.partitionBy(*CELL_KEY).orderBy(
        *map(F.desc, ["ts", *precedence])
    )
    is_first = ~F.col("ts").eqNullSafe(F.lag("ts").over(newest_first))
    versions = (
        writes.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")
    )
    ranked = versions.withColumn("version", F.row_number().over(newest_first))
    return ranked.filter(F.col("version") <= lookup_int(F.col("family"), families))


def apply_retention(writes: DataFrame, families: Families) -> DataFrame:
    """Compact a table to its retained versions. Undeclared families are dropped."""
    return get_retained_versions(writes, families).select(*WRITE_COLUMNS)


def cells_get(writes: DataFrame, requests: DataFrame, families: Families) -> DataFrame:
    """Return the latest retained versions of the cells matching each get request.

    A request has a ``get_id``, a ``row_key``, a ``family`` and a ``qualifier`` (a null family or
    qualifier matches any), and the number of ``versions`` to return (null defaults to one).
    """
    # Including the selector in the join key stops a single-column request from joining to every
    # cell of a wide row.
    exact_selector = F.concat(F.lit("="), "qualifier")
    wildcard_selector = F.lit("*")
    valid_requests = requests.select(
        "get_id",
        "row_key",
        F.col("family").alias("_family"),
        F.coalesce(exact_selector, wildcard_selector).alias("_selector"),
        F.coalesce("versions", F.lit(1)).alias("_versions"),
    ).filter(F.isnotnull("row_key") & (F.col("_versions") >= 1))

    retained = get_retained_versions(
        bitmap_prefilter(writes, valid_requests, "row_key"), families
    ).drop("seq")
    candidates = retained.withColumn(
        "_selector", F.explode(F.array(exact_selector, wildcard_selector))
    )
    matched = SaltedRows(valid_requests, ["row_key", "_selector"]).join(candidates)
    in_family = F.isnull("_family") | (F.col("_family") == F.col("family"))
    results = matched.filter(in_family & (F.col("version") <= F.col("_versions")))
    return results.select("get_id", *CELL_KEY, "version", "ts", "value")


def get_cells_as_of(writes: DataFrame, as_of_ts: int) -> DataFrame:
    """Return each cell's latest write with ``ts <= as_of_ts``, including late-arriving writes."""
    return get_latest_writes(writes.filter(F.col("ts") <= as_of_ts))


def select_current_cells(writes: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return the latest write for each cell in ``columns``, as a default scan would."""
    return get_latest_writes(writes.filter(in_columns(columns)))


def decode_cells(writes: DataFrame) -> DataFrame:
    """Replace ``value`` with its decoded ``text``. ``is_exact`` is false for invalid UTF-8."""
    is_exact = F.is_valid_utf8(F.col("value").cast("string"))
    decoded = writes.withColumns(
        {"text": decode_utf8(F.col("value")), "is_exact": is_exact}
    )
    return decoded.drop("value")


def column_usage(writes: DataFrame, families: Families) -> DataFrame:
    """Return each column's write count and value bytes, before and after compaction."""

    def aggregate_usage(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("family", "qualifier").agg(
            F.count("*").alias(f"{prefix}_writes"),
            F.sum("size").alias(f"{prefix}_bytes"),
        )

    sizes = writes.select(*VERSION_KEY, "seq", F.octet_length("value").alias("size"))
    retained_usage = aggregate_usage(get_retained_versions(sizes, families), "kept")
    return (
        aggregate_usage(sizes, "stored")
        .join(retained_usage, ["family", "qualifier"], "left")
        .fillna(0)
    )


def pivot_latest_cells(writes: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot to one row per ``row_key``, with each column's latest value as text under its alias."""

    def get_latest_text(column: str) -> Column:
        return decode_utf8(
            F.max_by("value", F.when(in_columns([column]), F.struct("ts", "seq")))
        )

    # Unselected columns only contribute their row key, so keep their values out of the sort.
    pruned = writes.withColumn(
        "value", F.when(in_columns(columns.values()), F.col("value"))
    )
    return pruned.groupBy("row_key").agg(
        *(get_latest_text(c).alias(name) for name, c in columns.items())
    )


def export_cells(
    writes: DataFrame,
    columns: Mapping[str, str],
    on_missing: Literal["drop", "fail", "null"] = "drop",
) -> DataFrame:
    """Return ``pivot_latest_cells`` with each row also formatted as a tab-separated ``line``.

    ``on_missing`` controls how rows missing any of the columns are handled.
    """
    if on_missing == "drop":
        pivoted = pivot_latest_cells(
            writes.filter(in_columns(columns.values())), columns
        ).dropna()
    elif on_missing == "fail":
        is_complete = reduce(operator.and_, map(F.isnotnull, columns))
        error = F.raise_error(
            F.format_string("row %s lacks an exported column", "row_key")
        )
        pivoted = pivot_latest_cells(writes, columns).filter(
            F.when(is_complete, True).otherwise(error)
        )
    elif on_missing == "null":
        pivoted = pivot_latest_cells(writes, columns)
    else:
        raise ValueError(
            f"on_missing must be 'drop', 'fail' or 'null', not {on_missing!r}"
        )
    return pivoted.withColumn("line", format_record(["row_key", *columns]))


def register_cells_view(
    writes: DataFrame,
    view_name: str,
    columns: Mapping[str, str],
    parsers: Mapping[str, Parser] | None = None,
) -> None:
    """Register ``pivot_latest_cells`` as a temporary view, casting columns that have a parser."""
    cast_fields(
        pivot_latest_cells(writes, columns), parsers or {}
    ).createOrReplaceTempView(view_name)


def rows_to_cells(
    df: DataFrame,
    row_key: Column,
    ts: Column,
    seq: Column,
    columns: Mapping[str, Column],
) -> DataFrame:
    """Unpivot flat rows into cell versions, one per non-null column value.

    Rows with the same key and ``ts`` are merged before unpivoting, so each key is shuffled once
    rather than once per column.
    """
    aliases = {column: f"value_{i}" for i, column in enumerate(columns)}

    def aggregate_cell(column: str) -> Column:
        family, qualifier = _parse_column_name(column)
        write_seq = F.when(F.isnotnull(aliases[column]), F.col("seq"))
        return F.struct(
            F.lit(family).alias("family"),
            F.lit(qualifier).alias("qualifier"),
            F.max(write_seq).alias("seq"),
            F.max_by(aliases[column], write_seq).alias("value"),
        )

    values = (
        columns[c].cast("string").cast("binary").alias(name)
        for c, name in aliases.items()
    )
    flat = df.select(
        row_key.alias("row_key"), ts.alias("ts"), seq.alias("seq"), *values
    )
    merged = flat.groupBy("row_key", "ts").agg(
        F.array(*map(aggregate_cell, columns)).alias("cells")
    )
    writes = merged.select("row_key", "ts", F.inline("cells"))
    return writes.filter(F.isnotnull("value")).select(*WRITE_COLUMNS)


def lines_to_cells(
    lines: DataFrame, columns: Sequence[str], ts: int, separator: str = "\t"
) -> DataFrame:
    """Apply ``rows_to_cells`` to delimited lines: a row key followed by a value for each column.

    Empty or missing fields produce no cell. For duplicate row keys, the highest ``line_id`` wins.
    """
    parsed = compute_once(lines, {"fields": split_fields(F.col("line"), separator)})
    values = {
        c: F.nullif(F.get("fields", i), F.lit(""))
        for i, c in enumerate(columns, start=1)
    }
    return rows_to_cells(
        parsed, F.get("fields", 0), F.lit(ts).cast("long"), F.col("line_id"), values
    )


def diff_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the cells whose latest value differs between two tables.

    The output has ``old_ts``, ``old_value``, ``new_ts`` and ``new_value``, with nulls on the side
    where the cell is missing.
    """

    def aggregate_latest(side: str) -> list[Column]:
        recency = F.when(F.col("side") == side, F.struct("ts", "seq"))
        return [
            F.max_by(name, recency).alias(f"{side}_{name}") for name in ("ts", "value")
        ]

    combined = old.select(*WRITE_COLUMNS, F.lit("old").alias("side")).union(
        new.select(*WRITE_COLUMNS, F.lit("new"))
    )
    compared = combined.groupBy(*CELL_KEY).agg(
        *aggregate_latest("old"), *aggregate_latest("new")
    )
    return compared.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def preview_puts(stored: DataFrame, valid_puts: DataFrame) -> DataFrame:
    """Dry-run ``valid_puts`` and return the changes they would make, in ``diff_cells`` format."""
    takes_effect = F.isnull("old_ts") | (F.col("new_ts") >= F.col("old_ts"))
    return diff_cells(stored, valid_puts).filter(takes_effect)


def build_change_feed(writes: DataFrame) -> DataFrame:
    """Return each cell's first version and every later value change, with the previous value."""
    versions = deduplicate_versions(writes).select(
        *VERSION_KEY, F.col("value").alias("new_value")
    )
    with_previous = apply_window_measures(
        versions, CELL_KEY, Scan(["ts"], old_value=windows.previous("new_value"))
    )
    is_changed = ~F.col("old_value").eqNullSafe(F.col("new_value"))
    return with_previous.filter(is_changed).select(
        *VERSION_KEY, "old_value", "new_value"
    )


def _parse_column_name(column: str) -> tuple[str, str]:
    family, colon, qualifier = column.partition(":")
    if not colon:
        raise ValueError(f"a column is written family:qualifier, not {column!r}")
    return family, qualifier
