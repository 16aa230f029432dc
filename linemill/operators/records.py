"""Cleansing and parsing delimited lines. The input is any DataFrame with a ``line`` column."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linemill.functions.text import split_fields

Parser = Callable[[Column], Column]

# Line-level error codes. A field that fails to parse uses its name as the error code.
NULL_LINE = "null_line"
SHORT_LINE = "short_line"
LONG_LINE = "long_line"


def as_text(text: Column) -> Column:
    """Return the field's text unchanged (the identity parser)."""
    return text


@dataclass(frozen=True)
class RecordLayout:
    """The positional schema of a delimited line.

    ``fields`` maps each field name, in order, to a parser that returns null for invalid input.
    """

    fields: Mapping[str, Parser]
    separator: str = "\t"
    allow_extra_fields: bool = False

    def index(self, name: str) -> int:
        """Return the field's zero-based position in the line."""
        return list(self.fields).index(name)

    def written(self, name: str) -> Column:
        """Return the field's raw text. Requires the ``fields`` column."""
        return F.get("fields", self.index(name))


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced.

    The optimizer inlines a regular column's expression into every filter that references it, which
    would split or parse each line several times. A generator acts as a barrier to this inlining.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(record))) if columns else df


def has_field_count(n_fields: int = 6, separator: str = "\t") -> Column:
    """Check whether ``line`` has exactly ``n_fields`` fields; false for a null line."""
    return F.array_size(split_fields(F.col("line"), separator)).eqNullSafe(n_fields)


def clean_records(
    lines_df: DataFrame,
    n_fields: int = 6,
    separator: str = "\t",
    counters: Observation | None = None,
) -> DataFrame:
    """Filter to lines with exactly ``n_fields`` fields, leaving them unchanged.

    ``counters`` collects the ``total``, ``kept`` and ``malformed`` counts in the same pass.
    """
    flagged_df = lines_df.withColumn("_kept", has_field_count(n_fields, separator))
    if counters is not None:
        flagged_df = flagged_df.observe(counters, *_line_counters())
    return flagged_df.filter("_kept").drop("_kept")


def malformed_count(
    lines_df: DataFrame,
    group_cols: Sequence[str] = (),
    n_fields: int = 6,
    separator: str = "\t",
) -> DataFrame:
    """Count ``total``, ``kept`` and ``malformed`` as in ``clean_records``, overall or by group."""
    flagged_df = lines_df.withColumn("_kept", has_field_count(n_fields, separator))
    return flagged_df.groupBy(*group_cols).agg(*_line_counters())


def cast_fields(df: DataFrame, parsers: Mapping[str, Parser]) -> DataFrame:
    """Replace string columns with their typed values, or null where parsing fails."""
    return df.withColumns({name: parse(F.col(name)) for name, parse in parsers.items()})


def validate_lines(lines_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add the ``fields`` array, a typed column per field, and a ``problem`` column.

    ``problem`` holds the line's first error code, or null if the line is valid.
    """
    parsers = {
        name: parse for name, parse in layout.fields.items() if parse is not as_text
    }
    split_df = compute_once(
        lines_df, {"fields": split_fields(F.col("line"), layout.separator)}
    )
    typed_df = compute_once(
        split_df, {name: parse(layout.written(name)) for name, parse in parsers.items()}
    )

    actual_count = F.array_size("fields")
    expected_count = len(layout.fields)
    error_code = F.when(F.isnull("line"), NULL_LINE).when(
        actual_count < expected_count, SHORT_LINE
    )
    if not layout.allow_extra_fields:
        error_code = error_code.when(actual_count > expected_count, LONG_LINE)
    for name in parsers:
        error_code = error_code.when(F.isnull(name), name)
    field_cols = (
        name if name in parsers else layout.written(name).alias(name)
        for name in layout.fields
    )
    return typed_df.select(*split_df.columns, *field_cols, error_code.alias("problem"))


def parse_delimited(
    lines_df: DataFrame, layout: RecordLayout, fail_on: Collection[str] = ()
) -> DataFrame:
    """Return the valid lines with their ``fields`` array and a typed column per field.

    Malformed lines are dropped, unless their error code is in ``fail_on``, which fails the job.
    """
    validated_df = validate_lines(lines_df, layout)
    is_valid = F.isnull("problem")
    if not fail_on:
        return validated_df.filter(is_valid).drop("problem")
    # Pass whole rows through a generator so a downstream filter cannot silently drop a bad line.
    error = F.raise_error(
        F.format_string("malformed record (%s): %s", "problem", "line")
    )
    row = F.when(is_valid, F.array(F.struct("*"))).when(
        F.col("problem").isin(*fail_on), error
    )
    return validated_df.select(F.inline(row)).drop("problem")


def profile_fields(lines_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Count missing, empty and unparseable values per ``field``, ignoring null lines.

    A line counts toward every affected field, not just the one with its first error.
    """

    def build_field_stats(name: str) -> Column:
        length = F.length(layout.written(name)).alias("length")
        return F.struct(
            F.lit(name).alias("field"), length, F.isnull(name).alias("no_value")
        )

    validated_df = validate_lines(lines_df.filter("line IS NOT NULL"), layout)
    field_stats_df = validated_df.select(
        F.inline(F.array(*map(build_field_stats, layout.fields)))
    )
    return field_stats_df.groupBy("field").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.isnull("length")).alias("n_missing"),
        F.count_if(F.col("length") == 0).alias("n_empty"),
        F.count_if((F.col("length") > 0) & F.col("no_value")).alias("n_unreadable"),
        F.max("length").alias("max_length"),
    )


def _line_counters() -> list[Column]:
    return [
        F.count("*").alias("total"),
        F.count_if("_kept").alias("kept"),
        F.count_if(~F.col("_kept")).alias("malformed"),
    ]
