"""Jobs that sort and summarize tab-separated staff records (name, age, salary)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.functions.numbers import to_int
from linemill.operators.distributions import exact_percentiles
from linemill.operators.ordering import Descending
from linemill.operators.ranking import secondary_sort
from linemill.operators.records import (
    SHORT_LINE,
    RecordLayout,
    as_text,
    parse_delimited,
)
from linemill.sources import filesystem
from linemill.sources.text import scan_text, write_text

STAFF_LAYOUT = RecordLayout(
    {"name": as_text, "age": to_int, "salary": to_int}, allow_extra_fields=True
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def parse_staff_lines(lines_df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse valid staff records. If ``strict``, a missing field or invalid number fails the job."""
    fatal_errors = (SHORT_LINE, "age", "salary") if strict else ()
    return parse_delimited(lines_df, STAFF_LAYOUT, fatal_errors).drop(
        "line", "fields", "file_name"
    )


def write_by_salary(
    staff_df: DataFrame, target: str, keep_ties: bool = False
) -> DataFrame:
    """Write records by salary descending, then age ascending, and return them with ``position``.

    Unless ``keep_ties`` is set, deduplicate on salary and age, keeping the first record by name.
    """
    filesystem.require_absent(staff_df.sparkSession, target)
    sort_keys = [Descending("salary"), "age"]
    ranked_df = secondary_sort(
        staff_df, sort_keys, ["name", "line_id"], collapse_ties=not keep_ties
    )
    write_text(ranked_df, target, list(STAFF_LAYOUT.fields))
    return ranked_df


def sort_staff(
    spark: SparkSession,
    source: str,
    target: str,
    keep_ties: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Sort staff files by salary descending, then age ascending, into a new directory."""
    lines_df = scan_text(spark, source, with_ids=True)
    return write_by_salary(parse_staff_lines(lines_df, strict), target, keep_ties).drop(
        "line_id"
    )


def summarize_salaries_by_age(staff_df: DataFrame) -> DataFrame:
    """Compute the headcount, mean salary and exact salary quartiles for each age."""
    summary_df = exact_percentiles(staff_df, ["age"], "salary", QUARTILES)
    return summary_df.withColumnRenamed("mean", "mean_salary")
