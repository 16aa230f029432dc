"""Parsing and table setup for score lines (student, course, score), partitioned by exam month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linemill.functions.formats import NULL_MARKER
from linemill.functions.numbers import to_int
from linemill.operators.records import (
    RecordLayout,
    cast_fields,
    compute_once,
    parse_delimited,
)
from linemill.sources import catalog


def _to_id(text: Column) -> Column:
    return F.when(~text.isin("", NULL_MARKER), text)


SCORE_LAYOUT = RecordLayout(
    {"student_id": _to_id, "course_id": _to_id, "score": to_int},
    allow_extra_fields=True,
)


def parse_valid_scores(lines: DataFrame) -> DataFrame:
    """Parse lines into typed rows, keeping those with both IDs and an integer score."""
    return parse_delimited(lines, SCORE_LAYOUT).select(
        *SCORE_LAYOUT.fields, "exam_month"
    )


def create_score_table(spark: SparkSession, table: str, location: str) -> None:
    """Create an external table over ``exam_month=...`` partition directories.

    The table is empty until its partitions are repaired. Rows hold raw lines because Spark's
    delimited reader would drop or alter some irregular ones.
    """
    storage = catalog.StorageSpec("text", partition_by=["exam_month"])
    catalog.create_external_table(
        spark, table, "line string, exam_month string", location, storage
    )


def register_scores(spark: SparkSession, table: str, location: str) -> DataFrame:
    """Create the score table if needed, repair its partitions and return its parsed rows."""
    create_score_table(spark, table, location)
    catalog.repair_partitions(spark, table)
    lines = spark.table(table).filter(F.btrim("line", F.lit(" \t")) != "")
    fields = F.split("line", SCORE_LAYOUT.separator, len(SCORE_LAYOUT.fields) + 1)
    raw_columns = (
        SCORE_LAYOUT.written(name).alias(name) for name in SCORE_LAYOUT.fields
    )
    raw_scores = compute_once(lines, {"fields": fields}).select(
        "exam_month", *raw_columns
    )
    return cast_fields(raw_scores, SCORE_LAYOUT.fields)
