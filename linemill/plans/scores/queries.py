"""Queries over the raw line table ``score_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.operators import aggregates
from linemill.plans.scores import reports
from linemill.plans.scores.records import parse_valid_scores, register_scores
from linemill.scratch import create_scratch_dir
from linemill.sources.archive import restore_lines
from linemill.sources.catalog import create_scratch_database
from linemill.sources.tables import read_table


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_scores(read_table(spark, data_dir, "score_lines"))


def score_partition_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the score files to monthly partitions and read them through an external table.

    Returns ``exam_month``, ``student_id``, ``course_id`` and ``score`` for each non-blank line,
    with nulls for missing or unparseable values. The other queries exclude lines with such
    nulls.
    """
    lines = read_table(spark, data_dir, "score_lines")
    location = restore_lines(
        lines, f"{create_scratch_dir(spark, 'scores')}/files", ["exam_month"]
    )
    return register_scores(
        spark, f"{create_scratch_database(spark, 'school')}.scores", location
    )


def best_score_per_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each student's best exam attempt in each course.

    Each ``student_id`` and ``course_id`` has its highest ``score`` and the earliest ``exam_month``
    in which it was achieved.
    """
    return reports.get_best_attempts(_read_scores(spark, data_dir))


def group_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each student's scores into an array sorted in ascending order.

    Returns ``scores`` and their count ``n`` for each ``student_id``, across all courses and
    attempts, including duplicates.
    """
    return aggregates.group_values(
        _read_scores(spark, data_dir), ["student_id"], "score", "scores"
    )


def course_score_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank students within each course by best score.

    Tied scores share a ``score_rank``. ``share_at_or_below`` is the cumulative distribution of best
    scores within the course, and ``course_mean`` is their mean.
    """
    return reports.compute_course_ranks(_read_scores(spark, data_dir))


def student_report_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each student's core course scores into columns and count the missing ones.

    ``score_01`` to ``score_03`` are best scores, of which ``n_missing`` are null. ``n_courses`` and
    ``mean_score`` also include non-core courses.
    """
    return reports.build_report_cards(_read_scores(spark, data_dir))
