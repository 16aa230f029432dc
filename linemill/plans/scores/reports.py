"""Reports on the output of ``parse_valid_scores``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.operators.distributions import with_rank_stats
from linemill.operators.ordering import Descending
from linemill.operators.ranking import dedup_by_key

CORE_COURSES = ("01", "02", "03")


def get_best_attempts(scores: DataFrame) -> DataFrame:
    """Return the best attempt per student and course, breaking ties by earliest exam month."""
    return dedup_by_key(
        scores, ["student_id", "course_id"], [Descending("score"), "exam_month"]
    )


def compute_course_ranks(scores: DataFrame) -> DataFrame:
    """Rank students within each course by best score."""
    return with_rank_stats(_get_best_scores(scores), ["course_id"], "score").select(
        "course_id",
        "student_id",
        "score",
        F.col("rank").alias("score_rank"),
        "share_at_or_below",
        F.col("mean").alias("course_mean"),
    )


def build_report_cards(
    scores: DataFrame, core_courses: Sequence[str] = CORE_COURSES
) -> DataFrame:
    """Return one row per student with pivoted core scores and aggregates over all courses."""
    course_id = F.col("course_id")
    core_score_columns = [
        F.max(F.when(course_id == c, F.col("score"))).alias(f"score_{c}")
        for c in core_courses
    ]
    n_missing = len(core_courses) - F.count_if(course_id.isin(*core_courses))
    return (
        _get_best_scores(scores)
        .groupBy("student_id")
        .agg(
            *core_score_columns,
            n_missing.cast("int").alias("n_missing"),
            F.count("*").alias("n_courses"),
            F.avg("score").alias("mean_score"),
        )
    )


def _get_best_scores(scores: DataFrame) -> DataFrame:
    return scores.groupBy("student_id", "course_id").agg(F.max("score").alias("score"))
