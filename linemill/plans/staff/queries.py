"""Queries over the line table ``salary_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linemill.plans.staff import jobs
from linemill.scratch import create_scratch_dir
from linemill.sources.archive import restore_lines
from linemill.sources.tables import read_table


def salary_secondary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort and deduplicate staff records by salary and age.

    ``position`` is ordered by ``salary`` descending, then ``age`` ascending. Among duplicates, the
    record whose ``name`` sorts first in byte order is kept.
    """
    scratch_dir = create_scratch_dir(spark, "salary-sort")
    source = restore_lines(
        read_table(spark, data_dir, "salary_lines"), f"{scratch_dir}/staff"
    )
    return jobs.sort_staff(spark, source, f"{scratch_dir}/sorted")


def salary_full_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all staff records by salary, age and name, keeping ties.

    ``position`` is ordered as in ``salary_secondary_sort``, with ties broken by ``name``, then
    ``line_id``.
    """
    staff_df = jobs.parse_staff_lines(read_table(spark, data_dir, "salary_lines"))
    return jobs.write_by_salary(
        staff_df, f"{create_scratch_dir(spark, 'salary-sort')}/sorted", keep_ties=True
    )


def salary_percentiles_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact salary quartiles and mean salary for each age.

    Returns the headcount ``n`` and ``mean_salary`` per ``age``. ``p25``, ``p50`` and ``p75`` are
    nearest-rank percentiles, with no interpolation.
    """
    return jobs.summarize_salaries_by_age(
        jobs.parse_staff_lines(read_table(spark, data_dir, "salary_lines"))
    )
